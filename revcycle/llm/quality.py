"""Quality rules: rule statistics of every text, judged by an isolation forest.

Each text is described by countable rule statistics (words, symbols, repeated
lines, repeated three-word windows). Two fixed rules reject very short and very
repetitive texts. The rest is judged by an isolation forest over shares derived
from the statistics: random splits isolate unusual texts after few steps, so a
short mean path marks an anomaly. The forest is grown from a bounded sample of
the labelled good texts, and the path length below which a text is rejected is
calibrated on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revcycle.llm.tables import read_table, with_fields, written
from revcycle.llm.words import (WHITE_BYTES, hash_words, mix, run_hashes, sliced, slices, text_bytes, window_hashes)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES = 100
ROWS_PER_TREE = 256
SAMPLE_ROWS = TREES * ROWS_PER_TREE
MAX_GOOD_LOSS = 0.001
SYMBOLS = b"#*$%&|<>"

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = {"word_length": "word_chars", "symbol_rate": "n_symbols"}
_ROW_CODE = np.uint64(0xD6E8FEB86659FD93)
_LINE_CODES = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)
_LINE_CODES[10] = 0


def _member(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_IS_SYMBOL, _IS_WHITE = _member(SYMBOLS), _member(bytes(WHITE_BYTES))


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))
    return total[offsets[1:]] - total[offsets[:-1]]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; nulls count as empty."""
    data, offsets = text_bytes(texts)
    rows = len(texts)
    out = np.zeros((rows, len(STATISTICS)), np.int64)
    if not len(data):
        return out
    dark = ~_IS_WHITE[data]
    words, bounds = hash_words(texts, lower=False)
    out[:, 0] = np.diff(bounds)
    out[:, 1] = _per_row(dark & ((data & 0xC0) != 0x80), offsets)
    out[:, 2] = _per_row(_IS_SYMBOL[data], offsets)

    starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    row = np.searchsorted(offsets, starts, side="right").astype(np.uint64) - np.uint64(1)
    full = np.logical_or.reduceat(dark, starts)
    lines = mix(run_hashes(data, starts, _LINE_CODES) + row * _ROW_CODE)[full]
    row = row[full].astype(np.int64)
    order = np.argsort(lines, kind="stable")
    again = order[1:][lines[order][1:] == lines[order][:-1]]
    out[:, 3] = np.bincount(row[again], minlength=rows)

    if len(words) >= 3:
        of_row = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(bounds))
        windows = mix(window_hashes(words, 3) + of_row[:-2] * _ROW_CODE)
        whole = of_row[2:] == of_row[:-2]
        ordered = np.sort(windows[whole])
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
            found = (twice[at] == windows) & whole
            covered = np.zeros(len(words), bool)
            for shift in range(3):
                covered[shift:len(words) - 2 + shift] |= found
            out[:, 4] = _per_row(covered, bounds)
    return out


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def statistics(texts: pa.Array) -> pa.Array:
    """``text_statistics`` as one struct per text."""
    parts = [text_statistics(texts[low:high]) for low, high in slices(texts)]
    values = np.concatenate([np.zeros((0, len(STATISTICS)), np.int64), *parts])
    return pa.StructArray.from_arrays([pa.array(values[:, k]) for k in range(len(STATISTICS))], names=STATISTICS)


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def describe(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the text, plus its statistics and ``base_failed``.

    Columns of the input that are named like a statistic are replaced.
    """
    made = [*STATISTICS, "base_failed"]
    others = [c for c in documents.columns if c != text and c not in made]
    kept = documents.select(*others, F.col(text).cast("string").alias(text))
    schema = with_fields(kept.drop(text), ", ".join(f"{name} long" for name in STATISTICS))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, len(others)):
            values = text_statistics(part.column(len(others)))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:len(others)], *(pa.array(values[:, k]) for k in range(len(STATISTICS)))],
                names=[*others, *STATISTICS])

    return kept.mapInArrow(measure, schema).withColumn("base_failed", _base_failed())


def shares() -> list:
    """What the forest looks at, ``SHARES``: rates per word, so that a long text is no anomaly for its length.

    Repetition is left to its own fixed rule. Ordinary texts differ so widely in it that random splits on it
    isolate them too, and bad texts stand out less.
    """
    words = F.greatest("n_words", F.lit(1))
    return [(F.col(total) / words).alias(name) for name, total in SHARES.items()]


@dataclass
class IsolationForest:
    """Complete binary trees of random splits, stored as arrays of shape (trees, nodes)."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    depth: int

    @classmethod
    def grow(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES,
             rows_per_tree: int = ROWS_PER_TREE, seed: int = 11) -> IsolationForest:
        """Grow trees on random subsets of ``rows`` by splits drawn anywhere between ``low`` and ``high``.

        The bounds are those of all texts, so splits also fall where ``rows`` has
        none: a text there ends alone after few steps. A leaf's path is its depth
        plus what splitting its own rows would add.
        """
        random = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(rows_per_tree)))
        nodes = 2 ** (depth + 1) - 1
        forest = cls(np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf),
                     np.zeros((trees, nodes)), depth)

        def fill(tree: int, node: int, level: int, part: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            wide = np.flatnonzero(high > low)
            if level == depth or len(part) < 2 or not len(wide):
                length = level + _mean_path(len(part))
                below, count = node, 1
                for _ in range(level, depth + 1):
                    forest.path[tree, below:below + count] = length
                    below, count = 2 * below + 1, 2 * count
                return
            feature = random.choice(wide)
            split = random.uniform(low[feature], high[feature])
            forest.feature[tree, node], forest.split[tree, node] = feature, split
            left = part[:, feature] <= split
            at_feature = np.arange(len(low)) == feature
            fill(tree, 2 * node + 1, level + 1, part[left], low, np.where(at_feature, split, high))
            fill(tree, 2 * node + 2, level + 1, part[~left], np.where(at_feature, split, low), high)

        for tree in range(trees):
            fill(tree, 0, 0, rows[random.choice(len(rows), min(rows_per_tree, len(rows)), replace=False)], low, high)
        return forest

    def mean_path(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; short paths are anomalies."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, feature[node]] > split[node])
            total += path[node]
        return total / len(self.path)


def _mean_path(rows: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of ``rows`` entries."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def add_path(described: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add ``path``, the mean path length of each described text."""
    @F.pandas_udf("double")
    def path(features: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.mean_path(features.to_numpy()))

    return described.withColumn("path", path(F.struct(*shares())))


def calibrate(scored: DataFrame, max_good_loss: float = MAX_GOOD_LOSS) -> float:
    """The path length below which texts are rejected.

    It rejects as many bad labelled rows as it can while at most ``max_good_loss`` of the good ones go, and
    is the middle of the lengths that do so. ``scored`` has ``path`` and ``quality`` of all labelled rows
    that pass the fixed rules; only their counts per hundredth of a step are gathered.
    """
    steps = (scored.groupBy(F.floor(F.col("path") * 100).alias("step"))
             .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
             .orderBy("step").collect())
    allowed, shortest, longest = max_good_loss * sum(r["good"] for r in steps), 0, 0
    for row in steps:
        allowed -= row["good"]
        longest = row["step"]
        if allowed < 0:
            break
        if row["bad"]:
            shortest = row["step"] + 1
    return (shortest + max(shortest, longest)) / 200 if shortest else 0.0


def fit(described: DataFrame, labels: DataFrame, doc_id: str = "doc_id", max_good_loss: float = MAX_GOOD_LOSS,
        sample_rows: int = SAMPLE_ROWS) -> tuple[IsolationForest | None, float]:
    """The forest and the path length below which it rejects; no forest without good labelled rows.

    At most about ``sample_rows`` good rows, chosen by a hash of their id, grow the forest.
    """
    marked = (labels.where(F.col("quality").isNotNull()).groupBy(F.col(doc_id).alias("_labelled"))
              .agg(F.min("quality").alias("_quality")))
    labelled = written(described.where(~F.col("base_failed")).join(marked, F.col(doc_id) == F.col("_labelled")).select(
        *STATISTICS, *shares(), F.col("_quality").alias("quality"), F.xxhash64(doc_id).alias("order")), "labelled-statistics")
    good = labelled.where("quality = 1")
    part = min(1.0, sample_rows / max(1, good.count()))
    sample = good.where(F.pmod("order", F.lit(2**20)) < part * 2**20).select(*SHARES).toPandas().to_numpy()
    if not len(sample):
        return None, 0.0
    low, high = (np.array(labelled.agg(*(f(c).alias(c) for c in SHARES)).first()) for f in (F.min, F.max))
    forest = IsolationForest.grow(sample, low, high)
    return forest, calibrate(add_path(labelled.drop(*SHARES), forest), max_good_loss)


def add_verdict(described: DataFrame, forest: IsolationForest | None, limit: float) -> DataFrame:
    """Add ``path`` and ``kept``; without a forest only the fixed rules decide."""
    if forest is None:
        return described.withColumns({"path": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
    return add_path(described, forest).withColumn("kept", ~F.col("base_failed") & (F.col("path") >= limit))


def judge(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics, ``base_failed``, ``path`` and ``kept`` for every row of ``documents``.

    ``labels`` has the id and ``quality`` (1 good, 0 bad). Null and empty texts have no
    words and fail the fixed rules. Repeated rows are judged alike.
    """
    described = written(describe(documents, text), "quality-statistics")
    return add_verdict(described, *fit(described, labels, doc_id))


def keep_good(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns.

    Only the texts are sent to Python, and only their statistics come back; the rows themselves stay in Spark.
    """
    model = fit(written(describe(documents.select(doc_id, text), text), "quality-statistics"), labels, doc_id)
    measured = documents.select(F.struct("*").alias("_row"), statistics(F.col(text).cast("string")).alias("_measured"))
    described = measured.select("_row", "_measured.*").withColumn("base_failed", _base_failed())
    return add_verdict(described, *model).where("kept").select("_row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    judged = judge(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                   read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "path")
