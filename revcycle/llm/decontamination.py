"""Finding test items of benchmarks in training documents.

The items form a BM25 inverted index whose impacts are shares of an item's score
against itself. Every passage of every document is a query. As in block-max WAND, a
passage is skipped when the largest impacts of its terms cannot reach the threshold,
then each block of items by its own largest impacts; only what is left is scored
exactly. A retrieved item counts as leaked when the word sequences of its question
and of its answer both stand in the document. A part too short for several sequences
is also looked for word by word, where it belongs next to the other part. Marks around
words do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.tables import read_table, with_fields, written
from revcycle.llm.words import distinct, hash_words, slices, window_hashes

WIDTH = 5
MIN_OVERLAP = 0.75
MIN_PART_OVERLAP = 0.5
MIN_SCORE = 0.5
ITEMS_PER_INDEX = 50_000
ITEMS_PER_BLOCK = 32
HALF_PASSAGE = 64
K1, B = 1.2, 0.75


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last sentence is the answer; a single sentence is split in the middle."""
    words = text.split()
    stops = [k for k, word in enumerate(words[:-1]) if word[-1] in ".!?"]
    cut = stops[-1] + 1 if stops else len(words) // 2
    return " ".join(words[:cut]), " ".join(words[cut:])


@dataclass
class Statistics:
    """Number and mean length of all items, and for sorted terms how many items have them."""

    items: int
    mean_length: float
    terms: np.ndarray
    in_items: np.ndarray


class ItemIndex:
    """Impact-ordered postings of test items as arrays, with the largest impact per term and per block.

    ``statistics`` describes the benchmark that ``texts`` belong to, so that an item scores alike
    whichever part of the benchmark shares its index.
    """

    def __init__(self, texts: list[str], statistics: Statistics) -> None:
        parts = [split_item(text) for text in texts]
        (words, bounds), (question, q), (answer, a) = (
            hash_words(pa.array(column, pa.string()), bare=True) for column in (texts, *([p[k] for p in parts] for k in (0, 1))))
        self.parts = [(question[q[k]:q[k + 1]], answer[a[k]:a[k + 1]]) for k in range(len(texts))]
        item = np.repeat(np.arange(len(texts)), np.diff(bounds))
        self.terms, term = np.unique(words, return_inverse=True)
        pairs, frequency = np.unique(term * len(texts) + item, return_counts=True)
        self.items, self.blocks = len(texts), -(-len(texts) // ITEMS_PER_BLOCK)
        term, self.item = pairs // len(texts), pairs % len(texts)
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        in_items = statistics.in_items[np.searchsorted(statistics.terms, self.terms.view(np.int64))]
        rarity = np.log1p((statistics.items - in_items + 0.5) / (in_items + 0.5))
        length = np.diff(bounds)[self.item]
        impact = rarity[term] * frequency * (K1 + 1) / (frequency + K1 * (1 - B + B * length / statistics.mean_length))
        self.impact = impact / np.bincount(self.item, impact, len(texts))[self.item]
        self.most = np.zeros(len(self.terms))
        np.maximum.at(self.most, term, self.impact)
        self.half = max(HALF_PASSAGE, int(np.diff(bounds).max(initial=0)))

    def _postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term, the positions of its postings; and the term's position repeated as often."""
        counts = self.first[terms + 1] - self.first[terms]
        source = np.repeat(np.arange(len(terms)), counts)
        return np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + self.first[terms][source], source

    def retrieve(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and score of every item that scores ``MIN_SCORE`` or more against a passage of the row.

        Passages are two consecutive halves, so each item lies within one wherever it stands.
        """
        nothing = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, float))
        if not len(words) or not len(self.terms):
            return nothing
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        row = np.searchsorted(bounds, known, side="right") - 1
        halves = np.append(0, np.cumsum(np.diff(bounds) // self.half + 2))
        half = halves[row] + 1 + (known - bounds[row]) // self.half
        pairs = distinct(np.concatenate([half, half - 1]) * len(self.terms) + np.concatenate([at[known]] * 2))
        passage, term = pairs // len(self.terms), pairs % len(self.terms)
        # terms of passages that can reach the threshold at all
        able = (np.bincount(passage, self.most[term], halves[-1] + 1) >= MIN_SCORE)[passage]
        names, passage = np.unique(passage[able], return_inverse=True)
        posting, source = self._postings(term[able])
        passage, item = passage[source], self.item[posting]
        # a block's bound: for each of the passage's terms its largest impact in the block
        cell = passage * self.blocks + item // ITEMS_PER_BLOCK
        if not len(cell):
            return nothing
        run = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (source[1:] != source[:-1])))
        bound = np.bincount(cell[run], np.maximum.reduceat(self.impact[posting], run), len(names) * self.blocks)
        left = (bound >= MIN_SCORE)[cell]
        found, where = np.unique(passage[left] * self.items + item[left], return_inverse=True)
        score = np.bincount(where, self.impact[posting[left]], len(found))
        found, score = found[score >= MIN_SCORE], score[score >= MIN_SCORE]
        return np.searchsorted(halves, names[found // self.items], side="right") - 1, found % self.items, score

    def overlaps(self, item: int, words: np.ndarray) -> tuple[float, float, float]:
        """Shares of the item's, its question's and its answer's word sequences that stand in ``words``."""
        found = total = 0
        shares = []
        for number, part in enumerate(self.parts[item]):
            own = distinct(window_hashes(part, WIDTH))
            there = np.isin(own, window_hashes(words, min(WIDTH, len(part)))).sum() if len(own) else 0
            if len(own) == 1 and not there:
                there = self._words_in_place(item, number, words)
            shares.append(there / max(1, len(own)))
            found, total = found + there, total + len(own)
        return found / max(1, total), *shares

    def _words_in_place(self, item: int, number: int, words: np.ndarray) -> float:
        """Largest share of a part's words that stand where the other part's sequences place it, give or take a word."""
        part, other = self.parts[item][number], self.parts[item][1 - number]
        if not len(other) or len(words) < len(other) < WIDTH:
            return 0.0
        sequences, at = np.unique(window_hashes(other, WIDTH), return_index=True)
        there = window_hashes(words, min(WIDTH, len(other)))
        match = np.minimum(np.searchsorted(sequences, there), len(sequences) - 1)
        hits = np.flatnonzero(sequences[match] == there)
        begin = distinct(hits - at[match[hits]] + (len(other) if number else -len(part) - 1))
        low, high = (np.clip(begin + k, 0, len(words)) for k in (0, len(part) + 1))
        names = distinct(part)
        seen = np.zeros(len(begin))
        for name in names:
            before = np.append(0, np.cumsum(words == name))
            seen += before[high] > before[low]
        return seen.max(initial=0) / len(names)


def find_leaks(documents: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, and ``leaks``: items found in its text with their scores.

    Null and empty texts, and items without words, match nothing. The index holds at most
    ``ITEMS_PER_INDEX`` items; a longer benchmark is searched part by part, with word rarity and
    item length taken from all of it. An existing column ``leaks`` is replaced.
    """
    items = benchmark.where(F.col(item_text).rlike(r"[^\x20\x09-\x0D]")).select(
        F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    count = items.count()
    parts = -(-count // (ITEMS_PER_INDEX // 2))
    items = items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(max(1, parts))))
    terms = written(_item_terms(items), "benchmark-terms")
    mean_length = (terms.agg(F.sum("times")).first()[0] or 0) / max(1, count)
    keep = [c for c in keep if c != "leaks"]
    rows = documents.select(*keep, F.col(text).cast("string").alias("_text"))
    columns = []
    for number in range(parts):
        part = items.where(F.col("part") == number).collect()
        if part:
            columns.append(f"_leaks{number}")
            known = terms.where(F.array_contains("parts", number)).orderBy("term").select("term", "in_items").toPandas()
            statistics = Statistics(count, mean_length, known["term"].to_numpy(), known["in_items"].to_numpy())
            rows = _search(rows, [r.id for r in part], ItemIndex([r.text for r in part], statistics), columns[-1])
    leaks = F.concat(*columns) if columns else F.array().cast(f"array<{LEAK}>")
    return rows.select(*keep, leaks.alias("leaks"))


def _item_terms(items: DataFrame) -> DataFrame:
    """Every term of the items: how many have it, how often it stands in them, and the parts they are in."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(0)):
                words, bounds = hash_words(batch.column(0)[low:high], bare=True)
                for row in range(high - low):
                    term, times = np.unique(words[bounds[row]:bounds[row + 1]].view(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(term), pa.array(times), batch.column(1)[low + row:low + row + 1].take(pa.array(np.zeros(len(term), int)))],
                        names=["term", "times", "part"])

    return items.select("text", "part").mapInArrow(terms, "term long, times long, part long").groupBy("term").agg(
        F.count("*").alias("in_items"), F.sum("times").alias("times"), F.collect_set("part").alias("parts"))


LEAK = "struct<item_id:string,score:double,question:double,answer:double>"


def _search(rows: DataFrame, names: list[str], index: ItemIndex, column: str) -> DataFrame:
    schema = with_fields(rows, f"{column} array<{LEAK}>")
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("score", pa.float64()), ("question", pa.float64()),
                               ("answer", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("_text"))
            for low, high in slices(texts):
                words, bounds = hash_words(texts[low:high], bare=True)
                leaks: list[dict[int, dict]] = [{} for _ in range(low, high)]
                for row, item, score in zip(*(a.tolist() for a in index.retrieve(words, bounds))):
                    whole, question, answer = index.overlaps(item, words[bounds[row]:bounds[row + 1]])
                    if whole >= MIN_OVERLAP and min(question, answer) >= MIN_PART_OVERLAP:
                        best = max(score, leaks[row].get(item, {}).get("score", 0.0))
                        leaks[row][item] = {"item_id": names[item], "score": best, "question": question, "answer": answer}
                yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns,
                                                  pa.array([list(x.values()) for x in leaks], kind)], names=schema.names)

    return rows.mapInArrow(search, schema)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that stands in it."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
