"""Language-model scores: how likely each text is, by word counts and by a causal attention model.

The attention model reads and predicts subword ids. It makes a start on a few texts, then
learns from all training texts: every task goes through its own texts from the same
start, and Spark adds up what they learned. That is done in rounds over disjoint shares
of the texts, so each text is learned from once.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.attention import STATES, AttentionModel
from revcycle.llm.packing import default_tokenizer, worker_tokenizer
from revcycle.llm.tables import read_table, with_fields, written
from revcycle.llm.words import hash_words, release_memory, slices

START_TEXTS, START_IDS, START_PASSES = 300, 4096, 2
ROUNDS = 2
TEXTS_PER_STEP = 50
ROWS_PER_BATCH = 4096
FREQUENT_WORDS = 2**18
END_WORD = 0
WORD, SUBWORD = 0, 1


def _list_items(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def tokenized(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows with ``ids``, the subword ids of ``_text`` and then the end id (the vocabulary's last); stored once."""
    schema = with_fields(rows, "ids array<int>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        end = tokenizer.tokenizer.get_vocab_size() - 1
        for batch in batches:
            for low, high in slices(batch.column("_text")):
                part = batch.slice(low, high - low)
                ids = [np.append(x, end) for x in tokenizer.encode(part.column("_text").to_pylist())]
                offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=schema.names)
        # the words it remembers would stay in memory beside the model's jobs
        del tokenizer
        worker_tokenizer.cache_clear()
        release_memory()

    return written(rows.mapInArrow(encode, schema), "tokenized-texts")


def _count(texts: DataFrame) -> DataFrame:
    """Counts of all words (and ends of texts) and of all subword ids; ``texts`` has ``_text`` and ``ids``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [hash_words(batch.column(0)[low:high])[0].view(np.int64) for low, high in slices(batch.column(0))]
            words, times = np.unique(np.concatenate([np.zeros(0, np.int64), *hashes]), return_counts=True)
            often = np.bincount(_list_items(batch.column(1)))
            ids = np.flatnonzero(often)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([WORD, SUBWORD], [len(words) + 1, len(ids)])), pa.array(np.concatenate([words, [END_WORD], ids])),
                 pa.array(np.concatenate([times, [len(batch)], often[ids]]))], names=["kind", "name", "times"])

    return written(texts.mapInArrow(count, "kind long, name long, times long").groupBy("kind", "name").agg(
        F.sum("times").alias("times")), "token-counts")


def _id_arrays(lists: pa.Array) -> list[np.ndarray]:
    return np.split(_list_items(lists), np.cumsum(pa.compute.list_value_length(lists).to_numpy())[:-1]) if len(lists) else []


def _learn_share(texts: DataFrame, model: AttentionModel) -> None:
    """Let the model learn from ``ids`` of all rows: the mean of what the tasks learned, weighted by use."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = deepcopy(model)
        for batch in batches:
            for low in range(0, len(batch), TEXTS_PER_STEP):
                own.learn(_id_arrays(batch.column(0)[low:low + TEXTS_PER_STEP]))
        uses = own.uses - model.uses
        counts = np.zeros_like(own.weights)
        counts[:model.size] = own.counts - model.counts
        changed = np.flatnonzero((uses > 0) | counts.any(1))
        for low in range(0, len(changed), ROWS_PER_BATCH):
            rows = changed[low:low + ROWS_PER_BATCH]
            gained = np.concatenate([uses[rows, None], uses[rows, None] * own.weights[rows], counts[rows]], 1)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.FixedSizeListArray.from_arrays(
                pa.array(gained.ravel()), gained.shape[1]).cast(pa.list_(pa.float64()))], names=["row", "gained"])

    # no more rows than the model has, however many tasks there are
    merged = (texts.select("ids").mapInArrow(learn, "row long, gained array<double>").groupBy("row")
              .agg(Summarizer.sum(array_to_vector("gained")).alias("gained"))
              .select("row", vector_to_array("gained").alias("gained")).toArrow())
    if len(merged):
        rows = merged["row"].to_numpy()
        gained = merged["gained"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        uses = gained[:, 0]
        used = uses > 0
        model.weights[rows[used]] = gained[used, 1:STATES + 1] / uses[used, None]
        model.uses[rows] += uses
        ids = rows < model.size
        model.counts[rows[ids]] += gained[ids, STATES + 1:]


def train(texts: DataFrame, frequency: np.ndarray) -> AttentionModel:
    """An attention model that has learned from ``ids`` of every row of ``texts``.

    ``frequency`` counts every id of the vocabulary. The first weights come from the beginnings of about
    ``START_TEXTS`` texts, so that all tasks give the same meaning to the states.
    """
    model = AttentionModel(frequency)
    part = min(1.0, START_TEXTS / max(1, texts.count()))
    order = F.xxhash64("ids")
    start = texts.where(F.pmod(order, F.lit(2**20)) < part * 2**20).select(F.slice("ids", 1, START_IDS).alias("ids"))
    first = [np.array(row[0], np.int64) for row in start.limit(2 * START_TEXTS).collect()]
    for _ in range(START_PASSES):
        for low in range(0, len(first), TEXTS_PER_STEP):
            model.learn(first[low:low + TEXTS_PER_STEP])
    for number in range(ROUNDS):
        _learn_share(texts.where(F.pmod(F.shiftright(order, 20), F.lit(ROUNDS)) == number), model)
    return model


def score_texts(documents: DataFrame, held_out: Column, tokenizer_path: str, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Per row: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Rows that are not held out are learned from. Tokens are words and one end per text; null texts
    are empty. ``base_score`` sums log10((c + 1) / (N + V + 1)) with a token's count c among
    N tokens of V kinds; ``score`` is the attention model's log10 probability of the text.
    """
    rows = documents.select(F.col(doc_id), held_out.alias("held_out"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    rows = tokenized(rows, tokenizer_path)
    learned = rows.where(~F.col("held_out"))
    counts = _count(learned.select("_text", "ids"))
    words = counts.where(f"kind = {WORD}")
    tokens, kinds = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    # each makes up 1 / FREQUENT_WORDS of all tokens or more, so there are never more of them
    frequent = words.where(F.col("times") >= tokens / FREQUENT_WORDS).orderBy("name").toPandas()
    names, times = frequent["name"].to_numpy(np.int64), np.log10(frequent["times"].to_numpy(np.int64) + 1.0)

    subwords = counts.where(f"kind = {SUBWORD}").toPandas()
    size = worker_tokenizer(tokenizer_path).tokenizer.get_vocab_size()
    by_id = np.bincount(subwords["name"].astype(np.int64), subwords["times"], size)
    model = train(learned, by_id)

    schema = with_fields(rows.drop("_text", "ids"), "n_tokens long, known long, gain double, rare array<long>, score double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(2)):
                one = batch.slice(low, high - low)
                hashes, bounds = hash_words(one.column(2))
                hashes = np.insert(hashes.view(np.int64), bounds[1:], END_WORD)
                lengths = np.diff(bounds) + 1
                row = np.repeat(np.arange(high - low), lengths)
                at = np.minimum(np.searchsorted(names, hashes), max(0, len(names) - 1))
                common = names[at] == hashes if len(names) else np.zeros(len(hashes), bool)
                rare = np.append(0, np.cumsum(np.bincount(row[~common], minlength=high - low))).astype(np.int32)
                gain = np.bincount(row[common], times[at[common]], high - low)
                yield pa.RecordBatch.from_arrays(
                    [one.column(0), one.column(1), pa.array(lengths), pa.array(np.bincount(row[common], minlength=high - low)),
                     pa.array(gain), pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~common])),
                     pa.array(model.score(_id_arrays(one.column(3))))], names=schema.names)

    scored = written(rows.mapInArrow(score, schema), "scored-texts").withColumn("_row", F.monotonically_increasing_id())
    # words too rare to be sent to every task meet their counts by a join
    joined = scored.withColumn("name", F.explode_outer("rare")).drop("rare").join(words.select("name", "times"), "name", "left")
    first = [F.first(c).alias(c) for c in (doc_id, "held_out", "n_tokens", "known", "gain", "score")]
    summed = joined.groupBy("_row").agg(*first, F.count("times").alias("_known"),
                                        F.sum(F.log10(F.coalesce("times", F.lit(0)) + 1)).alias("_gain"))
    return summed.select(doc_id, "held_out", "n_tokens", (F.col("known") + F.col("_known")).alias("n_known"),
                         F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("gain") + F.col("_gain") - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
                         "score")


def document_scores(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Scores of every document, learned from six of seven."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents"), held_out, tokenizer_path or default_tokenizer())
