"""Removing passages that repeat across documents.

A passage repeats when ``min_words`` consecutive words or more stand in an earlier
place too, wherever they begin and end. Every window of that many words has an anchor,
its short word sequence with the smallest hash, so equal windows have equal anchors.
Consecutive windows with one anchor form a block. Anchors found once are passed over;
where all blocks of an anchor are equal, whole blocks are compared, and elsewhere each
of their windows. The result is that of comparing all windows, with far fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.tables import read_table, with_fields
from revcycle.llm.words import WHITE_BYTES, hash_words, mix, slices, text_bytes, window_hashes, word_starts

MIN_WORDS = 30
ANCHOR_SLOTS = 2**26  # with more repeated anchors than this, more windows are compared one by one
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True
_WHITE = np.zeros(256, bool)
_WHITE[WHITE_BYTES] = True


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base, np.uint64)))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class Passages:
    """All windows of ``min_words`` words of some texts, in blocks. A-Z count as a-z."""

    def __init__(self, texts: pa.Array, min_words: int) -> None:
        self.texts, self.min_words = texts, min_words
        self.words, self.bounds = hash_words(texts)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.anchor = self.first = self.windows = np.zeros(0, np.int64)
        width = max(1, min_words // 3)
        if len(self.words) < min_words:
            return
        sequences = window_hashes(self.words, width)
        # hash above, position below: of equal hashes the first counts
        ranked = sequences & np.uint64(0xFFFFFFFF00000000) | np.arange(len(sequences), dtype=np.uint64)
        place = (_smallest(ranked, min_words - width + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.flatnonzero(self.row[:len(place)] == self.row[min_words - 1:])
        place = place[inside]
        opening = np.flatnonzero(np.diff(place, prepend=-1))
        self.anchor = sequences[place[opening]].view(np.int64)
        self.first, self.windows = inside[opening], np.diff(np.append(opening, len(place)))
        self._total = np.append(np.uint64(0), np.cumsum(self.words * _powers(_STEP, len(self.words) - 1)))
        self._back = _powers(_STEP_BACK, len(self.words))

    def hashes(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Hash of the words from each ``first`` to before ``after``."""
        if not len(first):
            return np.zeros(0, np.int64)
        return mix((self._total[after] - self._total[first]) * self._back[first] + (after - first).astype(np.uint64)).view(np.int64)

    def blocks(self) -> np.ndarray:
        """Hash of every block."""
        return self.hashes(self.first, self.first + self.windows + self.min_words - 1)

    def spans(self, repeated: np.ndarray, varied: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, hash, sentence, first and last character (exclusive) of what is to be compared.

        These are the windows of ``varied`` blocks and the other ``repeated`` blocks as wholes. Sentences are
        numbered per text; one ends with a word that ends in ``.``, ``!`` or ``?``, or with a line. The
        characters include the white space up to the next word.
        """
        each = np.where(varied, self.windows, repeated)
        if not each.sum():
            return tuple(np.zeros(0, np.int64) for _ in range(5))
        first = np.repeat(self.first, each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        after = first + self.min_words + np.repeat(np.where(varied, 0, self.windows - 1), each)
        data, offsets = text_bytes(self.texts)
        starts = word_starts(data, offsets)
        following = np.minimum(np.append(starts[1:], len(data)), offsets[self.row + 1])
        # the last byte before the white space that follows each word
        dark = np.flatnonzero(~_WHITE[data])
        last = dark[np.searchsorted(dark, following) - 1]
        lines = np.append(0, np.cumsum(data == 10))
        sentence = np.append(0, np.cumsum(_ENDS[data[last]] | (lines[following] > lines[last])))
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        row = self.row[first]
        of_row = characters[offsets[row]]
        return (row, self.hashes(first, after), sentence[first] - sentence[self.bounds[row]],
                characters[starts[first]] - of_row, characters[following[after - 1]] - of_row)


def _repeated_anchors(texts: DataFrame, min_words: int) -> np.ndarray:
    """Two bit sets over the slots of anchors: those found more than once, and those of blocks that differ."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(0)):
                found = Passages(batch.column(0)[low:high], min_words)
                yield pa.RecordBatch.from_arrays([pa.array(found.anchor), pa.array(found.blocks())], names=["anchor", "block"])

    slot = F.col("anchor").bitwiseAND(F.lit(ANCHOR_SLOTS - 1))
    found = (texts.mapInArrow(anchors, "anchor long, block long").groupBy("anchor")
             .agg(F.count("*").alias("times"), (F.min("block") != F.max("block")).alias("varied")).where("times > 1")
             .select(F.shiftright(slot, 6).alias("part"), F.expr("shiftleft(1L, int(anchor & 63))").alias("bit"), "varied")
             .groupBy("part").agg(F.bit_or("bit").alias("repeated"), F.bit_or(F.when(F.col("varied"), F.col("bit")).otherwise(0)).alias("varied"))
             .toArrow())
    bits = np.zeros((2, max(1, ANCHOR_SLOTS // 64)), np.int64)
    for own, kind in zip(bits, ("repeated", "varied")):
        own[found["part"].to_numpy()] = found[kind].to_numpy()
    return bits


def repeated_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per document with repeated passages: id, ``text_key``, ``removed`` (character ranges) and ``first_seen_in``.

    The first of equal passages is the one with the smallest (id, hash of the text, sentence), so a
    pattern within one sentence does not repeat itself. Rows equal in id and text are one document.
    Null and empty texts have no passages.
    """
    chosen = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"),
                              F.col(text).cast("string").alias("text"))
    schema = with_fields(chosen.drop("text"), "span long, sentence int, begin int, end int")
    bits = _repeated_anchors(chosen.select("text"), min_words)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(2)):
                part = batch.slice(low, high - low)
                passages = Passages(part.column(2), min_words)
                slot = passages.anchor & (ANCHOR_SLOTS - 1)
                row, span, *places = passages.spans(*(bits[:, slot >> 6] >> (slot & 63) & 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(span),
                     *(pa.array(p.astype(np.int32)) for p in places)], names=schema.names)

    found = chosen.mapInArrow(spans, schema)
    place = F.struct("id", "text_key", "sentence")
    firsts = (found.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("NOT (first <=> last)").select("span", "first"))
    later = found.join(firsts, "span").where(~place.eqNullSafe(F.col("first")))
    merged = F.udf(merge_ranges, "array<struct<begin:int,end:int>>")
    return later.groupBy(F.col("id").alias(doc_id), "text_key").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("removed"),
        F.sort_array(F.collect_set("first.id")).alias("first_seen_in")).withColumn("removed", merged("removed"))


def merge_ranges(ranges: list) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    merged: list[tuple[int, int]] = []
    for begin, end in ranges:
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def remove_repeated(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    min_words: int = MIN_WORDS) -> DataFrame:
    """All rows of ``documents`` with repeated passages cut out of the text; other columns stay as they are."""
    repeated = repeated_spans(documents, doc_id, text, min_words).select(
        F.col(doc_id).alias("_id"), F.col("text_key").alias("_key"), F.col("removed").alias("_removed"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for value, ranges in zip(texts, removed):
            kept, at = [], 0
            for begin, end in ((r["begin"], r["end"]) for r in ranges):
                kept.append(value[at:begin])
                at = end
            out.append("".join([*kept, value[at:]]))
        return pd.Series(out, dtype=object)

    joined = documents.join(repeated, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_key")), "left")
    # the function sees only texts that lose something
    touched = joined.where("_removed IS NOT NULL").withColumn(text, cut(text, "_removed"))
    return joined.where("_removed IS NULL").unionByName(touched).select(documents.columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding passages that an earlier document has, with the character ranges to remove."""
    found = repeated_spans(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "first_seen_in", "removed")
