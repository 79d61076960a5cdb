"""Exact copies of texts, found by composable polynomial fingerprints and confirmed by comparing texts.

White space counts as one space however long and of whatever kind. A text is cut into
chunks; each chunk's bytes are the digits of a number taken modulo two primes. The
fingerprint of a text follows from those of its chunks in any grouping: what stands
before a chunk is shifted by the chunk's length and added. So a huge text is hashed
piece by piece and never held as numbers in full. Texts with equal fingerprints are then
compared, chunk after chunk, with the first of their group; those that differ (a chance
hit) form a group of their own and are compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcycle.llm.tables import read_table, with_fields, written
from revcycle.llm.words import slices, text_bytes

CHUNK_CHARS = 1 << 18  # at most 2**20 bytes, so that sums of 2**39 stay below 2**63
PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_000_003, 69_069_069)
COPIES_PER_TASK = 2_000
# texts are compared within groups of equal values in these columns
GROUP = ["print", "chars", "level"]


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunks(text: Column, size: int) -> Column:
    """Structs ``chunk`` (from 0) and ``part``; an empty text has one empty chunk."""
    last = F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / size).cast("int")
    return F.when(last == 0, F.array(F.struct(F.lit(0).alias("chunk"), text.alias("part")))).otherwise(F.transform(
        F.sequence(F.lit(0), last),
        lambda k: F.struct(k.alias("chunk"), F.substring(text, k * size + 1, F.lit(size)).alias("part"))))


def hash_chunks(texts: pa.Array, prime: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text its bytes as digits to ``base`` modulo ``prime``, and the factor that shifts what stands before it."""
    hashes, shifts = np.zeros(len(texts), np.int64), np.ones(len(texts), np.int64)
    powers = np.ones(1, np.int64)
    for low, high in slices(texts):
        data, offsets = text_bytes(texts[low:high])
        lengths = np.diff(offsets)
        while len(powers) <= lengths.max():
            powers = np.append(powers, powers * (int(powers[-1]) * base % prime) % prime)
        shifts[low:high] = powers[lengths]
        full = np.flatnonzero(lengths)
        if len(full):
            place = np.repeat(offsets[1:] - 1, lengths) - np.arange(len(data))
            hashes[low + full] = np.add.reduceat(data * powers[place], offsets[full]) % prime
    return hashes, shifts


def _combined(pieces: Column, part_hash: str, shift: str, prime: int) -> Column:
    """The hash of a text from those of its chunks: what stands before a chunk is shifted by its length."""
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda total, piece: (total * piece[shift] + piece[part_hash]) % prime)


def fingerprints(documents: DataFrame, doc_id: str, text: str, chunk_chars: int = CHUNK_CHARS,
                 primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Per distinct pair of id and normalised text: ``id``, ``text_sha256``, ``chars``, ``copies`` (its rows), ``print``."""
    whole = documents.select(F.col(doc_id).alias("id"), normalised(F.col(text)).alias("text"))
    parts = whole.select("id", F.sha2("text", 256).alias("text_sha256"), F.length("text").alias("chars"),
                         F.inline(chunks(F.col("text"), chunk_chars)))
    kept = parts.columns[:-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [hash_chunks(batch.column("part"), p, b) for p, b in zip(primes, BASES)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x) for pair in numbers for x in pair)],
                                             names=[*kept, "h0", "s0", "h1", "s1"])

    hashed = parts.mapInArrow(measure, with_fields(parts.drop("part"), "h0 long, s0 long, h1 long, s1 long"))
    pieces = F.sort_array(F.collect_set(F.struct("chunk", "h0", "s0", "h1", "s1")))
    grouped = hashed.groupBy("id", "text_sha256", "chars").agg(
        F.count_if(F.col("chunk") == 0).alias("copies"), pieces.alias("pieces"))
    joined = [_combined(F.col("pieces"), f"h{k}", f"s{k}", prime) for k, prime in enumerate(primes)]
    return grouped.select("id", "text_sha256", "chars", "copies", (joined[0] * 2**31 + joined[1]).alias("print"))


def _with_group(prints: DataFrame) -> DataFrame:
    """Add ``members``, ``group_size`` (rows), ``keep_id`` and ``is_first`` to texts of equal ``GROUP``."""
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_sha256")
    groups = prints.groupBy(*GROUP).agg(F.count("*").alias("members"), F.sum("copies").alias("group_size"),
                                        F.min(order).alias("first"))
    shared = prints.join(groups.where("members > 1"), GROUP, "left")
    alone = F.col("members").isNull()
    return shared.select(*prints.columns, F.coalesce("members", F.lit(1)).alias("members"),
                         F.coalesce("group_size", "copies").alias("group_size"),
                         F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
                         (alone | order.eqNullSafe(F.col("first"))).alias("is_first"))


def _chance_hits(documents: DataFrame, doc_id: str, text: str, members: DataFrame, chunk_chars: int) -> DataFrame:
    """``id`` and ``text_sha256`` of the texts that differ from the first of their group.

    ``members`` has one row per text of a group of two or more. A large group is dealt over many
    tasks, each with its own copy of the first text, and one chunk is compared at a time.
    """
    last = F.floor((F.col("members") - 1) / COPIES_PER_TASK).cast("int")
    dealt = members.select(*GROUP, F.col("id").alias("_id"), F.col("text_sha256").alias("_sha256"), "is_first",
                           F.when(F.col("is_first"), F.sequence(F.lit(0), last)).otherwise(
                               F.array(F.pmod(F.xxhash64("id", "text_sha256"), last + 1).cast("int"))).alias("tasks"))
    texts = documents.select(F.col(doc_id).alias("id"), normalised(F.col(text)).alias("text")).withColumn(
        "text_sha256", F.sha2("text", 256))
    found = texts.join(dealt, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha256")))
    rows = found.select("id", "text_sha256", *GROUP, "is_first", F.explode("tasks").alias("task"), "text")
    parts = rows.select(*rows.columns[:-1], F.inline(chunks(F.col("text"), chunk_chars)))
    of_first = F.first("part").over(Window.partitionBy(*GROUP, "task", "chunk").orderBy(F.desc("is_first")))
    return parts.withColumn("differs", F.col("part") != of_first).where("differs").select("id", "text_sha256").distinct()


def find_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", chunk_chars: int = CHUNK_CHARS,
                primes: tuple[int, int] = PRIMES) -> DataFrame:
    """One row per row of ``documents``: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id stays; of rows repeated in full, one. Null texts
    are empty texts and so copies of each other. A null id comes after all others. Other columns
    are ignored, and an empty table gives an empty result.
    """
    prints = written(fingerprints(documents, doc_id, text, chunk_chars, primes).withColumn("level", F.lit(0)), "fingerprints")
    level = 0
    while True:
        grouped = written(_with_group(prints), "copy-groups")
        compare = grouped.where((F.col("members") > 1) & (F.col("level") == level))
        hits = written(_chance_hits(documents, doc_id, text, compare, chunk_chars), "chance-hits")
        if hits.isEmpty():
            break
        # texts that differ from the first of their group are a group of their own at the next level
        marks = hits.select(F.col("id").alias("_id"), F.col("text_sha256").alias("_sha256"), F.lit(1).alias("_differs"))
        prints = written(prints.join(marks, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha256")),
                                     "left").withColumn("level", F.col("level") + F.coalesce("_differs", F.lit(0)))
                         .select(*prints.columns), "fingerprints")
        level += 1
    return grouped.select(F.col("id").alias(doc_id), "keep_id", "group_size", "text_sha256", "is_first",
                          F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).select(
        doc_id, "keep_id", "group_size", (F.col("is_first") & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return find_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
