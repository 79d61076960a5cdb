"""A training corpus from raw documents: filtered, free of copies and test items, and packed.

Each stage reads what its predecessor kept, as stored Parquet, and its decisions take
effect at once. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm import decontamination, near_copies, packing, quality, substrings
from revcycle.llm.tables import read_table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id."""
    return near_copies.first_of_component(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that lose their whole text go."""
    cut = substrings.remove_repeated(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where("text IS NULL OR text != ''").unionByName(docs.where("text = ''"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    whole = docs.select(F.struct("*").alias("_row"), "text")
    found = decontamination.find_leaks(whole, read_table(spark, sf_dir, "benchmark"), ["_row"])
    return found.where("size(leaks) = 0").select("_row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and their place in training sequences."""
    pieces = packing.tokenize(docs, packing.default_tokenizer(), keep_words=False)
    return packing.pack(written(pieces, "token-pieces"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
