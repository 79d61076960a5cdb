"""Reading the billing tables from a folder of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.schema import ALL_TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One billing table, read lazily so filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class FeedSet:
    """The ten raw billing tables of one folder, each read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, tables: Iterable[str] = ALL_TABLES):
        self.spark = spark
        self.data_dir = data_dir
        self._names = tuple(tables)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> FeedSet:
        """Wrap DataFrames already at hand (tests, streams, other sources)."""
        feed = cls(spark, "", frames.keys())
        feed._frames.update(frames)
        return feed

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def names(self) -> tuple[str, ...]:
        return self._names


# Text that CSV exports commonly use for "no value"; read as null.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_feed_csv(spark: SparkSession, path: str, columns: list[str], types: dict[str, str] | None = None,
                  null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read CSV feed files by header name into the feed's columns, with load stamps.

    Every field is read as text (quotes doubled inside quoted text, which may
    span lines) and bound by its header name, so column order does not matter.
    Columns the files lack become null; columns the feed does not declare raise
    ``ValueError``. Null tokens become null, then each column is cast with
    ``try_cast`` to its declared type (a value that does not cast becomes
    null). Load stamps: ``_source_file`` is the file's path, ``_loaded_at`` the
    file's modification time, and ``_line`` a position that is unique within
    the read and increases along each file split.
    """
    raw = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
           .option("inferSchema", "false").csv(path))
    unknown = [c for c in raw.columns if c not in columns and c != "_loaded_at"]
    if unknown:
        raise ValueError(f"unknown columns {unknown} in {path}")
    types = types or {}
    out = []
    for c in columns:
        if c in raw.columns:
            text = F.when(~F.trim(F.col(c)).isin(*null_tokens), F.col(c))
            value = text.try_cast(types[c]) if c in types and types[c] != "string" else text
        else:
            value = F.lit(None).cast(types.get(c, "string"))
        out.append(value.alias(c))
    return raw.select(*out, F.col("_metadata.file_path").alias("_source_file"),
                      F.monotonically_increasing_id().alias("_line"),
                      F.col("_metadata.file_modification_time").alias("_loaded_at"))
