"""Landing feed files into bronze, with a load log.

Bronze keeps every landed line of every feed with its columns as text
(selected by name, so column order in the files does not matter) plus its
load stamps. Each landing run appends its rows under its own ``run=<id>``
folder per domain, written with the job's normal parallelism (no partition
per file, so neither thousands of small files nor one task per huge file).

The load log has one row per ``(domain, source_file)``: the number of lines
of the file (exact repeats and blank keys included), its greatest load time
and the run that landed it last. Run ids sort by start time. Reading bronze
keeps, for each source file, only the rows of the newest run that landed it:
landing the same files again replaces exactly those files' rows, a feed
missing from a run leaves its earlier rows, and a rerun after a stop never
duplicates a logged file. With ``skip_logged`` a run lands only the files that
the log does not hold in their present state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.schema import FEED_TABLES, VERSION_COLUMNS, declared_types
from revcycle.sources.deliveries import typed
from revcycle.sources.feeds import FeedSet
from revcycle.sources.files import exists, matches, new_run_id
from revcycle.sources.silver_store import SilverStore

LOG_COLUMNS = ("domain", "source_file", "row_count", "last_loaded_at")


def to_bronze(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """All data columns as text, selected by name, plus the load stamps as they are."""
    data_cols = columns or [c for c in df.columns if c not in VERSION_COLUMNS]
    missing = [c for c in data_cols if c not in df.columns]
    if missing:
        raise ValueError(f"feed is missing columns {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in data_cols], *VERSION_COLUMNS)


def file_log(domain: str, df: DataFrame, run_id: str) -> DataFrame:
    """One log row per source file of a feed."""
    return df.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max("_loaded_at").alias("last_loaded_at")
    ).select(F.lit(domain).alias("domain"), "source_file", "row_count", "last_loaded_at",
             F.lit(run_id).alias("run_id"))


def not_logged(domain: str, df: DataFrame, log_dir: str) -> DataFrame:
    """Rows of source files that are not in the load log with the same lines and load time."""
    if not exists(df.sparkSession, log_dir):
        return df
    new = file_log(domain, df, "").join(read_load_log(df.sparkSession, log_dir), list(LOG_COLUMNS), "left_anti")
    return df.join(new.select(F.col("source_file").alias("_source_file")), "_source_file", "left_semi")


def land_feeds(feeds: FeedSet, bronze_dir: str, log_dir: str, tables=FEED_TABLES, skip_logged: bool = False) -> DataFrame:
    """Append this run's bronze rows and load log; return the merged log."""
    spark = feeds.spark
    run_id = new_run_id()
    for domain in tables:
        try:
            raw = feeds[domain]
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                continue  # a missing feed loads nothing and leaves earlier rows
            raise
        if skip_logged:
            raw = not_logged(domain, raw, log_dir)
        to_bronze(raw, list(declared_types(domain))).write.mode("overwrite").parquet(os.path.join(bronze_dir, domain, f"run={run_id}"))
        file_log(domain, raw, run_id).write.mode("overwrite").parquet(
            os.path.join(log_dir, f"run={run_id}", f"domain={domain}"))
    return read_load_log(spark, log_dir)


def _latest_runs(spark: SparkSession, log_dir: str) -> DataFrame:
    runs = spark.read.parquet(log_dir)
    best = runs.groupBy("domain", "source_file").agg(
        F.max(F.struct("run_id", "last_loaded_at", "row_count")).alias("b"))
    return best.select("domain", "source_file", F.col("b.row_count").alias("row_count"),
                       F.col("b.last_loaded_at").alias("last_loaded_at"), F.col("b.run_id").alias("run_id"))


def read_load_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The load log: per (domain, source_file), the row of the newest run that landed it."""
    return _latest_runs(spark, log_dir).select(*LOG_COLUMNS)


def read_bronze(spark: SparkSession, bronze_dir: str, log_dir: str, domain: str) -> DataFrame:
    """Bronze rows of a domain: for each source file, the rows of its newest landing run."""
    rows = spark.read.parquet(os.path.join(bronze_dir, domain))
    latest = (_latest_runs(spark, log_dir).filter(F.col("domain") == domain)
              .select(F.col("source_file").alias("_source_file"), F.col("run_id").alias("run")))
    return rows.join(latest, ["_source_file", "run"], "left_semi").drop("run")


def merge_bronze(bronze_dir: str, log_dir: str, store: SilverStore, fixed: dict[str, DataFrame]) -> None:
    """Merge every landed run that silver does not hold yet, oldest first, with the fixed tables as they are now."""
    spark = store.spark
    for folder in matches(spark, log_dir + "/run=*"):
        run = folder.split("run=")[-1]
        entry = spark.sql("SELECT 'bronze' AS table_name, :run AS file, 0L AS bytes, TIMESTAMP '1970-01-01' AS modified", {"run": run})
        if store.not_loaded(entry).isEmpty():
            continue
        landed = [name for name in FEED_TABLES if exists(spark, os.path.join(folder, f"domain={name}"))]
        rows = {name: typed(name, spark.read.parquet(os.path.join(bronze_dir, name, f"run={run}"))) for name in landed}
        store.load(fixed | rows, entry)
