"""The newest valid version of every record of a feed, kept while the feed arrives as a stream.

A streaming aggregation keeps the greatest version per record and set of parents in its state store. Late rows
compete with the stored version, and replayed rows change nothing because a maximum is idempotent. A row whose
parent is unknown when it arrives is kept too, marked as waiting; readers count it as soon as the parent is in
silver. So the result is that of silver in whatever order records and parents come.

Each micro-batch emits the records that changed (update mode) and writes them under ``batch_id=<n>``, overwriting
only that batch's folder, so a batch that is run again after a failure replaces its own attempt. The checkpoint
holds the source offsets and the state, so a restart resumes without loss or double counting.

State holds one row per record ever seen; at large volume use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.columns import is_blank
from revcycle.operators.silver import SilverLayer, prepare_columns
from revcycle.schema import SPECS, VERSION_COLUMNS


def stream_path(folder: str, table: str) -> str:
    """A file-stream path for the table's files in ``folder`` (a glob, so a single file works too)."""
    return os.path.join(folder, "{" + table + "}.parquet")


def newest_versions(stream: DataFrame, table: str, columns: tuple[str, ...], parents: SilverLayer) -> DataFrame:
    """Newest version per record and set of parents, with ``_waiting`` where a parent is not in silver yet."""
    spec = SPECS[table]
    rows = prepare_columns(table, stream).filter(~is_blank(spec.key))
    for column in spec.required:
        rows = rows.filter(F.col(column).isNotNull())
    missing = []
    for column, parent in spec.parents:
        known = parents.keys(parent).select(F.col(SPECS[parent].key).alias("_known_" + column))
        rows = rows.join(known, F.col(column) == F.col("_known_" + column), "left")
        missing.append(F.col("_known_" + column).isNull())
    rows = rows.withColumn("_waiting", reduce(lambda a, b: a | b, missing))
    return rows.groupBy(spec.key, *[column for column, _ in spec.parents]).agg(
        F.max(F.struct(*VERSION_COLUMNS, *columns)).alias("newest"), F.min("_waiting").alias("_waiting"))


def run_newest_stream(spark: SparkSession, source: str, table: str, columns: tuple[str, ...], parents: SilverLayer,
                      state_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream over the table's Parquet files at ``source``; returns the StreamingQuery."""
    reader = spark.readStream.schema(parents.raw(table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(state_dir, "changes", f"batch_id={batch_id}"))

    writer = (newest_versions(reader.parquet(source), table, columns, parents).writeStream.outputMode("update")
              .foreachBatch(write_batch).option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_newest(spark: SparkSession, state_dir: str, table: str, parents: SilverLayer) -> DataFrame:
    """One row per record over all written batches; only waiting rows are compared with the parents again."""
    spec = SPECS[table]
    changes = spark.read.parquet(os.path.join(state_dir, "changes"))
    released = changes.where("_waiting")
    for column, parent in spec.parents:
        released = released.join(parents.keys(parent).toDF(column), column, "left_semi")
    valid = changes.where("NOT _waiting").select(spec.key, "newest").unionByName(released.select(spec.key, "newest"))
    return valid.groupBy(spec.key).agg(F.max("newest").alias("newest")).select(spec.key, "newest.*")
