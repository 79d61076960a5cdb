"""Reading corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revcycle.session import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new shared folder and read it back.

    What follows then starts from stored rows: nothing before is computed twice,
    and a lost executor costs only the tasks that it was running.
    """
    folder = run_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def with_fields(frame: DataFrame, fields: str) -> StructType:
    """The frame's schema with further fields, given as ``"name type, ..."``."""
    return StructType([*frame.schema.fields, *StructType.fromDDL(fields).fields])
