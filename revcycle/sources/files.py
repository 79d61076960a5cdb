"""Small file-system helpers over the session's Hadoop file systems, so any path Spark can read will do."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_part(spark: SparkSession, path: str) -> str:
    """A path without its scheme and host."""
    return _system(spark, path)[1].toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    system, found = _system(spark, path)
    return system.exists(found)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that this library wrote to a place that is still free."""
    system, start = _system(spark, source)
    end = _system(spark, target)[1]
    system.mkdirs(end.getParent())
    if not system.rename(start, end):
        raise OSError(f"cannot move {source} to {target}")


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made earlier in the same run."""
    system, found = _system(spark, folder)
    system.delete(found, True)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that fit the glob ``pattern``, sorted."""
    system, found = _system(spark, pattern)
    return sorted(status.getPath().toString() for status in system.globStatus(found) or [])


def read_if_written(spark: SparkSession, folder: str) -> DataFrame | None:
    """The Parquet table in ``folder``, or None where nothing was written yet."""
    return spark.read.parquet(folder) if exists(spark, folder) else None


def top_level_state(spark: SparkSession, paths: list[str]) -> str:
    """Size and modification time of each path itself; changes when files are added to a folder or replaced."""
    parts = []
    for path in paths:
        system, found = _system(spark, path)
        if system.exists(found):
            status = system.getFileStatus(found)
            parts.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(parts)


def list_files(spark: SparkSession, folders: dict[str, str], pattern: str = "*") -> DataFrame:
    """Every file below each table's path: ``table_name``, ``file``, ``bytes`` and ``modified``.

    Spark lists the folders in parallel and reads none of the files. Missing paths have no files.
    """
    found = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .load(path).select(F.lit(name).alias("table_name"), F.col("path").alias("file"), F.col("length").alias("bytes"),
                                F.col("modificationTime").alias("modified"))
             for name, path in folders.items() if exists(spark, path)]
    if not found:
        return spark.createDataFrame([], "table_name string, file string, bytes long, modified timestamp")
    return reduce(DataFrame.unionByName, found)
