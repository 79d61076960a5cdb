"""CSV export of report bundles.

A bundle is a named set of DataFrames. Each member is written as a folder of
UTF-8 CSV part files, each with a header line (also when the member has no
rows), quoting text that holds commas, quotes or line breaks and doubling
embedded quotes so it reads back unchanged. Rows are counted while they are
written (``observe``), so no second pass is needed for the manifest.

Each write goes to a new version folder of the bundle, and a ``_LATEST``
file names it; writing a bundle of the same name again makes the new version
the current one without touching the old files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
LATEST_MARKER = "_LATEST"


def write_csv(df: DataFrame, path: str) -> int:
    """Write one CSV folder and return its row count."""
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("errorifexists")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return int(obs.get.get("rows", 0))


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.option("multiLine", "true")
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def latest_version(spark: SparkSession, bundle_dir: str) -> str | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(os.path.join(bundle_dir, LATEST_MARKER))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return os.path.join(bundle_dir, reader.readLine().strip())
    finally:
        reader.close()


def export_bundle(spark: SparkSession, members: dict[str, DataFrame], out_dir: str, bundle: str) -> DataFrame:
    """Write every member as a CSV folder in a new version of the bundle; return the manifest."""
    version = uuid.uuid4().hex
    bundle_dir = os.path.join(out_dir, bundle)
    rows = []
    for name, df in members.items():
        count = write_csv(df, os.path.join(bundle_dir, version, name))
        rows.append((name, count, len(df.columns), os.path.join(bundle_dir, version, name)))
    _write_text(spark, os.path.join(bundle_dir, LATEST_MARKER), version)
    manifest = spark.createDataFrame(rows, "member string, row_count bigint, columns int, path string")
    return manifest
