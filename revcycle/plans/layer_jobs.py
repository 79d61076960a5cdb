"""Refreshing every layer in one run: bronze, silver with quarantine, and the published views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revcycle.operators import silver as SV
from revcycle.operators.gold import publish_views
from revcycle.plans import silver_jobs
from revcycle.schema import FEED_TABLES, FIXED_TABLES
from revcycle.session import run_folder
from revcycle.sources.feeds import FeedSet
from revcycle.sources.landing import land_feeds, merge_bronze, read_bronze
from revcycle.sources.silver_store import SilverStore


def refresh_layers(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Land new feed files into bronze, merge them from there into silver, publish the views; return layer counts.

    A refresh of the same ``warehouse_dir`` goes on where the last one ended: logged files are skipped, a feed that
    is missing keeps its rows, and only what changed is merged. Views ``bronze_*``, ``silver_*`` and ``gold_*`` are
    registered in the session for ad-hoc SQL.
    """
    target = warehouse_dir or run_folder(spark, "layers")
    bronze_dir, log_dir = os.path.join(target, "bronze"), os.path.join(target, "load_log")
    feeds = FeedSet(spark, data_dir)
    land_feeds(feeds, bronze_dir, log_dir, skip_logged=True)
    store = SilverStore(spark, os.path.join(target, "silver"))
    merge_bronze(bronze_dir, log_dir, store, {name: feeds[name] for name in FIXED_TABLES})
    bronze = {name: read_bronze(spark, bronze_dir, log_dir, name) for name in FEED_TABLES}
    silver = store.layer(FeedSet.from_frames(spark, bronze | {name: feeds[name] for name in FIXED_TABLES}))
    publish_views(silver, bronze)
    return SV.layer_row_counts(silver)


# The refresh returns the layer counts, so their statement is the same.
REFRESH_LAYERS_SQL = silver_jobs.LAYER_ROW_COUNTS_SQL
