"""Current status of every claim, maintained as the claim feed arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.operators.silver import SilverLayer
from revcycle.streaming.newest import read_newest, run_newest_stream


def run_claim_status_stream(spark: SparkSession, source: str, parents: SilverLayer, state_dir: str, **trigger):
    """Start (or resume) the stream over the claim files at ``source``; returns the StreamingQuery."""
    return run_newest_stream(spark, source, "claims", ("claim_status", "is_clean_claim"), parents, state_dir, **trigger)


def read_current_status(spark: SparkSession, state_dir: str, parents: SilverLayer) -> DataFrame:
    """Status of each claim whose encounter, patient and payer are known by now."""
    return read_newest(spark, state_dir, "claims", parents).select(
        "claim_id", "claim_status", "is_clean_claim", F.col("_loaded_at").alias("loaded_at"))
