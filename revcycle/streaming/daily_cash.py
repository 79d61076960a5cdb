"""Cash posted by payment date and payer, maintained as the payment feed arrives as a stream.

Each payment counts once, in its newest valid version, so a payment that is sent again moves from its old date or
payer to the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.columns import money_sum
from revcycle.operators.silver import SilverLayer
from revcycle.streaming.newest import read_newest, run_newest_stream


def run_daily_cash_stream(spark: SparkSession, source: str, parents: SilverLayer, state_dir: str, **trigger):
    """Start (or resume) the stream over the payment files at ``source``; returns the StreamingQuery."""
    return run_newest_stream(spark, source, "payments", ("payment_date", "payer_id", "payment_amount"), parents, state_dir,
                             **trigger)


def read_daily_cash(spark: SparkSession, state_dir: str, parents: SilverLayer) -> DataFrame:
    """Cash and payment count per (payment_date, payer_id) of payments whose claim is known by now."""
    return read_newest(spark, state_dir, "payments", parents).groupBy("payment_date", "payer_id").agg(
        F.count("*").alias("payment_count"), money_sum("payment_amount").alias("cash"))
