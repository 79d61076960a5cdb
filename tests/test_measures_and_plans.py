"""Measure model totals and the shape of the physical plans of the main jobs."""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

import pytest
from builders import feed_frames, kpi_fixture, layer
from pyspark.sql import functions as F
from revcycle.operators.filters import ClaimFilter
from revcycle.operators.kpis import KpiInputs
from revcycle.operators.ledger import claim_book
from revcycle.plans import  report_jobs, series_jobs
from revcycle.plans.common import open_silver
from revcycle.sources.feeds import FeedSet
from revcycle.sources.silver_store import SilverStore


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return open_silver(spark, os.path.join(data_root, "odd"))


def _total(df, column):
    return float(df.agg(F.sum(column)).first()[0] or 0)


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    
    report_jobs.kpi_scorecard, report_jobs.segment_scorecards, report_jobs.process_kpis,
    series_jobs.kpi_forecasts])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_filtered_ledger_equals_sums_of_its_own_payments_and_adjustments(silver):
    flt = ClaimFilter("2024-03-05", "2024-09-10", payer_id="PYR007")
    claims = silver.table("claims").where("payer_id = 'PYR007' AND date_of_service BETWEEN '2024-03-05' AND '2024-09-10'")
    paid = silver.table("payments").groupBy("claim_id").agg(F.sum("payment_amount").alias("paid"), F.count("*").alias("n"))
    adjusted = silver.table("adjustments").groupBy("claim_id").agg(F.sum("adjustment_amount").alias("adjusted"))
    want = claims.join(paid, "claim_id", "left").join(adjusted, "claim_id", "left").na.fill(0).select(
        "claim_id", "total_charge_amount", "paid", "n", "adjusted").collect()
    got = KpiInputs(silver, flt).ledger.select(
        "claim_id", "total_charge_amount", "paid", "payment_count", "adjustments_total").collect()
    assert got and sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_whole_claims_are_not_moved_to_their_encounters(spark):
    silver = layer(spark, kpi_fixture())
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as with tables too large to be sent to every task
    try:
        silver.attach("claims", silver.versions("claims").localCheckpoint())
        plan = _plan(claim_book(silver))
    finally:
        spark.conf.set(limit, usual)
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(encounter_id", plan)
    assert moved and not any("total_charge_amount" in columns for columns in moved)


def test_the_claim_book_is_written_once_per_load(spark, scratch):
    rows = kpi_fixture()
    store = SilverStore(spark, scratch)
    store.load(feed_frames(spark, rows))
    silver = store.layer(FeedSet.from_frames(spark, {}))
    first = set(claim_book(silver).inputFiles())
    again = store.layer(FeedSet.from_frames(spark, {}))
    assert first and set(claim_book(again).inputFiles()) == first
    assert KpiInputs(again).ledger.where("claim_id = 'CLM003'").first()["paid"] == 1000
    more = dict(rows["payments"][0], payment_id="PAY010", claim_id="CLM003", _line=90)
    store.load({"payments": feed_frames(spark, {"payments": [more]})["payments"]})
    later = store.layer(FeedSet.from_frames(spark, {}))
    assert KpiInputs(later).ledger.where("claim_id = 'CLM003'").first()["paid"] == 1900
