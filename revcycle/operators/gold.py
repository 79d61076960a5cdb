"""Gold aggregates: unfiltered summaries published as named views.

Rates here are fractions from 0 to 1, null on a zero denominator, and only
status ``Denied`` counts as denied. Every child table is summed at its own
grain (per claim or per encounter) before it meets its parent, so no claim
total or charge line is repeated by a one-to-many join.

With ``joined_rows=True`` the views instead give the figures a row-level join
of claims to payments (and, for departments, to charge lines) produces, where
a claim's values repeat once per joined row. They are computed with a per-claim
weight, not by performing the fan-out, so they cost the same as the default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.functions.columns import (
    MONEY_TOTAL, aging_bucket, count_if, money_sum, month_label, ratio_or_null)
from revcycle.operators.ledger import claim_book
from revcycle.operators.silver import SilverLayer

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def _claims_with_paid(silver: SilverLayer, joined_rows: bool = False) -> DataFrame:
    """Silver claims with their paid total and a row weight ``_w``.

    ``_w`` is 1, or with ``joined_rows`` the number of rows the claim has in a
    row-level join to its payments (its payment count, at least 1). Weighting by
    it reproduces figures that sum claim values over such a join, without
    performing the fan-out.
    """
    weight = F.greatest(F.col("payment_count"), F.lit(1)) if joined_rows else F.lit(1)
    return claim_book(silver).withColumn("_w", weight.cast("long"))


def _weighted_money(c: str) -> Column:
    return money_sum(F.col(c) * F.col("_w"))


def _weighted_count(condition) -> Column:
    return F.sum(F.when(condition, F.col("_w")).otherwise(F.lit(0))).cast("long")


def gold_monthly_kpis(silver: SilverLayer, joined_rows: bool = False) -> DataFrame:
    claims = _claims_with_paid(silver, joined_rows)
    out = claims.groupBy(month_label("date_of_service").alias("period")).agg(
        F.count(F.lit(1)).alias("total_claims"), _weighted_money("total_charge_amount").alias("total_charges"),
        money_sum("paid").alias("total_payments"), _weighted_count(F.col("is_clean_claim") == 1).alias("clean"),
        _weighted_count(F.col("claim_status") == "Denied").alias("denied"), F.sum("_w").alias("rows"))
    return out.select("period", "total_claims", "total_charges", "total_payments",
                      ratio_or_null("clean", "rows").alias("clean_claim_rate"),
                      ratio_or_null("denied", "rows").alias("denial_rate"),
                      ratio_or_null("total_payments", "total_charges").alias("gross_collection_rate")
                      ).orderBy("period")


def gold_payer_performance(silver: SilverLayer, joined_rows: bool = False) -> DataFrame:
    """Every payer, including payers without claims."""
    per_payer = _claims_with_paid(silver, joined_rows).groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum(F.col("total_charge_amount") * F.col("_w")).cast(MONEY_TOTAL).alias("total_charges"),
        money_sum("paid").alias("total_payments"), _weighted_count(F.col("claim_status") == "Denied").alias("denied"),
        F.sum("_w").alias("rows"))
    payers = silver.table("payers").select("payer_id", "payer_name", "payer_type")
    out = payers.join(per_payer, "payer_id", "left")
    return out.select(
        "payer_id", "payer_name", "payer_type",
        F.coalesce(F.col("total_claims"), F.lit(0)).cast("long").alias("total_claims"), "total_charges",
        F.coalesce(F.col("total_payments"), F.lit(0)).cast(MONEY_TOTAL).alias("total_payments"),
        ratio_or_null("denied", "rows").alias("denial_rate"),
        ratio_or_null(F.coalesce(F.col("total_payments"), F.lit(0)), "total_charges").alias("gross_collection_rate"),
    ).orderBy(F.desc("total_payments"), "payer_id")


def gold_department_performance(silver: SilverLayer, joined_rows: bool = False) -> DataFrame:
    """All encounters by department, with charge-line totals and payments on their claims.

    With ``joined_rows``, each charge line counts once per (claim, payment) row of its encounter and each
    payment once per charge line, as a row-level join of the four tables does.
    """
    zero = F.lit(0).cast(MONEY_TOTAL)
    lines = silver.table("charges").groupBy("encounter_id").agg(
        F.sum("charge_amount").cast(MONEY_TOTAL).alias("line_charges"), F.count(F.lit(1)).alias("lines"))
    paid = claim_book(silver).groupBy("encounter_id").agg(
        F.sum("paid").cast(MONEY_TOTAL).alias("enc_paid"),
        F.sum(F.greatest(F.col("payment_count"), F.lit(1))).alias("claim_rows"))
    enc = (silver.table("encounters").select("encounter_id", "department")
           .join(lines, "encounter_id", "left").join(paid, "encounter_id", "left"))
    if joined_rows:
        charge_w = F.greatest(F.coalesce(F.col("claim_rows"), F.lit(0)), F.lit(1))
        pay_w = F.greatest(F.coalesce(F.col("lines"), F.lit(0)), F.lit(1))
        enc = (enc.withColumn("line_charges", F.col("line_charges") * charge_w)
                  .withColumn("enc_paid", F.col("enc_paid") * pay_w))
    out = enc.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.coalesce(F.sum("line_charges"), zero).cast(MONEY_TOTAL).alias("total_charges"),
        F.coalesce(F.sum("enc_paid"), zero).cast(MONEY_TOTAL).alias("total_payments"))
    return out.withColumn("revenue_per_encounter", ratio_or_null("total_payments", "total_encounters")
                          ).orderBy(F.desc("total_payments"))


def gold_ar_aging(silver: SilverLayer, as_of: dt.date = DEFAULT_AS_OF, joined_rows: bool = False) -> DataFrame:
    """Claims not in status Paid, by age bucket; empty buckets are absent."""
    claims = _claims_with_paid(silver, joined_rows).filter(~F.col("claim_status").eqNullSafe("Paid"))
    bucket = aging_bucket(F.datediff(F.lit(as_of), F.col("date_of_service")), " days")
    out = claims.groupBy(bucket.alias("aging_bucket")).agg(
        F.sum("_w").cast("long").alias("claim_count"), _weighted_money("total_charge_amount").alias("total_billed"),
        money_sum("paid").alias("total_collected"))
    return out.withColumn("outstanding_balance",
                          (F.col("total_billed") - F.col("total_collected")).cast(MONEY_TOTAL))


def gold_denial_analysis(silver: SilverLayer) -> DataFrame:
    out = silver.table("denials").groupBy("denial_reason_code", "denial_reason_description").agg(
        F.count(F.lit(1)).alias("denial_count"), money_sum("denied_amount").alias("total_denied"),
        money_sum("recovered_amount").alias("total_recovered"),
        count_if(F.col("appeal_status") == "Won").alias("won"))
    return out.select("denial_reason_code", "denial_reason_description", "denial_count", "total_denied",
                      "total_recovered", ratio_or_null("won", "denial_count").alias("appeal_success_rate")
                      ).orderBy(F.desc("denial_count"))


GOLD_VIEWS = {
    "gold_monthly_kpis": gold_monthly_kpis,
    "gold_payer_performance": gold_payer_performance,
    "gold_department_performance": gold_department_performance,
    "gold_ar_aging": gold_ar_aging,
    "gold_denial_analysis": gold_denial_analysis,
}


def publish_views(silver: SilverLayer, bronze: dict[str, DataFrame] | None = None) -> list[str]:
    """Register gold, silver and (optionally) bronze tables as temporary views.

    Returns the view names. Views are lazy: a query over them plans from the
    feeds, or from written tables when the layer was built from them.
    """
    names = []
    for name, build in GOLD_VIEWS.items():
        build(silver).createOrReplaceTempView(name)
        names.append(name)
    for name, df in silver.all_tables().items():
        df.createOrReplaceTempView(f"silver_{name}")
        names.append(f"silver_{name}")
    for name, df in (bronze or {}).items():
        df.createOrReplaceTempView(f"bronze_{name}")
        names.append(f"bronze_{name}")
    return names
