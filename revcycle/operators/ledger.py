"""The claim ledger: one row per filtered claim with its money summed.

Payments and adjustments are summed per ``claim_id`` *before* they meet the
claims, so a claim paid twice is never counted twice and its billed amount
stays as billed. The sums are partial aggregations, reduced on the map side
before the shuffle on ``claim_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.columns import MONEY_TOTAL, count_if, month_label
from revcycle.operators.silver import SilverLayer

LEDGER_COLUMNS = ("claim_id", "payer_id", "encounter_id", "date_of_service", "submission_date",
                  "period", "total_charge_amount", "claim_status", "is_clean_claim", "paid",
                  "payment_count", "adjustments_total", "contractual", "writeoff")
MONEY_SUMS = ("paid", "adjustments_total", "contractual", "writeoff")
CHILD_COUNTS = ("payment_count", "accurate_count", "appealed", "won")


def payments_per_claim(silver: SilverLayer, claim_ids: DataFrame | None = None) -> DataFrame:
    """Paid total, payments and accurate payments per claim, optionally only for the given claim ids."""
    pays = silver.table("payments")
    if claim_ids is not None:
        pays = pays.join(claim_ids, "claim_id", "left_semi")
    return (pays.groupBy("claim_id")
            .agg(F.sum("payment_amount").cast(MONEY_TOTAL).alias("paid"),
                 F.count(F.lit(1)).alias("payment_count"),
                 count_if(F.col("is_accurate_payment") == 1).alias("accurate_count")))


def adjustments_per_claim(silver: SilverLayer, claim_ids: DataFrame | None = None) -> DataFrame:
    """Adjustment totals per claim (all, contractual, write-off), optionally only for the given claim ids."""
    adjs = silver.table("adjustments")
    if claim_ids is not None:
        adjs = adjs.join(claim_ids, "claim_id", "left_semi")
    amount = F.col("adjustment_amount")
    code = F.col("adjustment_type_code")
    return (adjs.groupBy("claim_id")
            .agg(F.sum(amount).cast(MONEY_TOTAL).alias("adjustments_total"),
                 F.sum(F.when(code == "CONTRACTUAL", amount)).cast(MONEY_TOTAL).alias("contractual"),
                 F.sum(F.when(code == "WRITEOFF", amount)).cast(MONEY_TOTAL).alias("writeoff")))


def appeals_per_claim(silver: SilverLayer) -> DataFrame:
    """Denials under appeal and appeals won per claim."""
    status = F.col("appeal_status")
    return silver.table("denials").groupBy("claim_id").agg(
        count_if(status.isin("Won", "Lost", "In Progress")).alias("appealed"), count_if(status == "Won").alias("won"))


def claim_book(silver: SilverLayer) -> DataFrame:
    """Every silver claim with its encounter's attributes and its money and appeals summed.

    A stored silver layer keeps the book in folders by service month (``period``). Payments, adjustments and
    denials are then grouped once per load, whatever number of figures is read from it, and a request for
    some months reads the files of those months.
    """
    def build() -> DataFrame:
        claims = silver.table("claims")
        encounters = silver.table("encounters").select("encounter_id", "department", "encounter_type", "provider_id")
        # only the two keys go to the encounters, so whole claims move once, by claim_id
        visits = claims.select("claim_id", "encounter_id").join(encounters, "encounter_id").drop("encounter_id")
        rows = (claims.join(payments_per_claim(silver), "claim_id", "left")
                .join(adjustments_per_claim(silver), "claim_id", "left").join(appeals_per_claim(silver), "claim_id", "left")
                .join(visits, "claim_id", "left"))
        money = {c: F.coalesce(F.col(c), F.lit(0).cast(MONEY_TOTAL)) for c in MONEY_SUMS}
        counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in CHILD_COUNTS}
        return rows.withColumns(money | counts | {"period": month_label("date_of_service")})

    return silver.derived("claim_book", build, "period")
