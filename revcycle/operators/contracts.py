"""Pricing bills line by line at the payers' contracted rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.columns import MONEY_TOTAL, money_sum
from revcycle.operators.ledger import payments_per_claim
from revcycle.operators.silver import SilverLayer

BILL = ["encounter_id", "payer_id"]


def paid_bills(silver: SilverLayer, claims: DataFrame) -> DataFrame:
    """One row per encounter and payer with a payment: a claim that is submitted again is still one bill."""
    paid = payments_per_claim(silver, claims.select("claim_id"))
    bills = claims.join(paid, "claim_id", "left").groupBy(*BILL).agg(
        F.count("*").alias("claim_count"), money_sum("paid").alias("paid"), F.sum("payment_count").alias("_payments"))
    return bills.where("_payments > 0").drop("_payments")


def price_lines(bills: DataFrame, charges: DataFrame, rates: DataFrame) -> DataFrame:
    """Every charge line of each bill with its ``rate`` and ``price``.

    The rate is the one in force on the service date: the latest that took effect by then for the bill's payer
    and the line's procedure code. A line without a rate or without units has no price. All terms of a payer and
    code are one row, so each line meets one row however often the rate was changed.
    """
    terms = rates.groupBy("payer_id", "cpt_code").agg(
        F.sort_array(F.collect_set(F.struct("effective_date", "allowed_amount"))).alias("_terms"))
    lines = bills.select(*BILL).join(charges.select("encounter_id", "charge_id", "cpt_code", "service_date", "units"), "encounter_id")
    in_force = F.filter("_terms", lambda term: term["effective_date"] <= F.col("service_date"))
    rate = F.try_element_at(in_force, F.lit(-1))["allowed_amount"]
    return lines.join(terms, ["payer_id", "cpt_code"], "left").withColumn("rate", rate).select(
        *BILL, "charge_id", "cpt_code", "service_date", "units", "rate", (F.col("units") * F.col("rate")).cast(MONEY_TOTAL).alias("price"))


def bill_shortfalls(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Expected and paid amount per bill; ``underpaid`` is null where a line has no price or there is no line."""
    priced = lines.groupBy(*BILL).agg(F.count("*").alias("line_count"), F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
                                      money_sum("price").alias("expected"))
    zero = F.lit(0)
    joined = bills.join(priced, BILL, "left").select(
        *BILL, "claim_count", F.coalesce("line_count", zero).alias("line_count"),
        F.coalesce("unpriced_lines", zero).alias("unpriced_lines"), F.coalesce("expected", zero).cast(MONEY_TOTAL).alias("expected"), "paid")
    gap = F.greatest(F.col("expected") - F.col("paid"), zero).cast(MONEY_TOTAL)
    return joined.withColumn("underpaid", F.when((F.col("line_count") > 0) & (F.col("unpriced_lines") == 0), gap))


def underpaid_by_payer(shortfalls: DataFrame) -> DataFrame:
    """Total shortfall of each payer, largest first."""
    return shortfalls.groupBy("payer_id").agg(money_sum("underpaid").alias("underpaid")).orderBy(F.desc("underpaid"), "payer_id")
