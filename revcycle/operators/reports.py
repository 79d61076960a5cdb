"""Derived reports: waterfalls, summaries, drill-downs, rankings and roll-ups.

A drill-down is computed for every payer, department or provider in one job;
choosing one is a filter on the output. Rankings use ``row_number`` over the
already-aggregated rows, and a top-k cut is the feature of those reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.columns import (
    MONEY_TOTAL, as_double, count_if, div_or_zero, is_denied, money_sum, month_label, pct,
    round_half_up)
from revcycle.operators import kpis as K
from revcycle.operators.filters import DEFAULT_END, DEFAULT_START, ClaimFilter, filter_book, in_date_range
from revcycle.operators.scorecard import grade_figures
from revcycle.operators.silver import SilverLayer


def _range(start_date, end_date) -> ClaimFilter:
    return ClaimFilter(start_date, end_date)


def _claims_in_range(silver: SilverLayer, start_date, end_date) -> DataFrame:
    return filter_book(silver, _range(start_date, end_date))


def _encounters_in_range(silver: SilverLayer, start_date, end_date) -> DataFrame:
    return silver.table("encounters").filter(in_date_range("date_of_service", _range(start_date, end_date)))


def _metric_rows(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return one_row.unpivot([], names, name_col, value_col)


# -- date-range summaries ------------------------------------------------------

def monthly_volume(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Encounters and claims per service month, each on its own service date."""
    enc = (_encounters_in_range(silver, start_date, end_date)
           .groupBy(month_label("date_of_service").alias("period")).agg(F.count(F.lit(1)).alias("encounters")))
    clm = (_claims_in_range(silver, start_date, end_date)
           .groupBy(month_label("date_of_service").alias("period")).agg(F.count(F.lit(1)).alias("claims")))
    out = enc.join(clm, "period", "full_outer")
    return out.select("period", F.coalesce(F.col("encounters"), F.lit(0)).cast("long").alias("encounters"),
                      F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims")).orderBy("period")


def _range_totals(silver: SilverLayer, start_date, end_date) -> DataFrame:
    """One row of money totals for claims in range and their payments, adjustments, denials."""
    claims = _claims_in_range(silver, start_date, end_date)
    zero = F.lit(0).cast(MONEY_TOTAL)
    denied = silver.table("denials").groupBy("claim_id").agg(
        F.sum("denied_amount").cast(MONEY_TOTAL).alias("denied"),
        F.sum("recovered_amount").cast(MONEY_TOTAL).alias("recovered"))
    rows = (claims.select("claim_id", "total_charge_amount", "paid", "adjustments_total", "writeoff")
            .join(denied, "claim_id", "left"))
    return rows.agg(
        money_sum("total_charge_amount").alias("total_charges"),
        F.coalesce(F.sum("paid"), zero).cast(MONEY_TOTAL).alias("total_payments"),
        F.coalesce(F.sum("adjustments_total"), zero).cast(MONEY_TOTAL).alias("total_adjustments"),
        F.coalesce(F.sum("writeoff"), zero).cast(MONEY_TOTAL).alias("bad_debt"),
        F.coalesce(F.sum("denied"), zero).cast(MONEY_TOTAL).alias("denied"),
        F.coalesce(F.sum("recovered"), zero).cast(MONEY_TOTAL).alias("recovered"))


def revenue_waterfall(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Charges, minus adjustments, minus lost denials, a balancing step, and net revenue."""
    t = _range_totals(silver, start_date, end_date)
    adj = (-F.col("total_adjustments")).cast(MONEY_TOTAL)
    lost = (-(F.col("denied") - F.col("recovered"))).cast(MONEY_TOTAL)
    balance = (F.col("total_payments") - F.col("total_charges") - adj - lost).cast(MONEY_TOTAL)
    def step(number: int, label: str, amount):
        return F.struct(F.lit(number).alias("step"), F.lit(label).alias("label"),
                        amount.cast(MONEY_TOTAL).alias("amount"))

    steps = t.select(F.explode(F.array(
        step(1, "total_charges", F.col("total_charges")), step(2, "adjustments", adj),
        step(3, "denials_lost", lost), step(4, "collections", balance),
        step(5, "net_revenue", F.col("total_payments")))).alias("s"))
    return steps.select(F.col("s.step").cast("int").alias("step"), F.col("s.label").alias("label"),
                        F.col("s.amount").cast(MONEY_TOTAL).alias("amount"))


def financial_summary(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    t = _range_totals(silver, start_date, end_date).withColumn("net_revenue", F.col("total_payments"))
    names = ["total_charges", "total_payments", "total_adjustments", "bad_debt", "net_revenue"]
    return _metric_rows(t.select(*names), names, "metric", "amount").select(
        "metric", F.col("amount").cast(MONEY_TOTAL).alias("amount"))


def monthly_cash_flow(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    claims = _claims_in_range(silver, start_date, end_date)
    out = claims.groupBy(month_label("date_of_service").alias("period")).agg(
        money_sum("total_charge_amount").alias("charges"), money_sum("paid").alias("payments"))
    return out.withColumn("net", (F.col("payments") - F.col("charges")).cast(MONEY_TOTAL)).orderBy("period")


# -- reports over the KPIs -----------------------------------------------------

def collection_rate_trend(k: K.KpiInputs) -> DataFrame:
    """Monthly gross and net collection rates from one aggregate of the ledger."""
    monthly = k.ledger.groupBy("period").agg(
        money_sum("total_charge_amount").alias("charges"), money_sum("paid").alias("payments"),
        money_sum("contractual").alias("contractual_adj"))
    return monthly.select("period", pct("payments", "charges").alias("gcr"),
                          pct("payments", F.col("charges") - F.col("contractual_adj")).alias("ncr")
                          ).orderBy("period")


def claim_status_mix(k: K.KpiInputs) -> DataFrame:
    return (k.fc.groupBy("claim_status").agg(F.count(F.lit(1)).alias("claim_count"))
            .orderBy(F.desc("claim_count")))


def dirty_claim_summary(k: K.KpiInputs) -> DataFrame:
    rows = K.clean_claim_breakdown(k)
    return rows.agg(
        F.coalesce(F.sum("claim_count"), F.lit(0)).cast("long").alias("dirty_claims"),
        money_sum("total_charges").alias("charges_at_risk"),
        # highest count wins; among equal counts the smallest reason text
        F.min_by("fail_reason", F.struct((-F.col("claim_count")).alias("c"), F.col("fail_reason").alias("r")))
        .alias("top_reason"))


def ar_current_share(k: K.KpiInputs, as_of=K.DEFAULT_AS_OF) -> DataFrame:
    buckets = K.ar_aging(k, as_of)
    current = F.when(F.col("bucket").isin("0-30", "31-60"), F.col("total_ar"))
    out = buckets.agg(money_sum("total_ar").alias("total_ar"), money_sum(current).alias("current_ar"))
    return out.withColumn("pct_within_60", pct("current_ar", "total_ar"))


def payer_comparison(k: K.KpiInputs, joined_rows: bool = False) -> DataFrame:
    """Payer mix beside denial rate, both from one aggregate of the ledger."""
    charge = F.col("total_charge_amount") * K.joined_row_weight(joined_rows)
    per_payer = k.ledger.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("claim_count"), money_sum(charge).alias("total_charges"),
        money_sum("paid").alias("total_payments"), count_if(is_denied()).alias("denied"))
    payers = k.silver.table("payers").select("payer_id", "payer_name", "payer_type")
    out = per_payer.join(payers, "payer_id", "left")
    return out.select("payer_id", "payer_name", "payer_type", "claim_count", "total_charges", "total_payments",
                      round_half_up(pct("total_payments", "total_charges"), 2).alias("collection_rate"),
                      round_half_up(pct("denied", "claim_count"), 2).alias("denial_rate")
                      ).orderBy(F.desc("total_payments"))


def payer_type_summary(k: K.KpiInputs, joined_rows: bool = False) -> DataFrame:
    out = K.payer_mix(k, joined_rows).groupBy("payer_type").agg(
        F.sum("claim_count").cast("long").alias("claims"), money_sum("total_charges").alias("charges"),
        money_sum("total_payments").alias("payments"))
    return out.withColumn("collection_rate", round_half_up(pct("payments", "charges"), 2))


def provider_peer_comparison(k: K.KpiInputs) -> DataFrame:
    """Each provider against unweighted provider means.

    The means are windows over the provider rows (one row per provider), so
    the provider aggregate is computed once.
    """
    perf = K.provider_performance(k).select("provider_id", "collection_rate", "denial_rate", "clean_claim_rate")
    everyone = Window.partitionBy(F.lit(1))
    out = perf.select(
        "*", F.avg("collection_rate").over(everyone).alias("mean_collection_rate"),
        F.avg("denial_rate").over(everyone).alias("mean_denial_rate"),
        F.avg("clean_claim_rate").over(everyone).alias("mean_clean_claim_rate"),
        F.sum(F.when(F.col("denial_rate") > 15, 1).otherwise(0)).over(everyone).cast("long")
        .alias("high_denial_providers"))
    return out.select(
        "provider_id", "collection_rate", "denial_rate", "mean_collection_rate", "mean_denial_rate",
        "mean_clean_claim_rate", "high_denial_providers",
        round_half_up(F.col("collection_rate") - F.col("mean_collection_rate"), 1).alias("collection_diff"),
        round_half_up(F.col("denial_rate") - F.col("mean_denial_rate"), 1).alias("denial_diff"))


def cpt_concentration(k: K.KpiInputs) -> DataFrame:
    rows = K.cpt_analysis(k)
    order = Window.orderBy(F.desc("total_charges"), F.asc("cpt_code"), F.asc_nulls_first("cpt_description"))
    ranked = rows.withColumn("_rank", F.row_number().over(order))
    out = ranked.agg(
        F.count(F.lit(1)).alias("row_count"), money_sum("total_charges").alias("total_charges"),
        F.countDistinct(F.when(F.col("denial_rate") > 15, F.col("cpt_code"))).alias("high_denial_codes"),
        money_sum(F.when(F.col("_rank") <= 10, F.col("total_charges"))).alias("top10"))
    return out.select("row_count", "total_charges", "high_denial_codes",
                      pct("top10", "total_charges").alias("top10_pct"))


def top_denial_reasons(k: K.KpiInputs, top: int = 10) -> DataFrame:
    rows = K.denial_reasons(k)
    order = Window.orderBy(F.desc("denial_count"), F.asc_nulls_last("denial_reason_code"),
                           F.asc_nulls_last("denial_reason_description"))
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("rank", "denial_reason_code", "denial_reason_description", "denial_count",
                         "total_denied_amount", "total_recovered", "recovery_rate").orderBy("rank")


def _rankings(rows: DataFrame, specs: list[tuple[str, str, bool, object]], keys: list[str],
              top: int) -> DataFrame:
    """Several top-k lists over the same aggregated rows, one row per (ranking, rank).

    Every row is repeated once per ranking it takes part in, carrying that
    ranking's metric; one window partitioned by ranking then numbers them, so
    the rows are computed once for all rankings.
    """
    choices = []
    for name, metric, descending, condition in specs:
        value = as_double(metric)
        # the sort key is the value itself for ascending lists and its negation for descending ones
        order = -value if descending else value
        keep = F.lit(True) if condition is None else condition
        choices.append(F.when(keep, F.struct(F.lit(name).alias("ranking"), value.alias("value"),
                                             order.alias("order"))))
    tagged = rows.select(*keys, F.explode(F.array(*choices)).alias("_r")).filter(F.col("_r").isNotNull())
    tagged = tagged.select(*keys, "_r.ranking", "_r.value", "_r.order")
    w = Window.partitionBy("ranking").orderBy(F.asc_nulls_last("order"), *[F.asc_nulls_first(c) for c in keys])
    ranked = tagged.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("ranking", "rank", *keys, "value")


def provider_rankings(k: K.KpiInputs, top: int = 15) -> DataFrame:
    rows = K.provider_performance(k)
    specs = [("top_payments", "total_payments", True, None),
             ("top_denial_rate", "denial_rate", True, None),
             ("top_payment_per_encounter", "avg_payment_per_encounter", True, None),
             ("bottom_clean_rate", "clean_claim_rate", False, None)]
    return _rankings(rows, specs, ["provider_id"], top)


def cpt_rankings(k: K.KpiInputs, top: int = 15, min_charges: int = 10) -> DataFrame:
    rows = K.cpt_analysis(k)
    specs = [("top_charges", "total_charges", True, None),
             ("top_unit_charge", "avg_charge_per_unit", True, None),
             ("top_denial_rate", "denial_rate", True, F.col("charge_count") >= min_charges)]
    return _rankings(rows, specs, ["cpt_code", "cpt_description"], top)


def underpayment_summary(k: K.KpiInputs) -> DataFrame:
    """Headline recoverable underpayment, from one aggregate of the priced payments."""
    total = k.priced_payments().agg(
        money_sum("gap").alias("total_recoverable"), money_sum("allowed_amount").alias("_allowed"),
        count_if(F.col("gap") > 0).alias("underpaid_count"))
    return total.select("total_recoverable", pct("total_recoverable", "_allowed").alias("pct_of_allowed"),
                        "underpaid_count", div_or_zero("total_recoverable", "underpaid_count").alias("mean_shortfall"))


def patient_responsibility_summary(k: K.KpiInputs) -> DataFrame:
    rows = K.patient_responsibility_by_payer(k)
    self_pay = F.lower(F.col("payer_type")).contains("self")
    out = rows.agg(money_sum("total_patient_resp").alias("total_patient_resp"),
                   money_sum("total_allowed").alias("_allowed"),
                   F.avg("avg_patient_resp").alias("mean_payer_avg"),
                   money_sum(F.when(self_pay, F.col("total_patient_resp"))).alias("self_pay_resp"))
    return out.select("total_patient_resp", pct("total_patient_resp", "_allowed").alias("pct_of_allowed"),
                      "mean_payer_avg", "self_pay_resp")


def patient_responsibility_rollups(k: K.KpiInputs) -> DataFrame:
    by_payer = K.patient_responsibility_by_payer(k)
    by_dept = K.patient_responsibility_by_dept(k)
    types = by_payer.groupBy(F.col("payer_type").alias("value")).agg(
        money_sum("total_patient_resp").alias("total_patient_resp"), money_sum("total_allowed").alias("_allowed"))
    types = types.select(F.lit("payer_type").alias("dimension"), "value", "total_patient_resp",
                         round_half_up(pct("total_patient_resp", "_allowed"), 1).alias("rate"))
    # department and encounter type totals from one pass over the department rows
    dims = F.explode(F.array(
        F.struct(F.lit("department").alias("dimension"), F.col("department").alias("value")),
        F.struct(F.lit("encounter_type").alias("dimension"), F.col("encounter_type").alias("value"))))
    dept = (by_dept.select("total_patient_resp", dims.alias("_d"))
            .groupBy(F.col("_d.dimension").alias("dimension"), F.col("_d.value").alias("value"))
            .agg(money_sum("total_patient_resp").alias("total_patient_resp"))
            .withColumn("rate", F.lit(None).cast("double")))
    return types.unionByName(dept)


# -- drill-downs for every member at once ----------------------------------------

def payer_drilldown(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    claims = _claims_in_range(silver, start_date, end_date)
    per_payer = claims.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("claim_count"), money_sum("total_charge_amount").alias("total_charges"),
        money_sum("paid").alias("total_payments"), count_if(is_denied()).alias("denied_count"))
    payers = silver.table("payers").select("payer_id", "payer_name")
    return per_payer.join(payers, "payer_id", "left").select(
        "payer_id", "payer_name", "claim_count", "total_charges", "total_payments", "denied_count")


def payer_status_mix(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Claim status counts per payer, for drilling into any payer."""
    claims = _claims_in_range(silver, start_date, end_date)
    return claims.groupBy("payer_id", "claim_status").agg(F.count(F.lit(1)).alias("claim_count"))


def payer_claim_detail(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    claims = _claims_in_range(silver, start_date, end_date)
    return claims.select("claim_id", "payer_id", "date_of_service", "claim_status", "total_charge_amount",
                         F.col("paid").alias("total_paid"))


def payer_denial_breakdown(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    claims = _claims_in_range(silver, start_date, end_date).select("claim_id", "payer_id")
    rows = silver.table("denials").join(claims, "claim_id")
    return rows.groupBy("payer_id", "denial_reason_description").agg(F.count(F.lit(1)).alias("denial_count"))


def department_encounter_mix(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    enc = _encounters_in_range(silver, start_date, end_date)
    return enc.groupBy("department", "encounter_type").agg(F.count(F.lit(1)).alias("encounter_count"))


def _department_claims(silver: SilverLayer, start_date, end_date) -> tuple[DataFrame, DataFrame]:
    enc = _encounters_in_range(silver, start_date, end_date).select(
        "encounter_id", "department", "encounter_type", "date_of_service")
    claims = _claims_in_range(silver, start_date, end_date).select(
        "claim_id", "encounter_id", "claim_status", "total_charge_amount", "paid")
    return enc, claims


def department_drilldown(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    enc, claims = _department_claims(silver, start_date, end_date)
    enc = enc.filter(F.col("department").isNotNull())
    enc_counts = enc.groupBy("department").agg(F.count(F.lit(1)).alias("encounter_count"))
    claim_rows = claims.join(enc.select("encounter_id", "department"), "encounter_id")
    claim_counts = claim_rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("claim_count"), money_sum("total_charge_amount").alias("total_charges"),
        money_sum("paid").alias("total_payments"))
    zero = F.lit(0).cast(MONEY_TOTAL)
    return enc_counts.join(claim_counts, "department", "left").select(
        "department", "encounter_count", F.coalesce(F.col("claim_count"), F.lit(0)).cast("long").alias("claim_count"),
        F.coalesce(F.col("total_charges"), zero).alias("total_charges"),
        F.coalesce(F.col("total_payments"), zero).alias("total_payments"))


def department_claim_detail(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Encounter-claim rows; an encounter never billed in range keeps one row with null claim columns."""
    enc, claims = _department_claims(silver, start_date, end_date)
    out = enc.join(claims, "encounter_id", "left")
    return out.select("encounter_id", "claim_id", "department", "encounter_type", "date_of_service",
                      "claim_status", "total_charge_amount",
                      F.col("paid").alias("total_paid"))


def department_status_mix(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    enc, claims = _department_claims(silver, start_date, end_date)
    rows = claims.join(enc.filter(F.col("department").isNotNull()).select("encounter_id", "department"),
                       "encounter_id")
    return rows.groupBy("department", "claim_status").agg(F.count(F.lit(1)).alias("claim_count"))


def department_denial_breakdown(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Denials per department by description; claims and encounters both in range, as in the drill-down."""
    enc, claims = _department_claims(silver, start_date, end_date)
    rows = (silver.table("denials").select("claim_id", "denial_reason_description")
            .join(claims.select("claim_id", "encounter_id"), "claim_id")
            .join(enc.filter(F.col("department").isNotNull()).select("encounter_id", "department"), "encounter_id"))
    return rows.groupBy("department", "denial_reason_description").agg(F.count(F.lit(1)).alias("denial_count"))


def provider_drilldown(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Claim status mix per provider; encounters link claims to providers without a date filter."""
    claims = _claims_in_range(silver, start_date, end_date).select("encounter_id", "claim_status")
    enc = silver.table("encounters").select("encounter_id", "provider_id")
    return (claims.join(enc, "encounter_id").groupBy("provider_id", "claim_status")
            .agg(F.count(F.lit(1)).alias("claim_count")))


def provider_denial_breakdown(silver: SilverLayer, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    claims = _claims_in_range(silver, start_date, end_date).select("claim_id", "encounter_id")
    enc = silver.table("encounters").select("encounter_id", "provider_id")
    rows = silver.table("denials").join(claims, "claim_id").join(enc, "encounter_id")
    return rows.groupBy("provider_id", "denial_reason_description").agg(F.count(F.lit(1)).alias("denial_count"))


# -- unfiltered lifecycle figures ---------------------------------------------

def process_kpis(silver: SilverLayer) -> DataFrame:
    """Thirteen lifecycle figures over the whole silver layer, one aggregate per table."""
    enc = silver.table("encounters").agg(F.count(F.lit(1)).alias("encounter_count"),
                                         F.countDistinct("patient_id").alias("patient_count"))
    charges = silver.table("charges")
    lag = F.when(F.col("post_date").isNotNull() & F.col("service_date").isNotNull(),
                 F.datediff("post_date", "service_date"))
    chg = charges.agg(F.avg(lag).alias("charge_lag_days"),
                      F.sum("charge_amount").cast(MONEY_TOTAL).alias("line_charges"))
    clm = silver.table("claims").agg(
        F.count(F.lit(1)).alias("total_claims"), count_if(F.col("is_clean_claim") == 1).alias("clean"),
        count_if(F.col("claim_status") == "Paid").alias("paid_status"), count_if(is_denied()).alias("denied"),
        F.min("date_of_service").alias("first_service"), F.max("date_of_service").alias("last_service"))
    pays = silver.table("payments")
    priced = F.col("allowed_amount") > 0
    gap = F.when(priced, F.greatest(F.col("allowed_amount") - F.col("payment_amount"), F.lit(0)))
    pay = pays.agg(F.count(F.lit(1)).alias("payment_count"),
                   count_if(F.col("is_accurate_payment") == 1).alias("accurate"),
                   F.sum("payment_amount").cast(MONEY_TOTAL).alias("payments"),
                   F.sum(gap).cast(MONEY_TOTAL).alias("gap_sum"),
                   F.sum(F.when(priced, F.col("allowed_amount"))).cast(MONEY_TOTAL).alias("priced_allowed"),
                   count_if(priced).alias("priced_count"),
                   count_if(priced & (F.col("allowed_amount") - F.col("payment_amount") > 0)).alias("underpaid"))
    status = F.col("appeal_status")
    den = silver.table("denials").agg(
        count_if(status == "Won").alias("won"),
        count_if(status.isNotNull() & (F.trim(status) != "") & (status != "Not Appealed")).alias("appealed"))
    adj = silver.table("adjustments").agg(F.sum("adjustment_amount").cast(MONEY_TOTAL).alias("adjustments"))
    # one row: the claim aggregate, with each other table's one-row aggregate as one scalar subquery
    others = {f"_t{i}": d for i, d in enumerate((enc, chg, pay, den, adj))}
    one = clm.select("*", *[d.select(F.struct(*d.columns)).scalar().alias(name) for name, d in others.items()])
    one = one.select(*clm.columns, *[F.col(f"{name}.{c}").alias(c) for name, d in others.items() for c in d.columns])

    def rate(num, den_):
        return F.when(as_double(den_) > 0, F.lit(100.0) * as_double(num) / as_double(den_))

    span = F.datediff("last_service", "first_service") + 1
    zero = F.lit(0)
    open_ar = (as_double(F.coalesce("line_charges", zero)) - as_double(F.coalesce("payments", zero))
               - as_double(F.coalesce("adjustments", zero)))
    daily = as_double("line_charges") / as_double(span)
    dar = F.when((as_double("line_charges") > 0) & span.isNotNull(), open_ar / daily)
    figures = one.select(
        as_double("encounter_count").alias("encounter_count"), as_double("patient_count").alias("patient_count"),
        as_double("total_claims").alias("total_claims"),
        round_half_up("charge_lag_days", 1).alias("charge_lag_days"),
        round_half_up(rate("clean", "total_claims"), 1).alias("clean_claim_rate"),
        round_half_up(rate("paid_status", "total_claims"), 1).alias("first_pass_rate"),
        round_half_up(rate("denied", "total_claims"), 1).alias("denial_rate"),
        round_half_up(rate("accurate", "payment_count"), 1).alias("payment_accuracy"),
        round_half_up(rate("payments", "line_charges"), 1).alias("gcr"),
        round_half_up(rate("won", "appealed"), 1).alias("appeal_success_rate"),
        round_half_up(dar, 0).alias("days_in_ar"),
        round_half_up(rate("gap_sum", "priced_allowed"), 1).alias("patient_resp_rate"),
        round_half_up(rate("underpaid", "priced_count"), 1).alias("underpayment_rate"))
    names = figures.columns
    return figures.unpivot([], names, "figure", "value")


def report_grades(k: K.KpiInputs, as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """The graded tiles of the reports: A/R within 60 days, provider means and outliers, high-denial
    codes, underpayment rate and patient-responsibility rate, one row per figure."""
    def figure(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.select(F.lit(name).alias("figure"), as_double(column).alias("value"))

    peers = provider_peer_comparison(k).agg(
        F.first("mean_collection_rate").alias("c"), F.first("mean_denial_rate").alias("d"),
        F.first("mean_clean_claim_rate").alias("cc"), F.first("high_denial_providers").alias("h"))
    peer_rows = peers.select(F.explode(F.array(
        F.struct(F.lit("mean_provider_collection_rate").alias("figure"), as_double("c").alias("value")),
        F.struct(F.lit("mean_provider_denial_rate").alias("figure"), as_double("d").alias("value")),
        F.struct(F.lit("mean_provider_clean_claim_rate").alias("figure"), as_double("cc").alias("value")),
        F.struct(F.lit("high_denial_providers").alias("figure"),
                 as_double(F.coalesce(F.col("h"), F.lit(0))).alias("value")))).alias("f")).select("f.*")
    parts = [figure(ar_current_share(k, as_of), "ar_within_60_pct", "pct_within_60"), peer_rows,
             figure(cpt_concentration(k), "high_denial_codes", "high_denial_codes"),
             figure(underpayment_summary(k), "underpayment_rate", "pct_of_allowed"),
             figure(patient_responsibility_summary(k), "patient_resp_rate", "pct_of_allowed")]
    return grade_figures(reduce(DataFrame.unionByName, parts))
