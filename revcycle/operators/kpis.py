"""Revenue-cycle KPIs over the filtered claims.

Every function takes a :class:`KpiInputs` (silver layer plus filter) and
returns a lazy DataFrame. Trend figures have one row per month plus a row
with period ``'ALL'`` holding the headline; the headline is computed from the
monthly aggregate rather than by scanning the ledger again, and monthly rates
are left unrounded while headlines are rounded half up.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.columns import (
    AGING_BUCKETS, MONEY_TOTAL, aging_bucket, as_double, count_if, div_or_zero, is_denied,
    month_label, money_sum, pct, round_half_up, underpayment_gap)
from revcycle.operators.filters import DEFAULT_FILTER, ClaimFilter, filter_book
from revcycle.operators.ledger import LEDGER_COLUMNS
from revcycle.operators.silver import SilverLayer

DEFAULT_AS_OF = dt.date(2026, 7, 1)

# Readable names and advice for the six pre-submission failure codes.
FAIL_REASON_LABELS = {
    "MISSING_AUTH": "No payer approval on file",
    "ELIGIBILITY_FAIL": "Coverage was not active",
    "CODING_ERROR": "Procedure does not fit the diagnosis",
    "DUPLICATE_SUBMISSION": "Same claim sent before",
    "TIMELY_FILING": "Sent after the filing deadline",
    "MISSING_INFO": "Incomplete claim form",
}
FAIL_REASON_GUIDANCE = {
    "MISSING_AUTH": "Ask the payer for approval when the visit is booked, and hold the claim until it is there.",
    "ELIGIBILITY_FAIL": "Query the payer for active coverage shortly before each visit.",
    "CODING_ERROR": "Compare procedure and diagnosis codes as charges are entered; review repeated mistakes with coders.",
    "DUPLICATE_SUBMISSION": "Look for an open claim of the same encounter before sending another.",
    "TIMELY_FILING": "Work unsent claims in the order of their filing deadlines.",
    "MISSING_INFO": "Refuse to close a registration while mandatory fields are empty.",
}


@dataclass
class KpiInputs:
    """Silver layer and filter of one request, with the shared frames built once."""

    silver: SilverLayer
    flt: ClaimFilter = DEFAULT_FILTER
    _cache: dict = field(default_factory=dict)

    @property
    def spark(self):
        return self.silver.feeds.spark

    @property
    def book(self) -> DataFrame:
        """The filtered claims with all their sums and the attributes of their encounter."""
        if "book" not in self._cache:
            self._cache["book"] = filter_book(self.silver, self.flt)
        return self._cache["book"]

    @property
    def fc(self) -> DataFrame:
        return self.book.select(*self.silver.table("claims").columns)

    @property
    def ledger(self) -> DataFrame:
        """One row per filtered claim with its payments and adjustments summed."""
        return self.book.select(*LEDGER_COLUMNS)

    @property
    def fc_claim_ids(self) -> DataFrame:
        return self.fc.select("claim_id")

    @property
    def fc_encounter_ids(self) -> DataFrame:
        return self.fc.select("encounter_id").distinct()

    def priced_payments(self) -> DataFrame:
        """Payments of filtered claims with allowed > 0, with the claim's attributes and gap."""
        if "priced" not in self._cache:
            claims = self.fc.select("claim_id", F.col("payer_id").alias("claim_payer_id"),
                                    "encounter_id", "date_of_service")
            pays = self.silver.table("payments").filter(F.col("allowed_amount") > 0)
            self._cache["priced"] = (pays.join(claims, "claim_id")
                                     .withColumn("gap", underpayment_gap()))
        return self._cache["priced"]


def _all_row(monthly: DataFrame, columns: list) -> DataFrame:
    """A one-row global aggregate of monthly rows, labelled 'ALL'."""
    return monthly.agg(*columns).select(F.lit("ALL").alias("period"), "*")


# -- trend KPIs over the ledger ---------------------------------------------

def days_in_ar(k: KpiInputs) -> DataFrame:
    """Running charges minus running payments by service month; headline is the last month.

    The running sums use an unpartitioned window, which only ever sees one
    row per month after the aggregation.
    """
    monthly = (k.ledger.groupBy("period")
               .agg(money_sum("total_charge_amount").alias("charges"), money_sum("paid").alias("payments")))
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    ar = (F.sum("charges").over(w) - F.sum("payments").over(w)).cast(MONEY_TOTAL)
    monthly = monthly.withColumn("ar_balance", ar)
    dar = F.when(as_double("charges") > 0,
                 as_double("ar_balance") / (as_double("charges") / F.lit(30.0))).otherwise(F.lit(0.0))
    monthly = monthly.withColumn("days_in_ar", dar)
    headline = _all_row(monthly, [
        money_sum("charges").alias("charges"), money_sum("payments").alias("payments"),
        F.coalesce(F.max_by("ar_balance", "period"), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL)
        .alias("ar_balance"),
        round_half_up(F.coalesce(F.max_by("days_in_ar", "period"), F.lit(0.0)), 1).alias("days_in_ar")])
    return monthly.select("period", "charges", "payments", "ar_balance", "days_in_ar").unionByName(headline)


def net_collection_rate(k: KpiInputs) -> DataFrame:
    monthly = (k.ledger.groupBy("period")
               .agg(money_sum("total_charge_amount").alias("charges"), money_sum("paid").alias("payments"),
                    money_sum("contractual").alias("contractual_adj")))
    rate = pct("payments", F.col("charges") - F.col("contractual_adj"))
    out = monthly.withColumn("ncr", rate)
    headline = _all_row(monthly, [money_sum("charges").alias("charges"), money_sum("payments").alias("payments"),
                                  money_sum("contractual_adj").alias("contractual_adj")])
    headline = headline.withColumn("ncr", round_half_up(rate, 2))
    return out.unionByName(headline)


def gross_collection_rate(k: KpiInputs) -> DataFrame:
    monthly = (k.ledger.groupBy("period")
               .agg(money_sum("total_charge_amount").alias("charges"), money_sum("paid").alias("payments")))
    out = monthly.withColumn("gcr", pct("payments", "charges"))
    headline = _all_row(monthly, [money_sum("charges").alias("charges"), money_sum("payments").alias("payments")])
    return out.unionByName(headline.withColumn("gcr", round_half_up(pct("payments", "charges"), 2)))


def _submission_month_rate(k: KpiInputs, total_col: str, hit_col: str, rate_col: str, hit) -> DataFrame:
    monthly = (k.fc.groupBy(month_label("submission_date").alias("period"))
               .agg(F.count(F.lit(1)).alias(total_col), count_if(hit).alias(hit_col)))
    out = monthly.withColumn(rate_col, pct(hit_col, total_col))
    headline = _all_row(monthly, [F.coalesce(F.sum(total_col), F.lit(0)).cast("long").alias(total_col),
                                  F.coalesce(F.sum(hit_col), F.lit(0)).cast("long").alias(hit_col)])
    return out.unionByName(headline.withColumn(rate_col, round_half_up(pct(hit_col, total_col), 2)))


def clean_claim_rate(k: KpiInputs) -> DataFrame:
    """By submission month; the filter stays on the service date."""
    return _submission_month_rate(k, "total_claims", "clean_claims", "ccr", F.col("is_clean_claim") == 1)


def denial_rate(k: KpiInputs) -> DataFrame:
    """Claims whose status is exactly Denied or Appealed, by submission month."""
    return _submission_month_rate(k, "total_claims", "denied_claims", "denial_rate", is_denied())


def first_pass_rate(k: KpiInputs) -> DataFrame:
    """Claims whose status is exactly Paid, by submission month."""
    return _submission_month_rate(k, "total", "paid", "fpr", F.col("claim_status") == "Paid")


def avg_reimbursement(k: KpiInputs) -> DataFrame:
    monthly = (k.ledger.groupBy("period")
               .agg(F.count(F.lit(1)).alias("claim_count"), money_sum("paid").alias("total_paid")))
    out = monthly.withColumn("avg_reimbursement", div_or_zero("total_paid", "claim_count"))
    headline = _all_row(monthly, [F.coalesce(F.sum("claim_count"), F.lit(0)).cast("long").alias("claim_count"),
                                  money_sum("total_paid").alias("total_paid")])
    return out.unionByName(headline.withColumn(
        "avg_reimbursement", round_half_up(div_or_zero("total_paid", "claim_count"), 2)))


def cost_to_collect(k: KpiInputs) -> DataFrame:
    """Operating cost over collections; the headline uses the cost of every month (not filtered)."""
    costs = k.silver.table("operating_costs").select("period", "total_rcm_cost")
    monthly = (k.ledger.groupBy("period").agg(money_sum("paid").alias("collections"))
               .join(costs, "period", "left")
               .select("period", "collections",
                       F.coalesce(F.col("total_rcm_cost"), F.lit(0)).cast(MONEY_TOTAL).alias("rcm_cost")))
    out = monthly.withColumn("cost_to_collect_pct", pct("rcm_cost", "collections"))
    total_cost = costs.agg(money_sum("total_rcm_cost")).scalar()
    headline = (_all_row(monthly, [money_sum("collections").alias("collections")])
                .withColumn("rcm_cost", total_cost.cast(MONEY_TOTAL))
                .withColumn("cost_to_collect_pct", round_half_up(pct("rcm_cost", "collections"), 2)))
    return out.unionByName(headline.select(*out.columns))


# -- distributions and single-row KPIs ---------------------------------------

def denial_reasons(k: KpiInputs) -> DataFrame:
    denials = k.silver.table("denials").join(k.fc_claim_ids, "claim_id", "left_semi")
    out = (denials.groupBy("denial_reason_code", "denial_reason_description")
           .agg(F.count(F.lit(1)).alias("denial_count"), money_sum("denied_amount").alias("total_denied_amount"),
                money_sum("recovered_amount").alias("total_recovered")))
    out = out.withColumn("recovery_rate", pct("total_recovered", "total_denied_amount"))
    return out.orderBy(F.desc("denial_count"), "denial_reason_code", "denial_reason_description")


def lagged_charges(k: KpiInputs) -> DataFrame:
    """Charges of the filtered claims' encounters with both dates, each charge once."""
    charges = k.silver.table("charges").join(k.fc_encounter_ids, "encounter_id", "left_semi")
    return (charges.filter(F.col("post_date").isNotNull() & F.col("service_date").isNotNull())
            .withColumn("lag_days", F.datediff("post_date", "service_date")))


def charge_lag(k: KpiInputs) -> DataFrame:
    charges = lagged_charges(k)
    monthly = (charges.groupBy(month_label("service_date").alias("period"))
               .agg(F.count(F.lit(1)).alias("charge_count"), F.sum("lag_days").cast("long").alias("lag_sum")))
    out = monthly.select("period", "charge_count",
                         (as_double("lag_sum") / as_double("charge_count")).alias("avg_lag_days"))
    headline = _all_row(monthly, [F.coalesce(F.sum("charge_count"), F.lit(0)).cast("long").alias("charge_count"),
                                  F.coalesce(F.sum("lag_sum"), F.lit(0)).cast("long").alias("lag_sum")])
    headline = headline.select("period", "charge_count",
                               round_half_up(div_or_zero("lag_sum", "charge_count"), 1).alias("avg_lag_days"))
    return out.unionByName(headline)


def charge_lag_distribution(k: KpiInputs) -> DataFrame:
    return (lagged_charges(k).groupBy(F.col("lag_days").cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("charge_count")))


def ar_aging(k: KpiInputs, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open balances (charge minus payments > 0) by age of service; always five buckets."""
    ledger = k.ledger
    balance = (F.col("total_charge_amount") - F.col("paid")).cast(MONEY_TOTAL)
    open_claims = (ledger.withColumn("balance", balance).filter(F.col("balance") > 0)
                   .withColumn("bucket", aging_bucket(F.datediff(F.lit(as_of), F.col("date_of_service")))))
    agg = open_claims.groupBy("bucket").agg(F.count(F.lit(1)).alias("claim_count"),
                                            money_sum("balance").alias("total_ar"))
    buckets = k.spark.createDataFrame([(label, i) for i, (label, _) in enumerate(AGING_BUCKETS)],
                                      "bucket string, bucket_order int")
    out = (F.broadcast(buckets).join(agg, "bucket", "left")
           .select("bucket", "bucket_order",
                   F.coalesce(F.col("claim_count"), F.lit(0)).cast("long").alias("claim_count"),
                   F.coalesce(F.col("total_ar"), F.lit(0)).cast(MONEY_TOTAL).alias("total_ar")))
    total = F.sum("total_ar").over(Window.partitionBy(F.lit(1)))
    return (out.withColumn("pct_of_total", pct("total_ar", total)).orderBy("bucket_order")
            .drop("bucket_order"))


def payment_accuracy(k: KpiInputs) -> DataFrame:
    pays = k.silver.table("payments").join(k.fc_claim_ids, "claim_id", "left_semi")
    out = pays.agg(F.count(F.lit(1)).alias("payment_count"),
                   count_if(F.col("is_accurate_payment") == 1).alias("accurate_count"))
    return out.withColumn("payment_accuracy", round_half_up(pct("accurate_count", "payment_count"), 2))


def bad_debt_rate(k: KpiInputs) -> DataFrame:
    out = k.ledger.agg(money_sum("writeoff").alias("bad_debt"),
                       money_sum("total_charge_amount").alias("total_charges"))
    return out.select(round_half_up(pct("bad_debt", "total_charges"), 2).alias("bad_debt_rate"),
                      "bad_debt", "total_charges")


def appeal_success_rate(k: KpiInputs) -> DataFrame:
    denials = k.silver.table("denials").join(k.fc_claim_ids, "claim_id", "left_semi")
    status = F.col("appeal_status")
    out = denials.agg(count_if(status.isin("Won", "Lost", "In Progress")).alias("appealed"),
                      count_if(status == "Won").alias("won"))
    return out.select(round_half_up(pct("won", "appealed"), 2).alias("rate"), "appealed", "won")


# -- segment tables ------------------------------------------------------------

def joined_row_weight(joined_rows: bool):
    """1, or the rows a claim has in a row-level join to its payments (payment count, at least 1)."""
    return F.greatest(F.col("payment_count"), F.lit(1)) if joined_rows else F.lit(1)


def payer_mix(k: KpiInputs, joined_rows: bool = False) -> DataFrame:
    """Per claim payer; patient payments count toward the claim's payer.

    ``joined_rows`` sums each claim's charge once per payment row, as a row-level join does.
    """
    charge = F.col("total_charge_amount") * joined_row_weight(joined_rows)
    per_payer = (k.ledger.groupBy("payer_id")
                 .agg(F.count(F.lit(1)).alias("claim_count"),
                      money_sum(charge).alias("total_charges"),
                      money_sum("paid").alias("total_payments")))
    payers = k.silver.table("payers").select("payer_id", "payer_name", "payer_type")
    out = per_payer.join(payers, "payer_id", "left").select(
        "payer_id", "payer_name", "payer_type", "claim_count", "total_charges", "total_payments",
        pct("total_payments", "total_charges").alias("collection_rate"))
    return out.orderBy(F.desc("total_payments"), "payer_id")


def denial_rate_by_payer(k: KpiInputs) -> DataFrame:
    per_payer = k.fc.groupBy("payer_id").agg(F.count(F.lit(1)).alias("total_claims"),
                                              count_if(is_denied()).alias("denied"))
    payers = k.silver.table("payers").select("payer_id", "payer_name")
    out = per_payer.join(payers, "payer_id", "left").select(
        "payer_id", "payer_name", "total_claims", "denied", pct("denied", "total_claims").alias("denial_rate"))
    return out.orderBy(F.desc("denial_rate"), "payer_id")


def _ledger_with_encounter(k: KpiInputs) -> DataFrame:
    return k.book.select(*LEDGER_COLUMNS, "department", "provider_id", "encounter_type")


def department_performance(k: KpiInputs, joined_rows: bool = False) -> DataFrame:
    rows = _ledger_with_encounter(k)
    charge = F.col("total_charge_amount") * joined_row_weight(joined_rows)
    out = rows.groupBy("department").agg(
        F.countDistinct("encounter_id").alias("encounter_count"),
        money_sum(charge).alias("total_charges"), money_sum("paid").alias("total_payments"))
    return out.select("department", "encounter_count", "total_charges", "total_payments",
                      pct("total_payments", "total_charges").alias("collection_rate"),
                      div_or_zero("total_payments", "encounter_count").alias("avg_payment_per_encounter")
                      ).orderBy(F.desc("total_payments"))


def provider_performance(k: KpiInputs) -> DataFrame:
    rows = _ledger_with_encounter(k)
    per_provider = rows.groupBy("provider_id").agg(
        F.countDistinct("encounter_id").alias("encounter_count"), F.count(F.lit(1)).alias("claim_count"),
        money_sum("total_charge_amount").alias("total_charges"), money_sum("paid").alias("total_payments"),
        count_if(F.col("is_clean_claim") == 1).alias("clean_claims"),
        count_if(is_denied()).alias("denied_claims"))
    providers = k.silver.table("providers").select("provider_id", "provider_name", "specialty", "department")
    out = per_provider.join(providers, "provider_id")
    return out.select(
        "provider_id", "provider_name", "specialty", "department", "encounter_count", "claim_count",
        "total_charges", "total_payments", "clean_claims", "denied_claims",
        pct("total_payments", "total_charges").alias("collection_rate"),
        pct("denied_claims", "claim_count").alias("denial_rate"),
        pct("clean_claims", "claim_count").alias("clean_claim_rate"),
        div_or_zero("total_payments", "encounter_count").alias("avg_payment_per_encounter"),
    ).orderBy(F.desc("total_payments"), "provider_id")


def cpt_analysis(k: KpiInputs) -> DataFrame:
    """Charge volume per (code, description) and claim denial rate per code.

    The denial part links each charge to every filtered claim of its
    encounter and keeps distinct (code, claim) pairs, so a claim counts once
    per code however many lines of that code it has.
    """
    charges = k.silver.table("charges").join(k.fc_encounter_ids, "encounter_id", "left_semi")
    volume = charges.groupBy("cpt_code", "cpt_description").agg(
        F.count(F.lit(1)).alias("charge_count"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_units"),
        money_sum("charge_amount").alias("total_charges"))
    volume = volume.withColumn("avg_charge_per_unit", div_or_zero("total_charges", "total_units"))
    pairs = (charges.select("encounter_id", "cpt_code")
             .join(k.fc.select("encounter_id", "claim_id", "claim_status"), "encounter_id")
             .select("cpt_code", "claim_id", "claim_status").distinct())
    denial = pairs.groupBy("cpt_code").agg(F.count(F.lit(1)).alias("claim_count"),
                                           count_if(is_denied()).alias("denied_claims"))
    denial = denial.withColumn("denial_rate", pct("denied_claims", "claim_count"))
    out = volume.join(denial, "cpt_code", "left").select(
        "cpt_code", "cpt_description", "charge_count", "total_units", "total_charges", "avg_charge_per_unit",
        F.coalesce(F.col("claim_count"), F.lit(0)).cast("long").alias("claim_count"),
        F.coalesce(F.col("denied_claims"), F.lit(0)).cast("long").alias("denied_claims"),
        F.coalesce(F.col("denial_rate"), F.lit(0.0)).alias("denial_rate"))
    return out.orderBy(F.desc("total_charges"), "cpt_code", "cpt_description")


def underpayment_analysis(k: KpiInputs) -> DataFrame:
    """Shortfall below allowed per claim payer, plus an 'ALL' row even when no claim matches."""
    priced = k.priced_payments().select(F.col("claim_payer_id").alias("payer_id"), "allowed_amount",
                                        "payment_amount", "gap")
    rows = priced.rollup("payer_id").agg(
        F.count(F.lit(1)).alias("payment_count"), money_sum("allowed_amount").alias("total_allowed"),
        money_sum("payment_amount").alias("total_paid"), money_sum("gap").alias("total_underpaid"),
        count_if(F.col("gap") > 0).alias("underpaid_count"), F.grouping("payer_id").alias("_total"))
    # a rollup over no rows has no total: a row of zeros stands in, and changes no other total
    figures = [f for f in rows.schema.fields if f.name not in ("payer_id", "_total")]
    zero = k.spark.range(1).select(F.lit(None).cast("string").alias("payer_id"), F.lit(1).cast("tinyint").alias("_total"),
                                   *[F.lit(0).cast(f.dataType).alias(f.name) for f in figures])
    rows = rows.unionByName(zero).groupBy("payer_id", "_total").agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in figures])
    payers = k.silver.table("payers").select("payer_id", "payer_name", "payer_type")
    out = rows.join(payers, "payer_id", "left")
    is_total = F.col("_total") == 1
    return out.select(
        F.when(is_total, F.lit("ALL")).otherwise(F.col("payer_id")).alias("payer_id"),
        F.when(~is_total, F.col("payer_name")).alias("payer_name"),
        F.when(~is_total, F.col("payer_type")).alias("payer_type"),
        "payment_count", "total_allowed", "total_paid", "total_underpaid", "underpaid_count",
        pct("total_underpaid", "total_allowed").alias("underpayment_rate"))


def underpayment_trend(k: KpiInputs) -> DataFrame:
    """By payment month; the filter is on the claims' service date only."""
    out = k.priced_payments().groupBy(month_label("payment_date").alias("period")).agg(
        money_sum("allowed_amount").alias("total_allowed"), money_sum("payment_amount").alias("total_paid"),
        money_sum("gap").alias("total_underpaid"))
    return out.withColumn("underpayment_rate", pct("total_underpaid", "total_allowed")).orderBy("period")


def _lookup_table(spark, mapping: dict[str, str], key: str, value: str) -> DataFrame:
    return spark.createDataFrame(sorted(mapping.items()), f"{key} string, {value} string")


def clean_claim_breakdown(k: KpiInputs) -> DataFrame:
    dirty = k.fc.filter((F.col("is_clean_claim") == 0) & F.col("fail_reason").isNotNull())
    per_reason = dirty.groupBy("fail_reason").agg(F.count(F.lit(1)).alias("claim_count"),
                                                  money_sum("total_charge_amount").alias("total_charges"))
    total = F.sum("claim_count").over(Window.partitionBy(F.lit(1)))
    labels = _lookup_table(k.spark, FAIL_REASON_LABELS, "fail_reason", "known_label")
    guidance = _lookup_table(k.spark, FAIL_REASON_GUIDANCE, "fail_reason", "known_guidance")
    out = (per_reason.withColumn("pct_of_dirty", pct("claim_count", total))
           .join(F.broadcast(labels), "fail_reason", "left").join(F.broadcast(guidance), "fail_reason", "left"))
    return out.select("fail_reason", "claim_count", "total_charges", "pct_of_dirty",
                      F.coalesce(F.col("known_label"), F.col("fail_reason")).alias("label"),
                      F.coalesce(F.col("known_guidance"), F.lit("")).alias("guidance")
                      ).orderBy(F.desc("claim_count"), "fail_reason")


def patient_responsibility_by_payer(k: KpiInputs) -> DataFrame:
    """Allowed minus paid on priced payments, per the claim payer's name and type.

    This gap is the same quantity as underpayment; the two are never added.
    """
    per_payer = k.priced_payments().groupBy(F.col("claim_payer_id").alias("payer_id")).agg(
        F.count(F.lit(1)).alias("payment_count"), money_sum("gap").alias("total_patient_resp"),
        money_sum("allowed_amount").alias("total_allowed"))
    payers = k.silver.table("payers").select("payer_id", "payer_name", "payer_type")
    out = per_payer.join(payers, "payer_id", "left").groupBy("payer_name", "payer_type").agg(
        F.sum("payment_count").cast("long").alias("payment_count"),
        money_sum("total_patient_resp").alias("total_patient_resp"),
        money_sum("total_allowed").alias("total_allowed"))
    return out.select("payer_name", "payer_type", "payment_count", "total_patient_resp",
                      div_or_zero("total_patient_resp", "payment_count").alias("avg_patient_resp"),
                      "total_allowed", pct("total_patient_resp", "total_allowed").alias("pct_of_allowed")
                      ).orderBy(F.desc("total_patient_resp"))


def patient_responsibility_by_dept(k: KpiInputs) -> DataFrame:
    enc = k.silver.table("encounters").select("encounter_id", "department", "encounter_type")
    rows = k.priced_payments().join(enc, "encounter_id")
    out = rows.groupBy("department", "encounter_type").agg(
        F.countDistinct("claim_id").alias("claim_count"), money_sum("gap").alias("total_patient_resp"),
        F.count(F.lit(1)).alias("payments"))
    return out.select("department", "encounter_type", "claim_count", "total_patient_resp",
                      div_or_zero("total_patient_resp", "payments").alias("avg_patient_resp")
                      ).orderBy(F.desc("total_patient_resp"))


def patient_responsibility_trend(k: KpiInputs) -> DataFrame:
    out = k.priced_payments().groupBy(month_label("date_of_service").alias("period")).agg(
        money_sum("gap").alias("total_patient_resp"), money_sum("allowed_amount").alias("total_allowed"),
        F.countDistinct("claim_id").alias("claim_count"))
    return out.withColumn("patient_resp_rate", pct("total_patient_resp", "total_allowed")).orderBy("period")


def payer_contract_variance(k: KpiInputs) -> DataFrame:
    """Payments against each payer's contracted share of billed charges, by service month.

    expected = Σ total_charge_amount × the payer's avg_reimbursement_pct over the month's claims,
    variance = paid − expected, variance_pct = 100 · variance / expected (0 when nothing is expected).
    """
    per_month = k.ledger.groupBy("payer_id", "period").agg(
        F.count(F.lit(1)).alias("claim_count"), money_sum("total_charge_amount").alias("charges"),
        money_sum("paid").alias("paid"))
    payers = k.silver.table("payers").select("payer_id", "payer_name", "avg_reimbursement_pct")
    out = per_month.join(payers, "payer_id", "left")
    expected = as_double("charges") * F.col("avg_reimbursement_pct")
    out = out.withColumn("expected", expected).withColumn("variance", as_double("paid") - F.col("expected"))
    return out.select("payer_id", "payer_name", "period", "claim_count", "charges", "paid",
                      "avg_reimbursement_pct", "expected", "variance",
                      pct("variance", "expected").alias("variance_pct")).orderBy("payer_id", "period")
