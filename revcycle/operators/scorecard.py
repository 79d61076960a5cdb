"""Headline KPIs for the whole book or for every segment at once, with grades and scenarios.

The claim book is added up by payer, department and month in one shuffle;
those few rows are then tagged with their segments, and every headline is
computed from them. A scorecard for every payer and department is therefore one
job, not one job per segment.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.functions.columns import (
    MONEY_TOTAL, as_double, count_if, is_denied, money_sum, month_label, pct, round_half_up)
from revcycle.operators.kpis import KpiInputs
from revcycle.operators.ledger import CHILD_COUNTS

# Headline grade bands: (kpi, good when, good bound, warn bound). "above"
# means good when value > good bound, warn when > warn bound; "below" the
# reverse. Comparisons are strict and use the rounded headline.
GRADE_BANDS = (
    ("days_in_ar", "below", 35.0, 50.0),
    ("net_collection_rate", "above", 95.0, 90.0),
    ("clean_claim_rate", "above", 90.0, 80.0),
    ("denial_rate", "below", 10.0, 15.0),
    ("gross_collection_rate", "above", 70.0, 55.0),
    ("first_pass_rate", "above", 85.0, 75.0),
    ("payment_accuracy", "above", 95.0, 90.0),
    ("bad_debt_rate", "below", 3.0, 5.0),
    ("cost_to_collect", "below", 8.0, 12.0),
    ("appeal_success_rate", "above", 50.0, 30.0),
)

# Default alert thresholds: (kpi, breaching side, threshold).
ALERT_THRESHOLDS = (
    ("days_in_ar", "above", 35.0),
    ("net_collection_rate", "below", 95.0),
    ("clean_claim_rate", "below", 90.0),
    ("denial_rate", "above", 10.0),
    ("first_pass_rate", "below", 85.0),
    ("payment_accuracy", "below", 95.0),
    ("bad_debt_rate", "above", 3.0),
)

# Grade bands of report figures: (figure, direction, good bound, warn bound). "at_most" means good
# when value <= good bound and warn when value <= warn bound.
REPORT_GRADE_BANDS = (
    ("ar_within_60_pct", "above", 70.0, 50.0),
    ("mean_provider_collection_rate", "above", 95.0, 85.0),
    ("mean_provider_denial_rate", "below", 10.0, 15.0),
    ("mean_provider_clean_claim_rate", "above", 90.0, 80.0),
    ("high_denial_providers", "at_most", 0.0, 3.0),
    ("high_denial_codes", "at_most", 0.0, 5.0),
    ("underpayment_rate", "below", 1.0, 3.0),
    ("patient_resp_rate", "below", 20.0, 35.0),
)

SEGMENT_KEYS = ("segment_type", "segment")


def monthly_totals(k: KpiInputs) -> DataFrame:
    """Totals of the filtered claims by payer, department, service month and submission month.

    Every headline, trend and scenario of any segment adds up from these few rows.
    """
    return k.book.groupBy("payer_id", "department", "period", month_label("submission_date").alias("submitted")).agg(
        money_sum("total_charge_amount").alias("charges"), money_sum("paid").alias("payments"),
        *[money_sum(c).alias(c) for c in ("contractual", "writeoff")],
        F.count(F.lit(1)).alias("claims"), count_if(F.col("is_clean_claim") == 1).alias("clean"),
        count_if(is_denied()).alias("denied"), count_if(F.col("claim_status") == "Paid").alias("paid_status"),
        *[F.sum(c).alias(c) for c in CHILD_COUNTS])


def tag_segments(rows: DataFrame, segment_types: tuple[str, ...]) -> DataFrame:
    """Repeat each row once per requested segment type it belongs to.

    ``all`` covers every row, ``payer`` uses the claim's payer and
    ``department`` the encounter's department (rows without one are left out
    of that segment type). Works like grouping sets, in one pass.
    """
    choices = {
        "all": F.struct(F.lit("all").alias("segment_type"), F.lit("all").alias("segment")),
        "payer": F.struct(F.lit("payer").alias("segment_type"), F.col("payer_id").alias("segment")),
        "department": F.struct(F.lit("department").alias("segment_type"), F.col("department").alias("segment")),
    }
    tagged = rows.withColumn("_seg", F.explode(F.array(*[choices[t] for t in segment_types])))
    tagged = tagged.select("*", "_seg.segment_type", "_seg.segment").drop("_seg")
    return tagged.filter(F.col("segment").isNotNull())


def with_month_grains(tagged: DataFrame) -> DataFrame:
    """Each row twice: by its service month and by its submission month (column ``grain``)."""
    grains = F.explode(F.array(
        F.struct(F.lit("service").alias("grain"), F.col("period").alias("month")),
        F.struct(F.lit("submission").alias("grain"), F.col("submitted").alias("month"))))
    return tagged.select("*", grains.alias("_g")).select("*", "_g.grain", "_g.month").drop("_g")


SUMS = ("charges", "payments", "contractual", "writeoff")
COUNTS = ("claims", "clean", "denied", "paid_status", "payment_count", "accurate_count", "appealed", "won")


def headline_stats(k: KpiInputs, segment_types: tuple[str, ...]) -> DataFrame:
    """One row per segment with the totals every headline needs.

    The monthly totals are repeated per segment and for both of their months, and added up per segment. The
    submission rows only count distinct submission months.
    """
    rows = with_month_grains(tag_segments(monthly_totals(k), segment_types))
    service = F.col("grain") == "service"
    monthly = rows.groupBy(*SEGMENT_KEYS, "grain", "month").agg(
        *[money_sum(F.when(service, F.col(c))).alias(c) for c in SUMS],
        *[F.coalesce(F.sum(F.when(service, F.col(c))), F.lit(0)).cast("long").alias(c) for c in COUNTS])
    if "all" in segment_types:
        # the whole book has a row even when no claim matches
        zero = {"segment_type": F.lit("all"), "segment": F.lit("all"), "grain": F.lit("service"), "month": F.lit(None)}
        monthly = monthly.unionByName(k.spark.range(1).select(
            *[zero.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in monthly.schema.fields]))
    total_cost = k.silver.table("operating_costs").agg(money_sum("total_rcm_cost")).scalar()
    stats = monthly.groupBy(*SEGMENT_KEYS).agg(
        *[money_sum(c).alias(c) for c in SUMS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.max(F.when(service, F.struct("month", "charges")))["charges"].alias("last_month_charges"),
        count_if(~service).alias("submission_months"))
    return stats.withColumn("all_cost", total_cost.cast(MONEY_TOTAL))


def headline_values(stats: DataFrame) -> DataFrame:
    """Rounded headline of each KPI, as columns of the per-segment stats row."""
    ar = as_double(F.col("charges")) - as_double(F.col("payments"))
    last = as_double("last_month_charges")
    dar = F.when(last > 0, ar / (last / F.lit(30.0))).otherwise(F.lit(0.0))
    return stats.select(
        *SEGMENT_KEYS,
        round_half_up(dar, 1).alias("days_in_ar"),
        round_half_up(pct("payments", F.col("charges") - F.col("contractual")), 2).alias("net_collection_rate"),
        round_half_up(pct("clean", "claims"), 2).alias("clean_claim_rate"),
        round_half_up(pct("denied", "claims"), 2).alias("denial_rate"),
        round_half_up(pct("payments", "charges"), 2).alias("gross_collection_rate"),
        round_half_up(pct("paid_status", "claims"), 2).alias("first_pass_rate"),
        round_half_up(pct("accurate_count", "payment_count"), 2).alias("payment_accuracy"),
        round_half_up(pct("writeoff", "charges"), 2).alias("bad_debt_rate"),
        round_half_up(pct("all_cost", "payments"), 2).alias("cost_to_collect"),
        round_half_up(pct("won", "appealed"), 2).alias("appeal_success_rate"),
        "claims", "charges", "payments", "denied", "submission_months")


def _grade(value: Column, direction: str, good: float, warn: float) -> Column:
    if direction == "above":
        return F.when(value > good, "good").when(value > warn, "warn").otherwise("bad")
    if direction == "at_most":
        return F.when(value <= good, "good").when(value <= warn, "warn").otherwise("bad")
    return F.when(value < good, "good").when(value < warn, "warn").otherwise("bad")


def grade_figures(figures: DataFrame, bands=REPORT_GRADE_BANDS) -> DataFrame:
    """Grade ``(figure, value)`` rows with the report bands; figures without a band stay ungraded."""
    grade = None
    for name, direction, good, warn in bands:
        g = _grade(F.col("value"), direction, good, warn)
        grade = F.when(F.col("figure") == name, g) if grade is None else grade.when(F.col("figure") == name, g)
    return figures.withColumn("grade", F.when(F.col("value").isNotNull(), grade))


def _graded_rows(values: DataFrame) -> DataFrame:
    kpis = [b[0] for b in GRADE_BANDS]
    long = values.select(*SEGMENT_KEYS, *kpis).unpivot(list(SEGMENT_KEYS), kpis, "kpi", "value")
    grade = None
    for name, direction, good, warn in GRADE_BANDS:
        g = _grade(F.col("value"), direction, good, warn)
        grade = F.when(F.col("kpi") == name, g) if grade is None else grade.when(F.col("kpi") == name, g)
    return long.withColumn("grade", grade)


def kpi_scorecard(k: KpiInputs) -> DataFrame:
    """One graded row per headline KPI for the filtered claims."""
    rows = _graded_rows(headline_values(headline_stats(k, ("all",))))
    return rows.select("kpi", F.col("value").cast("double").alias("value"), "grade")


def segment_scorecards(k: KpiInputs) -> DataFrame:
    """The graded scorecard for every payer and every department with claims, in one job."""
    rows = _graded_rows(headline_values(headline_stats(k, ("payer", "department"))))
    return rows.select(*SEGMENT_KEYS, "kpi", F.col("value").cast("double").alias("value"), "grade")


def kpi_alerts(k: KpiInputs, thresholds=ALERT_THRESHOLDS) -> DataFrame:
    """Headlines that breach their thresholds (strictly), from one pass over the headline row."""
    values = headline_values(headline_stats(k, ("all",)))
    names = [name for name, _, _ in thresholds]
    long = values.select(*names).unpivot([], names, "kpi", "value")
    threshold = direction = None
    for name, side, level in thresholds:
        is_kpi = F.col("kpi") == name
        threshold = F.when(is_kpi, F.lit(float(level))) if threshold is None else threshold.when(is_kpi, F.lit(float(level)))
        direction = F.when(is_kpi, F.lit(side)) if direction is None else direction.when(is_kpi, F.lit(side))
    long = long.withColumn("threshold", threshold).withColumn("direction", direction)
    breach = (((F.col("direction") == "above") & (F.col("value") > F.col("threshold")))
              | ((F.col("direction") == "below") & (F.col("value") < F.col("threshold"))))
    return long.filter(breach).select("kpi", F.col("value").cast("double").alias("value"), "threshold", "direction")


@dataclass(frozen=True)
class Scenario:
    """What-if inputs: points off the denial rate, days off DAR, points on the clean rate."""

    name: str = "default"
    denial_points: float = 2.0
    dar_days: float = 5.0
    clean_points: float = 3.0


# Average cost of reworking one dirty claim, in dollars.
REWORK_COST_PER_CLAIM = 25.0


def what_if_scenarios(k: KpiInputs, scenarios: tuple[Scenario, ...] = (Scenario(),)) -> DataFrame:
    """Dollar effect of each scenario for the whole book and every payer.

    Scenarios are a short caller-given list, attached to every segment row as
    an array literal and exploded, so no join is needed.
    """
    values = headline_values(headline_stats(k, ("all", "payer")))
    m = F.greatest(F.coalesce(F.col("submission_months"), F.lit(0)), F.lit(1)).cast("double")
    c = as_double("claims") / m
    daily = as_double("charges") / (F.lit(30.0) * m)
    pay = as_double("payments") / F.greatest(F.col("claims") - F.col("denied"), F.lit(1)).cast("double")
    scen = F.array(*[F.struct(F.lit(s.name).alias("scenario"), F.lit(float(s.denial_points)).alias("d"),
                              F.lit(float(s.dar_days)).alias("a"), F.lit(float(s.clean_points)).alias("q"))
                     for s in scenarios])
    rows = values.select("segment", "days_in_ar", "denial_rate", "clean_claim_rate", c.alias("c"),
                         daily.alias("daily"), pay.alias("pay"), F.explode(scen).alias("s"))
    rows = rows.select("*", "s.scenario", "s.d", "s.a", "s.q").drop("s")

    def clamp(v, hi):
        return F.least(F.greatest(v, F.lit(0.0)), hi)

    d = clamp(F.col("d"), F.least(F.col("denial_rate"), F.lit(10.0)))
    a = clamp(F.col("a"), F.lit(30.0))
    q = clamp(F.col("q"), F.least(F.lit(100.0) - F.col("clean_claim_rate"), F.lit(10.0)))
    rows = rows.withColumn("d", d).withColumn("a", a).withColumn("q", q)
    recovery = F.col("c") * F.col("d") / 100.0 * F.col("pay") * 12.0
    cash = F.col("a") * F.col("daily")
    saving = F.col("c") * F.col("q") / 100.0 * REWORK_COST_PER_CLAIM * 12.0
    return rows.select(
        "segment", "scenario", recovery.alias("annual_recovery"), cash.alias("cash_released"),
        F.greatest(F.col("days_in_ar") - F.col("a"), F.lit(0.0)).alias("new_dar"),
        F.greatest(F.col("days_in_ar") - 35.0 - F.col("a"), F.lit(0.0)).alias("dar_gap_left"),
        saving.alias("annual_saving"), (F.lit(0.4) * F.col("q")).alias("denial_drop"),
        (recovery + cash + saving).alias("combined"))