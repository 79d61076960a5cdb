"""Data-quality checks over staged billing tables, and feed freshness.

Staged rows are the newest row of each non-blank key, before validity
checks (see :meth:`SilverLayer.staged`); the fixed tables are checked as
given. All count-style checks of one table run as one fused aggregation,
which is then turned into one row per check; orphaned keys are counted with
anti joins against the staged parents. A check reports only when its count
is above zero.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.functions.columns import VALID_CLAIM_STATUSES, count_if
from revcycle.operators.silver import SilverLayer
from revcycle.schema import FEED_TABLES, SPECS

# Money columns that should never be negative.
NEGATIVE_AMOUNT_COLUMNS = (
    ("claims", "total_charge_amount"), ("payments", "payment_amount"), ("payments", "allowed_amount"),
    ("denials", "denied_amount"), ("denials", "recovered_amount"), ("adjustments", "adjustment_amount"),
    ("operating_costs", "total_rcm_cost"),
)

# Child column -> parent table and key.
ORPHAN_LINKS = (
    ("payments", "claim_id", "claims", "claim_id"),
    ("denials", "claim_id", "claims", "claim_id"),
    ("adjustments", "claim_id", "claims", "claim_id"),
    ("claims", "encounter_id", "encounters", "encounter_id"),
    ("claims", "payer_id", "payers", "payer_id"),
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "provider_id", "providers", "provider_id"),
)

# Columns that must never be null.
REQUIRED_COLUMNS = {
    "claims": ("claim_id", "patient_id", "payer_id", "date_of_service", "total_charge_amount", "claim_status"),
    "payments": ("payment_id", "claim_id", "payment_amount"),
    "denials": ("denial_id", "claim_id", "denied_amount"),
    "adjustments": ("adjustment_id", "claim_id", "adjustment_amount"),
    "encounters": ("encounter_id", "patient_id", "provider_id", "date_of_service"),
    "payers": ("payer_id", "payer_name"),
}

# Date columns expected within the plausible range.
DATE_COLUMNS = (
    ("claims", "date_of_service"), ("claims", "submission_date"), ("payments", "payment_date"),
    ("denials", "denial_date"), ("encounters", "date_of_service"), ("charges", "service_date"),
    ("charges", "post_date"),
)
DATE_RANGE = (dt.date(2020, 1, 1), dt.date(2030, 12, 31))

# Raw 0/1 flag columns.
FLAG_COLUMNS = (("claims", "is_clean_claim"), ("payments", "is_accurate_payment"))

ISSUE_COLUMNS = ("check_name", "level", "table_name", "column_name", "n", "message")


def _staged_keys(silver: SilverLayer, table: str, key: str) -> DataFrame:
    """Non-null keys of the staged rows, without deriving them: staged feeds keep one row per
    non-blank key, and fixed tables are taken as given."""
    raw = silver.raw(table)
    present = F.col(key).isNotNull()
    if SPECS[table].is_feed:
        present = present & (F.col(key) != "")
    return raw.filter(present).select(key).distinct()


def _checks(date_range) -> dict[str, list[tuple[str, str, str, Column, str]]]:
    """Per table: (check, level, column, failing-row condition, message)."""
    per_table: dict[str, list[tuple[str, str, str, Column, str]]] = {}

    def add(table, check, level, column, condition, message):
        per_table.setdefault(table, []).append((check, level, column, condition, message))

    for table, column in NEGATIVE_AMOUNT_COLUMNS:
        add(table, "negative_amount", "warning", column, F.col(column) < 0, "negative values")
    for table, columns in REQUIRED_COLUMNS.items():
        for column in columns:
            add(table, "null_required", "error", column, F.col(column).isNull(), "null values in a required column")
    lo, hi = date_range
    for table, column in DATE_COLUMNS:
        c = F.col(column)
        add(table, "date_range", "warning", column, c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))),
            f"dates outside {lo.isoformat()} to {hi.isoformat()}")
    for table, column in FLAG_COLUMNS:
        c = F.col(column)
        add(table, "flag_null", "warning", column, c.isNull(), "null flag values")
        add(table, "flag_value", "warning", column, c.isNotNull() & ~F.trim(c).isin("0", "1"),
            "flag values other than 0 and 1")
    for i, (child, column, parent, key) in enumerate(ORPHAN_LINKS):
        add(child, "orphaned_key", "warning", column,
            F.col(column).isNotNull() & F.col(f"_parent_{i}").isNull(), f"values with no {parent}.{key}")
    return per_table


def _table_issues(silver: SilverLayer, table: str, checks) -> DataFrame:
    """Every check of one table from a single aggregation over its staged rows.

    Parent keys for the orphan checks are joined on as flags first, so the
    staged rows are derived once per table.
    """
    staged = silver.staged(table)
    for i, (child, column, parent, key) in enumerate(ORPHAN_LINKS):
        if child == table:
            keys = _staged_keys(silver, parent, key).select(F.col(key).alias(f"_pk_{i}"),
                                                             F.lit(True).alias(f"_parent_{i}"))
            staged = staged.join(keys, F.col(column) == F.col(f"_pk_{i}"), "left")
    labels = [f"c{i}" for i in range(len(checks))]
    counts = staged.agg(*[count_if(cond).alias(lbl) for lbl, (_, _, _, cond, _) in zip(labels, checks)])
    meta = F.create_map(*[x for lbl, (check, level, column, _, message) in zip(labels, checks)
                          for x in (F.lit(lbl), F.array(F.lit(check), F.lit(level), F.lit(column), F.lit(message)))])
    long = counts.unpivot([], labels, "_label", "n").withColumn("_meta", meta[F.col("_label")])
    is_orphan = F.col("_meta")[0] == "orphaned_key"
    message = F.when(is_orphan, F.concat(F.col("n").cast("string"), F.lit(f" {table}."), F.col("_meta")[2],
                                         F.lit(" "), F.col("_meta")[3])
                     ).otherwise(F.concat(F.col("n").cast("string"), F.lit(" "), F.col("_meta")[3],
                                          F.lit(f" in {table}."), F.col("_meta")[2]))
    return long.select(F.col("_meta")[0].alias("check_name"), F.col("_meta")[1].alias("level"),
                       F.lit(table).alias("table_name"), F.col("_meta")[2].alias("column_name"), "n",
                       message.alias("message"))


def data_quality_issues(silver: SilverLayer, date_range=DATE_RANGE) -> DataFrame:
    """Warnings and errors with their counts; only checks with a count above zero."""
    parts = [_table_issues(silver, table, checks) for table, checks in _checks(date_range).items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.filter(F.col("n") > 0).select(*ISSUE_COLUMNS)


def issue_counts_by_level(issues: DataFrame) -> DataFrame:
    """Number of issues and rows affected per level."""
    return issues.groupBy("level").agg(F.count(F.lit(1)).alias("issues"), F.sum("n").alias("rows"))


def claim_status_values_check(silver: SilverLayer, valid=VALID_CLAIM_STATUSES) -> DataFrame:
    """One warning row listing statuses outside the valid ones (exact match), or no row."""
    status = F.col("claim_status")
    bad = silver.staged("claims").filter(status.isNotNull() & ~status.isin(*valid))
    out = bad.agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set(status)).alias("statuses"))
    return out.filter(F.col("n") > 0).select(F.lit("warning").alias("level"), "n", "statuses")


# Expected hours between loads of each feed; feeds not listed are daily.
CADENCE_HOURS = {
    "claims": 4, "encounters": 4, "charges": 4, "payments": 6, "adjustments": 8, "denials": 12,
    "operating_costs": 720,
}
DEFAULT_CADENCE_HOURS = 24
DEFAULT_FRESHNESS_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def data_freshness(silver: SilverLayer, as_of: dt.datetime = DEFAULT_FRESHNESS_AS_OF,
                   tables=FEED_TABLES) -> DataFrame:
    """Age of each feed's last load against its cadence: fresh, stale or critical.

    ``as_of`` is a UTC wall-clock time. An unknown load time is critical.
    """
    parts = []
    for name in tables:
        cadence = CADENCE_HOURS.get(name, DEFAULT_CADENCE_HOURS)
        parts.append(silver.raw(name).agg(F.max("_loaded_at").alias("last_loaded_at")).select(
            F.lit(name).alias("domain"), "last_loaded_at", F.lit(cadence).alias("cadence_hours")))
    out = reduce(DataFrame.unionByName, parts)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    as_of_micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    age = (F.lit(as_of_micros) - F.unix_micros("last_loaded_at")).cast("double") / F.lit(3.6e9)
    out = out.withColumn("age_hours", age)
    status = (F.when(F.col("age_hours").isNull(), "critical")
              .when(F.col("age_hours") > 3 * F.col("cadence_hours"), "critical")
              .when(F.col("age_hours") > F.col("cadence_hours"), "stale").otherwise("fresh"))
    return out.withColumn("status", status).select("domain", "last_loaded_at", "cadence_hours", "age_hours",
                                                   "status")


STATUS_SEVERITY = {"fresh": 0, "stale": 1, "critical": 2}


def freshness_summary(freshness: DataFrame) -> DataFrame:
    """Feeds per status, and the worst status over all feeds on every row."""
    severity = F.create_map(*[x for k, v in STATUS_SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    worst = freshness.agg(F.max_by("status", severity[F.col("status")])).scalar()
    return (freshness.groupBy("status").agg(F.count(F.lit(1)).alias("feeds"))
            .withColumn("worst_status", worst))
