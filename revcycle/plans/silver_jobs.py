"""Silver-layer jobs: the ten silver tables, rows kept out, layer counts, quality and freshness.

The ``*_SQL`` constants state each result over the raw tables in DuckDB's
dialect. The quarantine, layer-count and quality statements are long and
regular, so they are assembled from the table specs when this module loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcycle.operators import filters as FL
from revcycle.operators import quality as Q
from revcycle.operators import silver as SV
from revcycle.plans.common import open_silver
from revcycle.plans.silver_sql import NEWEST_ORDER, SILVER_CTES
from revcycle.schema import SILVER_ORDER, SPECS


def silver_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, constrained payers."""
    return open_silver(spark, data_dir).table("payers")


def silver_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, constrained providers."""
    return open_silver(spark, data_dir).table("providers")


def silver_operating_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue-cycle operating costs with the month's first day."""
    return open_silver(spark, data_dir).table("operating_costs")


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid row per patient."""
    return open_silver(spark, data_dir).table("patients")


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid row per encounter."""
    return open_silver(spark, data_dir).table("encounters")


def silver_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid row per charge line."""
    return open_silver(spark, data_dir).table("charges")


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid row per claim with normalized flag and fail reason."""
    return open_silver(spark, data_dir).table("claims")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid row per payment with normalized accuracy flag."""
    return open_silver(spark, data_dir).table("payments")


def silver_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid row per denial."""
    return open_silver(spark, data_dir).table("denials")


def silver_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid row per adjustment."""
    return open_silver(spark, data_dir).table("adjustments")


SILVER_PAYERS_SQL = SILVER_CTES + "SELECT * FROM s_payers"
SILVER_PROVIDERS_SQL = SILVER_CTES + "SELECT * FROM s_providers"
SILVER_OPERATING_COSTS_SQL = SILVER_CTES + "SELECT * FROM s_operating_costs"
SILVER_PATIENTS_SQL = SILVER_CTES + "SELECT * FROM s_patients"
SILVER_ENCOUNTERS_SQL = SILVER_CTES + "SELECT * FROM s_encounters"
SILVER_CHARGES_SQL = SILVER_CTES + "SELECT * FROM s_charges"
SILVER_CLAIMS_SQL = SILVER_CTES + "SELECT * FROM s_claims"
SILVER_PAYMENTS_SQL = SILVER_CTES + "SELECT * FROM s_payments"
SILVER_DENIALS_SQL = SILVER_CTES + "SELECT * FROM s_denials"
SILVER_ADJUSTMENTS_SQL = SILVER_CTES + "SELECT * FROM s_adjustments"


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows kept out of silver, counted by table and first failing reason."""
    return SV.quarantine_summary(open_silver(spark, data_dir))


def _fixed_order(name: str) -> str:
    cols = [c for c in SPECS[name].silver_columns if c not in (SPECS[name].key, "period_start")]
    return "ORDER BY " + ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _quarantine_cte(name: str) -> str:
    spec = SPECS[name]
    k = spec.key
    missing = " OR ".join(f"{c} IS NULL" for c in spec.required) or "FALSE"
    orphan = " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN (SELECT {SPECS[p].key} FROM s_{p}))" for c, p in spec.parents) or "FALSE"
    if spec.is_feed:
        rows = f"SELECT DISTINCT ON (_source_file, _line) * FROM {name}"
        order = NEWEST_ORDER
    else:
        rows = f"SELECT DISTINCT * FROM {name}"
        order = _fixed_order(name)
    return f"""
q_{name} AS (
  SELECT '{name}' AS table_name,
         CASE WHEN bad IS NOT NULL THEN bad
              WHEN row_number() OVER (PARTITION BY {k}, bad IS NULL {order}) > 1 THEN 'superseded' END AS reason
  FROM (SELECT *, CASE WHEN {k} IS NULL OR {k} = '' THEN 'blank_key' WHEN {missing} THEN 'missing_required'
                       WHEN {orphan} THEN 'orphan' END AS bad
        FROM ({rows}))
)"""


QUARANTINE_SUMMARY_SQL = SILVER_CTES + "," + ",".join(_quarantine_cte(t) for t in SILVER_ORDER) + "\n" + \
    "\nUNION ALL\n".join(
        f"SELECT table_name, reason, COUNT(*) AS rows FROM q_{t} WHERE reason IS NOT NULL GROUP BY 1, 2"
        for t in SILVER_ORDER)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows, silver rows and rejected keys per table."""
    return SV.layer_row_counts(open_silver(spark, data_dir))


LAYER_ROW_COUNTS_SQL = SILVER_CTES + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS bronze_rows, (SELECT COUNT(*) FROM s_{t}) AS silver_rows,
       (SELECT COUNT(DISTINCT {SPECS[t].key}) FROM {t} WHERE {SPECS[t].key} IS NOT NULL AND {SPECS[t].key} <> ''
          AND {SPECS[t].key} NOT IN (SELECT {SPECS[t].key} FROM s_{t})) AS rejected_rows"""
    for t in SILVER_ORDER)


def data_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings and errors over staged billing tables, one row per failing check."""
    return Q.data_quality_issues(open_silver(spark, data_dir))


def _staged_cte(name: str) -> str:
    spec = SPECS[name]
    if not spec.is_feed:
        return f"st_{name} AS (SELECT * FROM {name})"
    return (f"st_{name} AS (SELECT * FROM {name} WHERE {spec.key} IS NOT NULL AND {spec.key} <> '' "
            f"QUALIFY row_number() OVER (PARTITION BY {spec.key} {NEWEST_ORDER}) = 1)")


def _issue_sql(check, level, table, column, condition, message) -> str:
    return (f"SELECT '{check}' AS check_name, '{level}' AS level, '{table}' AS table_name, '{column}' AS column_name, "
            f"COUNT(*) AS n, CAST(COUNT(*) AS VARCHAR) || ' {message} in {table}.{column}' AS message "
            f"FROM st_{table} WHERE {condition}")


def _quality_sql() -> str:
    parts = []
    for table, column in Q.NEGATIVE_AMOUNT_COLUMNS:
        parts.append(_issue_sql("negative_amount", "warning", table, column, f"{column} < 0", "negative values"))
    for table, columns in Q.REQUIRED_COLUMNS.items():
        for column in columns:
            parts.append(_issue_sql("null_required", "error", table, column, f"{column} IS NULL",
                                    "null values in a required column"))
    lo, hi = Q.DATE_RANGE
    for table, column in Q.DATE_COLUMNS:
        parts.append(_issue_sql("date_range", "warning", table, column,
                                f"{column} IS NOT NULL AND ({column} < DATE '{lo}' OR {column} > DATE '{hi}')",
                                f"dates outside {lo} to {hi}"))
    for table, column in Q.FLAG_COLUMNS:
        parts.append(_issue_sql("flag_null", "warning", table, column, f"{column} IS NULL", "null flag values"))
        parts.append(_issue_sql("flag_value", "warning", table, column,
                                f"{column} IS NOT NULL AND trim({column}) NOT IN ('0', '1')",
                                "flag values other than 0 and 1"))
    for child, column, parent, key in Q.ORPHAN_LINKS:
        parts.append(
            f"SELECT 'orphaned_key', 'warning', '{child}', '{column}', COUNT(*), "
            f"CAST(COUNT(*) AS VARCHAR) || ' {child}.{column} values with no {parent}.{key}' "
            f"FROM st_{child} WHERE {column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {key} FROM st_{parent} WHERE {key} IS NOT NULL)")
    tables = sorted({t for t, _ in Q.NEGATIVE_AMOUNT_COLUMNS} | set(Q.REQUIRED_COLUMNS)
                    | {t for t, _ in Q.DATE_COLUMNS} | {t for t, _ in Q.FLAG_COLUMNS}
                    | {x for c, _, p, _ in Q.ORPHAN_LINKS for x in (c, p)})
    ctes = "WITH " + ",\n".join(_staged_cte(t) for t in tables)
    return ctes + "\nSELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE n > 0"


DATA_QUALITY_ISSUES_SQL = _quality_sql()


def quality_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of failing checks and of affected rows per level (warning, error)."""
    return Q.issue_counts_by_level(Q.data_quality_issues(open_silver(spark, data_dir)))


QUALITY_ISSUE_COUNTS_SQL = f"""
SELECT level, COUNT(*) AS issues, SUM(n) AS rows FROM ({DATA_QUALITY_ISSUES_SQL}) GROUP BY level
"""


def claim_status_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning listing claim statuses outside the five valid values, or no row."""
    return Q.claim_status_values_check(open_silver(spark, data_dir))


_VALID_STATUSES_SQL = ", ".join(f"'{s}'" for s in Q.VALID_CLAIM_STATUSES)

CLAIM_STATUS_VALUES_CHECK_SQL = f"""
WITH {_staged_cte("claims")},
bad AS (SELECT claim_status FROM st_claims WHERE claim_status IS NOT NULL
        AND claim_status NOT IN ({_VALID_STATUSES_SQL}))
SELECT 'warning' AS level, COUNT(*) AS n, list_sort(list_distinct(list(claim_status))) AS statuses
FROM bad HAVING COUNT(*) > 0
"""


def data_freshness(spark: SparkSession, data_dir: str, as_of=Q.DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Each feed's last load classified as fresh, stale or critical."""
    return Q.data_freshness(open_silver(spark, data_dir), as_of)


DATA_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS domain, m AS last_loaded_at, {Q.CADENCE_HOURS.get(t, Q.DEFAULT_CADENCE_HOURS)} AS cadence_hours,
       age AS age_hours,
       CASE WHEN age IS NULL THEN 'critical' WHEN age > 3 * {Q.CADENCE_HOURS.get(t, Q.DEFAULT_CADENCE_HOURS)} THEN 'critical'
            WHEN age > {Q.CADENCE_HOURS.get(t, Q.DEFAULT_CADENCE_HOURS)} THEN 'stale' ELSE 'fresh' END AS status
FROM (SELECT m, (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(m)) / 3.6e9 AS age
      FROM (SELECT MAX(_loaded_at) AS m FROM {t}))"""
    for t in SPECS if SPECS[t].is_feed)


def freshness_summary(spark: SparkSession, data_dir: str, as_of=Q.DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Feeds per freshness status, with the worst status over all feeds."""
    return Q.freshness_summary(Q.data_freshness(open_silver(spark, data_dir), as_of))


FRESHNESS_SUMMARY_SQL = f"""
WITH f AS ({DATA_FRESHNESS_SQL})
SELECT status, COUNT(*) AS feeds,
       (SELECT status FROM f ORDER BY CASE status WHEN 'critical' THEN 2 WHEN 'stale' THEN 1 ELSE 0 END DESC
        LIMIT 1) AS worst_status
FROM f GROUP BY status
"""


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values a user can filter on: service-date bounds, payer names, departments, encounter types."""
    return FL.filter_domains(open_silver(spark, data_dir))


FILTER_DOMAINS_SQL = SILVER_CTES + """
SELECT 'min_service_date' AS kind, strftime(MIN(date_of_service), '%Y-%m-%d') AS value FROM s_claims
  HAVING MIN(date_of_service) IS NOT NULL
UNION ALL SELECT 'max_service_date', strftime(MAX(date_of_service), '%Y-%m-%d') FROM s_claims
  HAVING MAX(date_of_service) IS NOT NULL
UNION ALL SELECT DISTINCT 'payer_name', payer_name FROM s_payers WHERE payer_name IS NOT NULL
UNION ALL SELECT DISTINCT 'department', department FROM s_encounters WHERE department IS NOT NULL
UNION ALL SELECT DISTINCT 'encounter_type', encounter_type FROM s_encounters WHERE encounter_type IS NOT NULL
"""


def cascade_filter(spark: SparkSession, data_dir: str, start_date=FL.DEFAULT_START, end_date=FL.DEFAULT_END,
                   payer_name=None, department=None, encounter_type=None) -> DataFrame:
    """Row counts of the six tables sliced together by dates, payer name, department and type.

    :func:`revcycle.operators.filters.cascade_filter` returns the slices
    themselves; this job reports how many rows each slice holds.
    """
    slices = FL.cascade_filter(open_silver(spark, data_dir), start_date, end_date, payer_name, department,
                               encounter_type)
    return FL.cascade_row_counts(slices)
