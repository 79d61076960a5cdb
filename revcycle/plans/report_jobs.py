"""Report jobs: scorecards, alerts, summaries, drill-downs, rankings and roll-ups.

Each job takes ``(spark, data_dir)`` and optional parameters; the ``*_SQL``
constants state the result with default parameters in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcycle.operators import kpis as K
from revcycle.operators import reports as R
from revcycle.operators import scorecard as S
from revcycle.operators.filters import DEFAULT_END, DEFAULT_FILTER, DEFAULT_START, ClaimFilter
from revcycle.plans.common import open_kpis, open_silver
from revcycle.plans.silver_sql import SILVER_CTES, pct_sql, round_sql

# -- headline figures as SQL, shared by the scorecard, alerts and scenarios ----

_HEADLINE_CTES = f"""
, dar_m AS (SELECT period, SUM(total_charge_amount) AS charges, SUM(paid) AS payments FROM ledger GROUP BY period),
dar_r AS (SELECT period, charges,
                 SUM(charges) OVER (ORDER BY period) - SUM(payments) OVER (ORDER BY period) AS ar FROM dar_m),
tot AS (
  SELECT COALESCE(SUM(total_charge_amount), 0) AS charges, COALESCE(SUM(paid), 0) AS payments,
         COALESCE(SUM(contractual), 0) AS contractual, COALESCE(SUM(writeoff), 0) AS writeoff,
         COUNT(*) AS claims, COALESCE(SUM(CASE WHEN is_clean_claim = 1 THEN 1 ELSE 0 END), 0) AS clean,
         COALESCE(SUM(CASE WHEN claim_status IN ('Denied', 'Appealed') THEN 1 ELSE 0 END), 0) AS denied,
         COALESCE(SUM(CASE WHEN claim_status = 'Paid' THEN 1 ELSE 0 END), 0) AS paid_status
  FROM ledger
),
acc AS (SELECT COUNT(*) AS n, COALESCE(SUM(is_accurate_payment), 0) AS ok
        FROM s_payments WHERE claim_id IN (SELECT claim_id FROM fc)),
app AS (SELECT COALESCE(SUM(CASE WHEN appeal_status IN ('Won', 'Lost', 'In Progress') THEN 1 ELSE 0 END), 0) AS n,
               COALESCE(SUM(CASE WHEN appeal_status = 'Won' THEN 1 ELSE 0 END), 0) AS won
        FROM s_denials WHERE claim_id IN (SELECT claim_id FROM fc)),
cost AS (SELECT COALESCE(SUM(total_rcm_cost), 0) AS total FROM s_operating_costs),
headline(kpi, value) AS (
  SELECT 'days_in_ar', {round_sql("COALESCE((SELECT CASE WHEN charges > 0 THEN CAST(ar AS DOUBLE) / (CAST(charges AS DOUBLE) / 30.0) ELSE 0.0 END FROM dar_r ORDER BY period DESC LIMIT 1), 0)", 1)}
  UNION ALL SELECT 'net_collection_rate', {round_sql(pct_sql("payments", "charges - contractual"), 2)} FROM tot
  UNION ALL SELECT 'clean_claim_rate', {round_sql(pct_sql("clean", "claims"), 2)} FROM tot
  UNION ALL SELECT 'denial_rate', {round_sql(pct_sql("denied", "claims"), 2)} FROM tot
  UNION ALL SELECT 'gross_collection_rate', {round_sql(pct_sql("payments", "charges"), 2)} FROM tot
  UNION ALL SELECT 'first_pass_rate', {round_sql(pct_sql("paid_status", "claims"), 2)} FROM tot
  UNION ALL SELECT 'payment_accuracy', {round_sql(pct_sql("ok", "n"), 2)} FROM acc
  UNION ALL SELECT 'bad_debt_rate', {round_sql(pct_sql("writeoff", "charges"), 2)} FROM tot
  UNION ALL SELECT 'cost_to_collect', {round_sql(pct_sql("(SELECT total FROM cost)", "payments"), 2)} FROM tot
  UNION ALL SELECT 'appeal_success_rate', {round_sql(pct_sql("won", "n"), 2)} FROM app
)
"""

_BANDS_SQL = ", ".join(f"('{k}', '{d}', {g}, {w})" for k, d, g, w in S.GRADE_BANDS)


def kpi_scorecard(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """One graded row per headline KPI."""
    return S.kpi_scorecard(open_kpis(spark, data_dir, flt))


KPI_SCORECARD_SQL = SILVER_CTES + _HEADLINE_CTES + f"""
, bands(kpi, dir, good, warn) AS (VALUES {_BANDS_SQL})
SELECT h.kpi, CAST(h.value AS DOUBLE) AS value,
       CASE WHEN b.dir = 'above' THEN (CASE WHEN h.value > b.good THEN 'good' WHEN h.value > b.warn THEN 'warn'
                                            ELSE 'bad' END)
            ELSE (CASE WHEN h.value < b.good THEN 'good' WHEN h.value < b.warn THEN 'warn' ELSE 'bad' END) END
         AS grade
FROM headline h JOIN bands b ON b.kpi = h.kpi
"""


def kpi_alerts(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Headline KPIs that breach their alert thresholds."""
    return S.kpi_alerts(open_kpis(spark, data_dir, flt))


_ALERTS_SQL = ", ".join(f"('{k}', '{d}', {t})" for k, d, t in S.ALERT_THRESHOLDS)

KPI_ALERTS_SQL = SILVER_CTES + _HEADLINE_CTES + f"""
, th(kpi, direction, threshold) AS (VALUES {_ALERTS_SQL})
SELECT h.kpi, CAST(h.value AS DOUBLE) AS value, CAST(th.threshold AS DOUBLE) AS threshold, th.direction
FROM headline h JOIN th ON th.kpi = h.kpi
WHERE (th.direction = 'above' AND h.value > th.threshold) OR (th.direction = 'below' AND h.value < th.threshold)
"""


def segment_scorecards(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                       end_date=DEFAULT_END) -> DataFrame:
    """Graded scorecard for every payer and every department, in one job."""
    return S.segment_scorecards(open_kpis(spark, data_dir, ClaimFilter(start_date, end_date)))


_TAGGED_CTES = """
, appeals AS (
  SELECT claim_id, SUM(CASE WHEN appeal_status IN ('Won', 'Lost', 'In Progress') THEN 1 ELSE 0 END) AS appealed,
         SUM(CASE WHEN appeal_status = 'Won' THEN 1 ELSE 0 END) AS won
  FROM s_denials GROUP BY claim_id
),
xl AS (
  SELECT l.*, e.department, COALESCE(p.accurate_count, 0) AS accurate_count, COALESCE(a.appealed, 0) AS appealed,
         COALESCE(a.won, 0) AS won
  FROM ledger l LEFT JOIN pay_per_claim p ON p.claim_id = l.claim_id
                LEFT JOIN appeals a ON a.claim_id = l.claim_id
                LEFT JOIN s_encounters e ON e.encounter_id = l.encounter_id
),
tagged AS (
  SELECT 'all' AS segment_type, 'all' AS segment, * FROM xl
  UNION ALL SELECT 'payer', payer_id, * FROM xl
  UNION ALL SELECT 'department', department, * FROM xl WHERE department IS NOT NULL
),
seg_m AS (
  SELECT segment_type, segment, period, SUM(total_charge_amount) AS charges FROM tagged GROUP BY 1, 2, 3
),
seg AS (
  SELECT segment_type, segment, SUM(total_charge_amount) AS charges, SUM(paid) AS payments,
         SUM(contractual) AS contractual, SUM(writeoff) AS writeoff, COUNT(*) AS claims,
         SUM(CASE WHEN is_clean_claim = 1 THEN 1 ELSE 0 END) AS clean,
         SUM(CASE WHEN claim_status IN ('Denied', 'Appealed') THEN 1 ELSE 0 END) AS denied,
         SUM(CASE WHEN claim_status = 'Paid' THEN 1 ELSE 0 END) AS paid_status,
         SUM(payment_count) AS payment_count, SUM(accurate_count) AS accurate_count, SUM(appealed) AS appealed,
         SUM(won) AS won, COUNT(DISTINCT strftime(submission_date, '%Y-%m')) AS submission_months
  FROM tagged GROUP BY 1, 2
),
last_m AS (SELECT segment_type, segment, arg_max(charges, period) AS last_charges FROM seg_m GROUP BY 1, 2),
"""

_SEGMENT_HEADLINES_SQL = f"""
seg_h AS (
  SELECT s.segment_type, s.segment, s.claims, s.charges, s.payments, s.denied, s.submission_months,
    {round_sql("CASE WHEN l.last_charges > 0 THEN (CAST(s.charges AS DOUBLE) - CAST(s.payments AS DOUBLE)) / (CAST(l.last_charges AS DOUBLE) / 30.0) ELSE 0.0 END", 1)} AS days_in_ar,
    {round_sql(pct_sql("s.payments", "s.charges - s.contractual"), 2)} AS net_collection_rate,
    {round_sql(pct_sql("s.clean", "s.claims"), 2)} AS clean_claim_rate,
    {round_sql(pct_sql("s.denied", "s.claims"), 2)} AS denial_rate,
    {round_sql(pct_sql("s.payments", "s.charges"), 2)} AS gross_collection_rate,
    {round_sql(pct_sql("s.paid_status", "s.claims"), 2)} AS first_pass_rate,
    {round_sql(pct_sql("s.accurate_count", "s.payment_count"), 2)} AS payment_accuracy,
    {round_sql(pct_sql("s.writeoff", "s.charges"), 2)} AS bad_debt_rate,
    {round_sql(pct_sql("(SELECT COALESCE(SUM(total_rcm_cost), 0) FROM s_operating_costs)", "s.payments"), 2)}
      AS cost_to_collect,
    {round_sql(pct_sql("s.won", "s.appealed"), 2)} AS appeal_success_rate
  FROM seg s JOIN last_m l ON l.segment_type = s.segment_type AND l.segment = s.segment
)
"""

SEGMENT_SCORECARDS_SQL = SILVER_CTES + _TAGGED_CTES + _SEGMENT_HEADLINES_SQL + f"""
, long AS (
  UNPIVOT (SELECT segment_type, segment, days_in_ar, net_collection_rate, clean_claim_rate, denial_rate,
                  gross_collection_rate, first_pass_rate, payment_accuracy, bad_debt_rate, cost_to_collect,
                  appeal_success_rate FROM seg_h WHERE segment_type <> 'all')
  ON days_in_ar, net_collection_rate, clean_claim_rate, denial_rate, gross_collection_rate, first_pass_rate,
     payment_accuracy, bad_debt_rate, cost_to_collect, appeal_success_rate
  INTO NAME kpi VALUE value
),
bands(kpi, dir, good, warn) AS (VALUES {_BANDS_SQL})
SELECT segment_type, segment, long.kpi, CAST(value AS DOUBLE) AS value,
       CASE WHEN b.dir = 'above' THEN (CASE WHEN value > b.good THEN 'good' WHEN value > b.warn THEN 'warn'
                                            ELSE 'bad' END)
            ELSE (CASE WHEN value < b.good THEN 'good' WHEN value < b.warn THEN 'warn' ELSE 'bad' END) END AS grade
FROM long JOIN bands b ON b.kpi = long.kpi
"""


def what_if_scenarios(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER,
                      scenarios: tuple[S.Scenario, ...] = (S.Scenario(),)) -> DataFrame:
    """Dollar effect of fewer denials, faster collection and cleaner claims per segment and scenario."""
    return S.what_if_scenarios(open_kpis(spark, data_dir, flt), scenarios)


WHAT_IF_SCENARIOS_SQL = SILVER_CTES + _TAGGED_CTES + _SEGMENT_HEADLINES_SQL + """
, base AS (
  SELECT segment, days_in_ar, denial_rate, clean_claim_rate,
         CAST(claims AS DOUBLE) / GREATEST(submission_months, 1) AS c,
         CAST(charges AS DOUBLE) / (30.0 * GREATEST(submission_months, 1)) AS daily,
         CAST(payments AS DOUBLE) / GREATEST(claims - denied, 1) AS pay,
         LEAST(GREATEST(2.0, 0.0), LEAST(denial_rate, 10.0)) AS d,
         LEAST(GREATEST(5.0, 0.0), 30.0) AS a,
         LEAST(GREATEST(3.0, 0.0), LEAST(100.0 - clean_claim_rate, 10.0)) AS q
  FROM seg_h WHERE segment_type IN ('all', 'payer')
)
SELECT segment, 'default' AS scenario, c * d / 100.0 * pay * 12.0 AS annual_recovery, a * daily AS cash_released,
       GREATEST(days_in_ar - a, 0.0) AS new_dar, GREATEST(days_in_ar - 35.0 - a, 0.0) AS dar_gap_left,
       c * q / 100.0 * 25.0 * 12.0 AS annual_saving, 0.4 * q AS denial_drop,
       c * d / 100.0 * pay * 12.0 + a * daily + c * q / 100.0 * 25.0 * 12.0 AS combined
FROM base
"""


# -- date-range reports ---------------------------------------------------------

_RANGE = "BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"


def monthly_volume(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Encounters and claims per service month, each on its own service date."""
    return R.monthly_volume(open_silver(spark, data_dir), start_date, end_date)


MONTHLY_VOLUME_SQL = SILVER_CTES + f"""
, e AS (SELECT strftime(date_of_service, '%Y-%m') AS period, COUNT(*) AS n FROM s_encounters
        WHERE date_of_service {_RANGE} GROUP BY 1),
c AS (SELECT strftime(date_of_service, '%Y-%m') AS period, COUNT(*) AS n FROM s_claims
      WHERE date_of_service {_RANGE} GROUP BY 1)
SELECT COALESCE(e.period, c.period) AS period, COALESCE(e.n, 0) AS encounters, COALESCE(c.n, 0) AS claims
FROM e FULL OUTER JOIN c ON c.period = e.period
"""

_RANGE_TOTALS_SQL = f"""
, rc AS (SELECT * FROM s_claims WHERE date_of_service {_RANGE}),
den AS (SELECT claim_id, SUM(denied_amount) AS denied, SUM(recovered_amount) AS recovered FROM s_denials GROUP BY 1),
t AS (
  SELECT COALESCE(SUM(rc.total_charge_amount), 0) AS total_charges, COALESCE(SUM(p.paid), 0) AS total_payments,
         COALESCE(SUM(a.adjustments_total), 0) AS total_adjustments, COALESCE(SUM(a.writeoff), 0) AS bad_debt,
         COALESCE(SUM(d.denied), 0) AS denied, COALESCE(SUM(d.recovered), 0) AS recovered
  FROM rc LEFT JOIN pay_per_claim p ON p.claim_id = rc.claim_id
          LEFT JOIN adj_per_claim a ON a.claim_id = rc.claim_id
          LEFT JOIN den d ON d.claim_id = rc.claim_id
)
"""


def revenue_waterfall(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Five-step walk from billed charges to net revenue."""
    return R.revenue_waterfall(open_silver(spark, data_dir), start_date, end_date)


REVENUE_WATERFALL_SQL = SILVER_CTES + _RANGE_TOTALS_SQL + """
SELECT 1 AS step, 'total_charges' AS label, total_charges AS amount FROM t
UNION ALL SELECT 2, 'adjustments', -total_adjustments FROM t
UNION ALL SELECT 3, 'denials_lost', -(denied - recovered) FROM t
UNION ALL SELECT 4, 'collections', total_payments - total_charges + total_adjustments + (denied - recovered) FROM t
UNION ALL SELECT 5, 'net_revenue', total_payments FROM t
"""


def financial_summary(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Totals of charges, payments, adjustments, bad debt and net revenue."""
    return R.financial_summary(open_silver(spark, data_dir), start_date, end_date)


FINANCIAL_SUMMARY_SQL = SILVER_CTES + _RANGE_TOTALS_SQL + """
SELECT 'total_charges' AS metric, total_charges AS amount FROM t
UNION ALL SELECT 'total_payments', total_payments FROM t
UNION ALL SELECT 'total_adjustments', total_adjustments FROM t
UNION ALL SELECT 'bad_debt', bad_debt FROM t
UNION ALL SELECT 'net_revenue', total_payments FROM t
"""


def monthly_cash_flow(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Charges, payments and net by the claims' service month."""
    return R.monthly_cash_flow(open_silver(spark, data_dir), start_date, end_date)


MONTHLY_CASH_FLOW_SQL = SILVER_CTES + f"""
SELECT strftime(c.date_of_service, '%Y-%m') AS period, SUM(c.total_charge_amount) AS charges,
       SUM(COALESCE(p.paid, 0)) AS payments, SUM(COALESCE(p.paid, 0)) - SUM(c.total_charge_amount) AS net
FROM s_claims c LEFT JOIN pay_per_claim p ON p.claim_id = c.claim_id
WHERE c.date_of_service {_RANGE} GROUP BY 1
"""


def collection_rate_trend(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Monthly gross and net collection rates side by side."""
    return R.collection_rate_trend(open_kpis(spark, data_dir, flt))


COLLECTION_RATE_TREND_SQL = SILVER_CTES + f"""
, m AS (SELECT period, SUM(total_charge_amount) AS charges, SUM(paid) AS payments, SUM(contractual) AS ca
        FROM ledger GROUP BY 1)
SELECT period, {pct_sql("payments", "charges")} AS gcr, {pct_sql("payments", "charges - ca")} AS ncr FROM m
"""


def claim_status_mix(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Number of filtered claims per status as stored."""
    return R.claim_status_mix(open_kpis(spark, data_dir, flt))


CLAIM_STATUS_MIX_SQL = SILVER_CTES + "SELECT claim_status, COUNT(*) AS claim_count FROM fc GROUP BY 1"


def dirty_claim_summary(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Dirty claim count, charges at risk and the most common failure reason."""
    return R.dirty_claim_summary(open_kpis(spark, data_dir, flt))


DIRTY_CLAIM_SUMMARY_SQL = SILVER_CTES + """
, g AS (SELECT fail_reason, COUNT(*) AS n, SUM(total_charge_amount) AS charges FROM fc
        WHERE is_clean_claim = 0 AND fail_reason IS NOT NULL GROUP BY 1)
SELECT COALESCE(SUM(n), 0) AS dirty_claims, COALESCE(SUM(charges), 0) AS charges_at_risk,
       (SELECT fail_reason FROM g ORDER BY n DESC, fail_reason ASC LIMIT 1) AS top_reason
FROM g
"""


def ar_current_share(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER,
                     as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """Total open receivables and the share aged 60 days or less."""
    return R.ar_current_share(open_kpis(spark, data_dir, flt), as_of)


AR_CURRENT_SHARE_SQL = SILVER_CTES + f"""
, o AS (SELECT total_charge_amount - paid AS balance, date_diff('day', date_of_service, DATE '2026-07-01') AS age
        FROM ledger WHERE total_charge_amount - paid > 0),
s AS (SELECT COALESCE(SUM(balance), 0) AS total_ar, COALESCE(SUM(CASE WHEN age <= 60 THEN balance END), 0) AS current_ar
      FROM o)
SELECT total_ar, current_ar, {pct_sql("current_ar", "total_ar")} AS pct_within_60 FROM s
"""

_PAYER_MIX_CTE = f"""
, mix AS (
  SELECT g.payer_id, p.payer_name, p.payer_type, claim_count, total_charges, total_payments,
         {pct_sql("total_payments", "total_charges")} AS collection_rate
  FROM (SELECT payer_id, COUNT(*) AS claim_count, SUM(total_charge_amount) AS total_charges,
               SUM(paid) AS total_payments FROM ledger GROUP BY 1) g
  LEFT JOIN s_payers p ON p.payer_id = g.payer_id
)
"""


def payer_comparison(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Payer mix beside each payer's denial rate, rounded."""
    return R.payer_comparison(open_kpis(spark, data_dir, flt))


PAYER_COMPARISON_SQL = SILVER_CTES + _PAYER_MIX_CTE + f"""
, dr AS (SELECT payer_id, {pct_sql("SUM(CASE WHEN claim_status IN ('Denied', 'Appealed') THEN 1 ELSE 0 END)", "COUNT(*)")}
                AS denial_rate FROM fc GROUP BY 1)
SELECT mix.payer_id, payer_name, payer_type, claim_count, total_charges, total_payments,
       {round_sql("collection_rate", 2)} AS collection_rate, {round_sql("dr.denial_rate", 2)} AS denial_rate
FROM mix LEFT JOIN dr ON dr.payer_id = mix.payer_id
"""


def payer_type_summary(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Claims, charges, payments and collection rate by payer type."""
    return R.payer_type_summary(open_kpis(spark, data_dir, flt))


PAYER_TYPE_SUMMARY_SQL = SILVER_CTES + _PAYER_MIX_CTE + f"""
SELECT payer_type, SUM(claim_count) AS claims, SUM(total_charges) AS charges, SUM(total_payments) AS payments,
       {round_sql(pct_sql("SUM(total_payments)", "SUM(total_charges)"), 2)} AS collection_rate
FROM mix GROUP BY 1
"""


def provider_peer_comparison(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Each provider's rates against the unweighted provider means."""
    return R.provider_peer_comparison(open_kpis(spark, data_dir, flt))


_PROVIDER_PERF_CTE = f"""
, pp AS (
  SELECT e.provider_id, COUNT(DISTINCT l.encounter_id) AS encounter_count, COUNT(*) AS claim_count,
         SUM(l.total_charge_amount) AS total_charges, SUM(l.paid) AS total_payments,
         SUM(CASE WHEN l.is_clean_claim = 1 THEN 1 ELSE 0 END) AS clean_claims,
         SUM(CASE WHEN l.claim_status IN ('Denied', 'Appealed') THEN 1 ELSE 0 END) AS denied_claims
  FROM ledger l JOIN s_encounters e ON e.encounter_id = l.encounter_id
  WHERE e.provider_id IN (SELECT provider_id FROM s_providers) GROUP BY 1
),
perf AS (
  SELECT provider_id, total_payments, {pct_sql("total_payments", "total_charges")} AS collection_rate,
         {pct_sql("denied_claims", "claim_count")} AS denial_rate,
         {pct_sql("clean_claims", "claim_count")} AS clean_claim_rate,
         CAST(total_payments AS DOUBLE) / encounter_count AS avg_payment_per_encounter
  FROM pp
)
"""

PROVIDER_PEER_COMPARISON_SQL = SILVER_CTES + _PROVIDER_PERF_CTE + f"""
, means AS (SELECT AVG(collection_rate) AS mc, AVG(denial_rate) AS md, AVG(clean_claim_rate) AS mcc,
                   SUM(CASE WHEN denial_rate > 15 THEN 1 ELSE 0 END) AS hd FROM perf)
SELECT provider_id, collection_rate, denial_rate, mc AS mean_collection_rate, md AS mean_denial_rate,
       mcc AS mean_clean_claim_rate, hd AS high_denial_providers,
       {round_sql("collection_rate - mc", 1)} AS collection_diff, {round_sql("denial_rate - md", 1)} AS denial_diff
FROM perf, means
"""


def provider_rankings(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Top and bottom 15 providers by payments, denial rate, payment per encounter and clean rate."""
    return R.provider_rankings(open_kpis(spark, data_dir, flt))


PROVIDER_RANKINGS_SQL = SILVER_CTES + _PROVIDER_PERF_CTE + """
, r AS (
  SELECT 'top_payments' AS ranking, provider_id, CAST(total_payments AS DOUBLE) AS value,
         row_number() OVER (ORDER BY total_payments DESC NULLS LAST, provider_id ASC NULLS FIRST) AS rank FROM perf
  UNION ALL
  SELECT 'top_denial_rate', provider_id, denial_rate,
         row_number() OVER (ORDER BY denial_rate DESC NULLS LAST, provider_id ASC NULLS FIRST) FROM perf
  UNION ALL
  SELECT 'top_payment_per_encounter', provider_id, avg_payment_per_encounter,
         row_number() OVER (ORDER BY avg_payment_per_encounter DESC NULLS LAST, provider_id ASC NULLS FIRST) FROM perf
  UNION ALL
  SELECT 'bottom_clean_rate', provider_id, clean_claim_rate,
         row_number() OVER (ORDER BY clean_claim_rate ASC NULLS LAST, provider_id ASC NULLS FIRST) FROM perf
)
SELECT ranking, CAST(rank AS INTEGER) AS rank, provider_id, value FROM r WHERE rank <= 15
"""

_CPT_CTE = """
, ch AS (SELECT * FROM s_charges WHERE encounter_id IN (SELECT encounter_id FROM fc)),
v AS (SELECT cpt_code, cpt_description, COUNT(*) AS charge_count, COALESCE(SUM(units), 0) AS total_units,
             SUM(charge_amount) AS total_charges FROM ch GROUP BY 1, 2),
pairs AS (SELECT DISTINCT ch.cpt_code, fc.claim_id, fc.claim_status FROM ch JOIN fc ON fc.encounter_id = ch.encounter_id),
d AS (SELECT cpt_code, COUNT(*) AS claim_count,
             SUM(CASE WHEN claim_status IN ('Denied', 'Appealed') THEN 1 ELSE 0 END) AS denied_claims
      FROM pairs GROUP BY 1),
cpt AS (
  SELECT v.*, CASE WHEN total_units > 0 THEN CAST(total_charges AS DOUBLE) / total_units ELSE 0 END
           AS avg_charge_per_unit,
         CASE WHEN claim_count > 0 THEN 100.0 * denied_claims / claim_count ELSE 0 END AS denial_rate
  FROM v LEFT JOIN d ON d.cpt_code = v.cpt_code
)
"""


def cpt_concentration(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """How concentrated charges are in the top ten codes, and how many codes deny often."""
    return R.cpt_concentration(open_kpis(spark, data_dir, flt))


CPT_CONCENTRATION_SQL = SILVER_CTES + _CPT_CTE + f"""
, ranked AS (SELECT *, row_number() OVER (ORDER BY total_charges DESC, cpt_code ASC, cpt_description ASC NULLS FIRST)
                 AS rk FROM cpt)
SELECT COUNT(*) AS row_count, COALESCE(SUM(total_charges), 0) AS total_charges,
       COUNT(DISTINCT CASE WHEN denial_rate > 15 THEN cpt_code END) AS high_denial_codes,
       {pct_sql("COALESCE(SUM(CASE WHEN rk <= 10 THEN total_charges END), 0)", "COALESCE(SUM(total_charges), 0)")}
         AS top10_pct
FROM ranked
"""


def cpt_rankings(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Top 15 codes by charges, by charge per unit, and by denial rate among codes with volume."""
    return R.cpt_rankings(open_kpis(spark, data_dir, flt))


CPT_RANKINGS_SQL = SILVER_CTES + _CPT_CTE + """
, r AS (
  SELECT 'top_charges' AS ranking, cpt_code, cpt_description, CAST(total_charges AS DOUBLE) AS value,
         row_number() OVER (ORDER BY total_charges DESC NULLS LAST, cpt_code ASC NULLS FIRST,
                            cpt_description ASC NULLS FIRST) AS rank FROM cpt
  UNION ALL
  SELECT 'top_unit_charge', cpt_code, cpt_description, avg_charge_per_unit,
         row_number() OVER (ORDER BY avg_charge_per_unit DESC NULLS LAST, cpt_code ASC NULLS FIRST,
                            cpt_description ASC NULLS FIRST) FROM cpt
  UNION ALL
  SELECT 'top_denial_rate', cpt_code, cpt_description, denial_rate,
         row_number() OVER (ORDER BY denial_rate DESC NULLS LAST, cpt_code ASC NULLS FIRST,
                            cpt_description ASC NULLS FIRST) FROM cpt WHERE charge_count >= 10
)
SELECT ranking, CAST(rank AS INTEGER) AS rank, cpt_code, cpt_description, value FROM r WHERE rank <= 15
"""


def top_denial_reasons(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """The ten most frequent denial reasons of the filtered claims."""
    return R.top_denial_reasons(open_kpis(spark, data_dir, flt))


TOP_DENIAL_REASONS_SQL = SILVER_CTES + f"""
, g AS (SELECT denial_reason_code, denial_reason_description, COUNT(*) AS denial_count,
               SUM(denied_amount) AS total_denied_amount, SUM(recovered_amount) AS total_recovered
        FROM s_denials WHERE claim_id IN (SELECT claim_id FROM fc) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY denial_count DESC, denial_reason_code ASC NULLS LAST,
                                   denial_reason_description ASC NULLS LAST) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, denial_reason_code, denial_reason_description, denial_count, total_denied_amount,
       total_recovered, {pct_sql("total_recovered", "total_denied_amount")} AS recovery_rate
FROM r WHERE rk <= 10
"""


def underpayment_summary(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Headline recoverable underpayment."""
    return R.underpayment_summary(open_kpis(spark, data_dir, flt))


UNDERPAYMENT_SUMMARY_SQL = SILVER_CTES + f"""
, t AS (SELECT COALESCE(SUM(gap), 0) AS u, COALESCE(SUM(allowed_amount), 0) AS a,
               COALESCE(SUM(CASE WHEN gap > 0 THEN 1 ELSE 0 END), 0) AS n FROM priced)
SELECT u AS total_recoverable, {pct_sql("u", "a")} AS pct_of_allowed, n AS underpaid_count,
       CASE WHEN n > 0 THEN CAST(u AS DOUBLE) / n ELSE 0 END AS mean_shortfall
FROM t
"""


def patient_responsibility_summary(spark: SparkSession, data_dir: str,
                                   flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Headline patient responsibility: total, share of allowed, mean payer average, self-pay part."""
    return R.patient_responsibility_summary(open_kpis(spark, data_dir, flt))


_PR_BY_PAYER_CTE = """
, prp AS (
  SELECT p.payer_name, p.payer_type, COUNT(*) AS payment_count, SUM(gap) AS total_patient_resp,
         SUM(allowed_amount) AS total_allowed, CAST(SUM(gap) AS DOUBLE) / COUNT(*) AS avg_patient_resp
  FROM priced LEFT JOIN s_payers p ON p.payer_id = priced.claim_payer_id GROUP BY 1, 2
)
"""

PATIENT_RESPONSIBILITY_SUMMARY_SQL = SILVER_CTES + _PR_BY_PAYER_CTE + f"""
SELECT COALESCE(SUM(total_patient_resp), 0) AS total_patient_resp,
       {pct_sql("COALESCE(SUM(total_patient_resp), 0)", "COALESCE(SUM(total_allowed), 0)")} AS pct_of_allowed,
       AVG(avg_patient_resp) AS mean_payer_avg,
       COALESCE(SUM(CASE WHEN lower(payer_type) LIKE '%self%' THEN total_patient_resp END), 0) AS self_pay_resp
FROM prp
"""


def patient_responsibility_rollups(spark: SparkSession, data_dir: str,
                                   flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Patient responsibility totals by payer type, department and encounter type."""
    return R.patient_responsibility_rollups(open_kpis(spark, data_dir, flt))


PATIENT_RESPONSIBILITY_ROLLUPS_SQL = SILVER_CTES + _PR_BY_PAYER_CTE + f"""
, prd AS (SELECT e.department, e.encounter_type, SUM(gap) AS total_patient_resp
          FROM priced JOIN s_encounters e ON e.encounter_id = priced.encounter_id GROUP BY 1, 2)
SELECT 'payer_type' AS dimension, payer_type AS value, SUM(total_patient_resp) AS total_patient_resp,
       {round_sql(pct_sql("SUM(total_patient_resp)", "SUM(total_allowed)"), 1)} AS rate
FROM prp GROUP BY payer_type
UNION ALL
SELECT 'department', department, SUM(total_patient_resp), NULL FROM prd GROUP BY department
UNION ALL
SELECT 'encounter_type', encounter_type, SUM(total_patient_resp), NULL FROM prd GROUP BY encounter_type
"""


# -- drill-downs ------------------------------------------------------------------

def payer_drilldown(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Per-payer claims, charges, payments and denied claims, for every payer."""
    return R.payer_drilldown(open_silver(spark, data_dir), start_date, end_date)


PAYER_DRILLDOWN_SQL = SILVER_CTES + f"""
SELECT c.payer_id, p.payer_name, COUNT(*) AS claim_count, SUM(c.total_charge_amount) AS total_charges,
       SUM(COALESCE(pc.paid, 0)) AS total_payments,
       SUM(CASE WHEN c.claim_status IN ('Denied', 'Appealed') THEN 1 ELSE 0 END) AS denied_count
FROM s_claims c LEFT JOIN pay_per_claim pc ON pc.claim_id = c.claim_id LEFT JOIN s_payers p ON p.payer_id = c.payer_id
WHERE c.date_of_service {_RANGE} GROUP BY 1, 2
"""


def payer_claim_detail(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Claim-level detail with total paid, for drilling into any payer."""
    return R.payer_claim_detail(open_silver(spark, data_dir), start_date, end_date)


PAYER_CLAIM_DETAIL_SQL = SILVER_CTES + f"""
SELECT c.claim_id, c.payer_id, c.date_of_service, c.claim_status, c.total_charge_amount,
       COALESCE(pc.paid, 0) AS total_paid
FROM s_claims c LEFT JOIN pay_per_claim pc ON pc.claim_id = c.claim_id WHERE c.date_of_service {_RANGE}
"""


def payer_status_mix(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Claim status counts per payer, for every payer at once."""
    return R.payer_status_mix(open_silver(spark, data_dir), start_date, end_date)


PAYER_STATUS_MIX_SQL = SILVER_CTES + f"""
SELECT payer_id, claim_status, COUNT(*) AS claim_count FROM s_claims WHERE date_of_service {_RANGE} GROUP BY 1, 2
"""


def payer_denial_breakdown(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                           end_date=DEFAULT_END) -> DataFrame:
    """Denials per payer by denial description."""
    return R.payer_denial_breakdown(open_silver(spark, data_dir), start_date, end_date)


PAYER_DENIAL_BREAKDOWN_SQL = SILVER_CTES + f"""
SELECT c.payer_id, d.denial_reason_description, COUNT(*) AS denial_count
FROM s_denials d JOIN s_claims c ON c.claim_id = d.claim_id WHERE c.date_of_service {_RANGE} GROUP BY 1, 2
"""


def department_encounter_mix(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                             end_date=DEFAULT_END) -> DataFrame:
    """Encounter counts by department and encounter type."""
    return R.department_encounter_mix(open_silver(spark, data_dir), start_date, end_date)


DEPARTMENT_ENCOUNTER_MIX_SQL = SILVER_CTES + f"""
SELECT department, encounter_type, COUNT(*) AS encounter_count FROM s_encounters
WHERE date_of_service {_RANGE} GROUP BY 1, 2
"""

_DEPT_CTE = f"""
, de AS (SELECT * FROM s_encounters WHERE date_of_service {_RANGE}),
dc AS (SELECT c.*, COALESCE(p.paid, 0) AS paid FROM s_claims c LEFT JOIN pay_per_claim p ON p.claim_id = c.claim_id
       WHERE c.date_of_service {_RANGE})
"""


def department_drilldown(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                         end_date=DEFAULT_END) -> DataFrame:
    """Per-department encounters, claims, charges and payments, for every department."""
    return R.department_drilldown(open_silver(spark, data_dir), start_date, end_date)


DEPARTMENT_DRILLDOWN_SQL = SILVER_CTES + _DEPT_CTE + """
, ec AS (SELECT department, COUNT(*) AS encounter_count FROM de WHERE department IS NOT NULL GROUP BY 1),
cc AS (SELECT de.department, COUNT(*) AS claim_count, SUM(dc.total_charge_amount) AS total_charges,
              SUM(dc.paid) AS total_payments
       FROM dc JOIN de ON de.encounter_id = dc.encounter_id WHERE de.department IS NOT NULL GROUP BY 1)
SELECT ec.department, encounter_count, COALESCE(claim_count, 0) AS claim_count,
       COALESCE(total_charges, 0) AS total_charges, COALESCE(total_payments, 0) AS total_payments
FROM ec LEFT JOIN cc ON cc.department = ec.department
"""


def department_claim_detail(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                            end_date=DEFAULT_END) -> DataFrame:
    """Encounter-to-claim detail with total paid, keeping encounters never billed."""
    return R.department_claim_detail(open_silver(spark, data_dir), start_date, end_date)


DEPARTMENT_CLAIM_DETAIL_SQL = SILVER_CTES + _DEPT_CTE + """
SELECT de.encounter_id, dc.claim_id, de.department, de.encounter_type, de.date_of_service, dc.claim_status,
       dc.total_charge_amount, dc.paid AS total_paid
FROM de LEFT JOIN dc ON dc.encounter_id = de.encounter_id
"""


def department_status_mix(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                          end_date=DEFAULT_END) -> DataFrame:
    """Claim status counts per department."""
    return R.department_status_mix(open_silver(spark, data_dir), start_date, end_date)


DEPARTMENT_STATUS_MIX_SQL = SILVER_CTES + _DEPT_CTE + """
SELECT de.department, dc.claim_status, COUNT(*) AS claim_count
FROM dc JOIN de ON de.encounter_id = dc.encounter_id WHERE de.department IS NOT NULL GROUP BY 1, 2
"""


def department_denial_breakdown(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                                end_date=DEFAULT_END) -> DataFrame:
    """Denials per department by denial description, for every department at once."""
    return R.department_denial_breakdown(open_silver(spark, data_dir), start_date, end_date)


DEPARTMENT_DENIAL_BREAKDOWN_SQL = SILVER_CTES + _DEPT_CTE + """
SELECT de.department, d.denial_reason_description, COUNT(*) AS denial_count
FROM s_denials d JOIN dc ON dc.claim_id = d.claim_id JOIN de ON de.encounter_id = dc.encounter_id
WHERE de.department IS NOT NULL GROUP BY 1, 2
"""


def provider_drilldown(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                       end_date=DEFAULT_END) -> DataFrame:
    """Claim status mix of each provider's claims."""
    return R.provider_drilldown(open_silver(spark, data_dir), start_date, end_date)


PROVIDER_DRILLDOWN_SQL = SILVER_CTES + f"""
SELECT e.provider_id, c.claim_status, COUNT(*) AS claim_count
FROM s_claims c JOIN s_encounters e ON e.encounter_id = c.encounter_id
WHERE c.date_of_service {_RANGE} GROUP BY 1, 2
"""


def provider_denial_breakdown(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                              end_date=DEFAULT_END) -> DataFrame:
    """Denials per rendering provider by denial description."""
    return R.provider_denial_breakdown(open_silver(spark, data_dir), start_date, end_date)


PROVIDER_DENIAL_BREAKDOWN_SQL = SILVER_CTES + f"""
SELECT e.provider_id, d.denial_reason_description, COUNT(*) AS denial_count
FROM s_denials d JOIN s_claims c ON c.claim_id = d.claim_id JOIN s_encounters e ON e.encounter_id = c.encounter_id
WHERE c.date_of_service {_RANGE} GROUP BY 1, 2
"""


def process_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen unfiltered lifecycle figures over the whole silver layer."""
    return R.process_kpis(open_silver(spark, data_dir))


PROCESS_KPIS_SQL = SILVER_CTES + f"""
, e AS (SELECT COUNT(*) AS encounter_count, COUNT(DISTINCT patient_id) AS patient_count FROM s_encounters),
ch AS (SELECT AVG(CASE WHEN post_date IS NOT NULL AND service_date IS NOT NULL
                       THEN date_diff('day', service_date, post_date) END) AS lag,
              SUM(charge_amount) AS lines FROM s_charges),
c AS (SELECT COUNT(*) AS n, SUM(CASE WHEN is_clean_claim = 1 THEN 1 ELSE 0 END) AS clean,
             SUM(CASE WHEN claim_status = 'Paid' THEN 1 ELSE 0 END) AS paid_status,
             SUM(CASE WHEN claim_status IN ('Denied', 'Appealed') THEN 1 ELSE 0 END) AS denied,
             date_diff('day', MIN(date_of_service), MAX(date_of_service)) + 1 AS span FROM s_claims),
p AS (SELECT COUNT(*) AS n, SUM(is_accurate_payment) AS ok, SUM(payment_amount) AS paid,
             SUM(CASE WHEN allowed_amount > 0 THEN GREATEST(allowed_amount - payment_amount, 0) END) AS gap,
             SUM(CASE WHEN allowed_amount > 0 THEN allowed_amount END) AS allowed,
             SUM(CASE WHEN allowed_amount > 0 THEN 1 ELSE 0 END) AS priced,
             SUM(CASE WHEN allowed_amount > 0 AND allowed_amount - payment_amount > 0 THEN 1 ELSE 0 END) AS under
      FROM s_payments),
d AS (SELECT SUM(CASE WHEN appeal_status = 'Won' THEN 1 ELSE 0 END) AS won,
             SUM(CASE WHEN appeal_status IS NOT NULL AND trim(appeal_status) <> '' AND appeal_status <> 'Not Appealed'
                      THEN 1 ELSE 0 END) AS appealed FROM s_denials),
a AS (SELECT SUM(adjustment_amount) AS adj FROM s_adjustments)
SELECT 'encounter_count' AS figure, CAST(encounter_count AS DOUBLE) AS value FROM e
UNION ALL SELECT 'patient_count', patient_count FROM e
UNION ALL SELECT 'total_claims', n FROM c
UNION ALL SELECT 'charge_lag_days', {round_sql("lag", 1)} FROM ch
UNION ALL SELECT 'clean_claim_rate', {round_sql("CASE WHEN n > 0 THEN 100.0 * clean / n END", 1)} FROM c
UNION ALL SELECT 'first_pass_rate', {round_sql("CASE WHEN n > 0 THEN 100.0 * paid_status / n END", 1)} FROM c
UNION ALL SELECT 'denial_rate', {round_sql("CASE WHEN n > 0 THEN 100.0 * denied / n END", 1)} FROM c
UNION ALL SELECT 'payment_accuracy', {round_sql("CASE WHEN n > 0 THEN 100.0 * ok / n END", 1)} FROM p
UNION ALL SELECT 'gcr', {round_sql("CASE WHEN (SELECT lines FROM ch) > 0 THEN 100.0 * CAST(paid AS DOUBLE) / CAST((SELECT lines FROM ch) AS DOUBLE) END", 1)} FROM p
UNION ALL SELECT 'appeal_success_rate', {round_sql("CASE WHEN appealed > 0 THEN 100.0 * won / appealed END", 1)} FROM d
UNION ALL SELECT 'days_in_ar', {round_sql("CASE WHEN lines > 0 AND span IS NOT NULL THEN (CAST(COALESCE(lines, 0) AS DOUBLE) - CAST(COALESCE((SELECT paid FROM p), 0) AS DOUBLE) - CAST(COALESCE((SELECT adj FROM a), 0) AS DOUBLE)) / (CAST(lines AS DOUBLE) / span) END", 0)} FROM ch, c
UNION ALL SELECT 'patient_resp_rate', {round_sql("CASE WHEN allowed > 0 THEN 100.0 * CAST(gap AS DOUBLE) / CAST(allowed AS DOUBLE) END", 1)} FROM p
UNION ALL SELECT 'underpayment_rate', {round_sql("CASE WHEN priced > 0 THEN 100.0 * under / priced END", 1)} FROM p
"""


def report_grades(spark: SparkSession, data_dir: str, flt: ClaimFilter = DEFAULT_FILTER) -> DataFrame:
    """Graded report tiles: A/R within 60 days, provider means and outliers, codes, underpayment, patient share."""
    return R.report_grades(open_kpis(spark, data_dir, flt))
