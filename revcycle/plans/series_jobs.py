"""Time-series jobs: the monthly KPI series of every segment, anomalies, seasonality, forecasts, backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcycle.operators import timeseries as T
from revcycle.operators.filters import DEFAULT_END, DEFAULT_START, ClaimFilter
from revcycle.plans.common import open_kpis
from revcycle.plans.silver_sql import SILVER_CTES, pct_sql


def monthly_kpi_series(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                       end_date=DEFAULT_END) -> DataFrame:
    """Long monthly series of key KPIs for the whole book, every payer and every department."""
    return T.monthly_kpi_series(open_kpis(spark, data_dir, ClaimFilter(start_date, end_date)))


def segment_trend_alerts(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                         end_date=DEFAULT_END) -> DataFrame:
    """Months where the whole book's, a payer's or a department's KPI breaches its alert threshold."""
    return T.segment_trend_alerts(monthly_kpi_series(spark, data_dir, start_date, end_date))


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.kpi_anomalies(monthly_kpi_series(spark, data_dir))


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPI values outside the interquartile fences of their own series."""
    return _flagged(spark, data_dir)


def kpi_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of month-of-year seasonality in each monthly KPI series."""
    return T.kpi_seasonality(monthly_kpi_series(spark, data_dir))


def kpi_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month linear forecasts for payments, DAR and denial rate of every segment."""
    return T.kpi_forecasts(_flagged(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test accuracy of the linear forecast for each monthly KPI series."""
    return T.forecast_backtest(_flagged(spark, data_dir))


_SERIES_CTES = f"""
, xl AS (SELECT l.*, e.department FROM ledger l LEFT JOIN s_encounters e ON e.encounter_id = l.encounter_id),
tagged AS (
  SELECT 'all' AS segment_type, 'all' AS segment, * FROM xl
  UNION ALL SELECT 'payer', payer_id, * FROM xl
  UNION ALL SELECT 'department', department, * FROM xl WHERE department IS NOT NULL
),
sm AS (SELECT segment_type, segment, period, SUM(total_charge_amount) AS charges, SUM(paid) AS payments,
              SUM(contractual) AS ca FROM tagged GROUP BY 1, 2, 3),
sr AS (SELECT *, SUM(charges) OVER w - SUM(payments) OVER w AS ar FROM sm
       WINDOW w AS (PARTITION BY segment_type, segment ORDER BY period)),
sub AS (SELECT segment_type, segment, strftime(submission_date, '%Y-%m') AS period, COUNT(*) AS claims,
               SUM(CASE WHEN is_clean_claim = 1 THEN 1 ELSE 0 END) AS clean,
               SUM(CASE WHEN claim_status IN ('Denied', 'Appealed') THEN 1 ELSE 0 END) AS denied
        FROM tagged GROUP BY 1, 2, 3),
series AS (
  SELECT 'payments' AS kpi, segment_type, segment, period, CAST(payments AS DOUBLE) AS value FROM sr
  UNION ALL SELECT 'days_in_ar', segment_type, segment, period,
         CASE WHEN charges > 0 THEN CAST(ar AS DOUBLE) / (CAST(charges AS DOUBLE) / 30.0) ELSE 0.0 END FROM sr
  UNION ALL SELECT 'gross_collection_rate', segment_type, segment, period, {pct_sql("payments", "charges")} FROM sr
  UNION ALL SELECT 'net_collection_rate', segment_type, segment, period, {pct_sql("payments", "charges - ca")} FROM sr
  UNION ALL SELECT 'clean_claim_rate', segment_type, segment, period, {pct_sql("clean", "claims")} FROM sub
  UNION ALL SELECT 'denial_rate', segment_type, segment, period, {pct_sql("denied", "claims")} FROM sub
),
fences AS (
  SELECT kpi, segment_type, segment,
         CASE WHEN COUNT(value) >= 4 THEN quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) END AS lower,
         CASE WHEN COUNT(value) >= 4 THEN quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) END AS upper
  FROM series GROUP BY 1, 2, 3
),
flagged AS (
  SELECT s.*, f.lower, f.upper, COALESCE(s.value < f.lower OR s.value > f.upper, FALSE) AS is_anomaly
  FROM series s JOIN fences f USING (kpi, segment_type, segment)
)
"""

MONTHLY_KPI_SERIES_SQL = SILVER_CTES + _SERIES_CTES + "SELECT * FROM series"

KPI_ANOMALIES_SQL = SILVER_CTES + _SERIES_CTES + "SELECT * FROM flagged"

KPI_SEASONALITY_SQL = SILVER_CTES + _SERIES_CTES + """
, v AS (SELECT *, CAST(substr(period, 6, 2) AS INTEGER) AS month FROM series WHERE value IS NOT NULL),
o AS (SELECT kpi, segment_type, segment, COUNT(*) AS n_points, var_pop(value) AS var FROM v GROUP BY 1, 2, 3),
mm AS (SELECT kpi, segment_type, segment, month, AVG(value) AS mean FROM v GROUP BY 1, 2, 3, 4),
m AS (SELECT kpi, segment_type, segment, var_pop(mean) AS mvar,
             map(list(month ORDER BY month), list(mean ORDER BY month)) AS pattern FROM mm GROUP BY 1, 2, 3)
SELECT o.kpi, o.segment_type, o.segment, n_points,
       CASE WHEN n_points >= 12 AND var > 0 THEN LEAST(mvar / var, 1.0) ELSE 0.0 END AS strength,
       CASE WHEN (CASE WHEN n_points >= 12 AND var > 0 THEN LEAST(mvar / var, 1.0) ELSE 0.0 END) >= 0.5 THEN 'strong'
            WHEN (CASE WHEN n_points >= 12 AND var > 0 THEN LEAST(mvar / var, 1.0) ELSE 0.0 END) >= 0.3 THEN 'moderate'
            ELSE 'none' END AS label,
       CASE WHEN n_points >= 12 AND var > 0 THEN pattern END AS pattern
FROM o JOIN m USING (kpi, segment_type, segment)
"""

KPI_FORECASTS_SQL = SILVER_CTES + _SERIES_CTES + """
, pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY kpi, segment_type, segment ORDER BY period) - 1 AS DOUBLE) AS x,
         CASE WHEN value IS NOT NULL AND NOT is_anomaly THEN value END AS y
  FROM flagged WHERE kpi IN ('payments', 'days_in_ar', 'denial_rate')
),
fit AS (
  SELECT kpi, segment_type, segment, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, COUNT(y) AS used,
         COUNT(*) AS n, MAX(period) AS last_period, arg_max(value, x) AS last_value
  FROM pos GROUP BY 1, 2, 3 HAVING COUNT(y) >= 4
),
sd AS (
  SELECT p.kpi, p.segment_type, p.segment, stddev_pop(p.y - (f.a + f.b * p.x)) AS std
  FROM pos p JOIN fit f USING (kpi, segment_type, segment) GROUP BY 1, 2, 3
),
steps(step) AS (VALUES (1), (2), (3))
SELECT f.kpi, f.segment_type, f.segment,
       strftime(CAST(f.last_period || '-01' AS DATE) + step * INTERVAL 1 MONTH, '%Y-%m') AS period,
       f.a + f.b * (f.n - 1 + step) AS forecast, f.a + f.b * (f.n - 1 + step) - sd.std AS lower,
       f.a + f.b * (f.n - 1 + step) + sd.std AS upper, sd.std,
       CASE WHEN f.a + f.b * (f.n - 1 + 3) > f.last_value THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN f.kpi = 'days_in_ar' THEN f.a + f.b * (f.n - 1 + step) > 35
            WHEN f.kpi = 'denial_rate' THEN f.a + f.b * (f.n - 1 + step) > 10 ELSE FALSE END AS breach
FROM fit f JOIN sd USING (kpi, segment_type, segment) CROSS JOIN steps
"""

FORECAST_BACKTEST_SQL = SILVER_CTES + _SERIES_CTES + """
, u AS (
  SELECT kpi, segment_type, segment, period, value,
         CAST(row_number() OVER (PARTITION BY kpi, segment_type, segment ORDER BY period) - 1 AS DOUBLE) AS x
  FROM flagged WHERE value IS NOT NULL AND NOT is_anomaly
),
sz AS (
  SELECT kpi, segment_type, segment, COUNT(*) AS n, GREATEST(CAST(floor(COUNT(*) * 0.75) AS INTEGER), 4) AS train_size
  FROM u GROUP BY 1, 2, 3
),
ok AS (SELECT *, CAST(n - train_size AS INTEGER) AS test_size FROM sz WHERE n >= 6 AND n - train_size >= 2),
r AS (SELECT u.*, ok.train_size, ok.test_size, u.x < ok.train_size AS tr FROM u JOIN ok USING (kpi, segment_type, segment)),
fit AS (SELECT kpi, segment_type, segment, regr_slope(CASE WHEN tr THEN value END, x) AS b,
               regr_intercept(CASE WHEN tr THEN value END, x) AS a FROM r GROUP BY 1, 2, 3),
res AS (SELECT r.*, value - (a + b * x) AS e FROM r JOIN fit USING (kpi, segment_type, segment)),
st AS (
  SELECT kpi, segment_type, segment, train_size, test_size,
         SUM(CASE WHEN tr THEN e * e END) AS tr_ssr, var_pop(CASE WHEN tr THEN value END) * COUNT(CASE WHEN tr THEN 1 END) AS tr_sst,
         SUM(CASE WHEN NOT tr THEN e * e END) AS te_ssr, var_pop(CASE WHEN NOT tr THEN value END) * COUNT(CASE WHEN NOT tr THEN 1 END) AS te_sst,
         AVG(CASE WHEN tr THEN abs(e) END) AS train_mae, AVG(CASE WHEN NOT tr THEN abs(e) END) AS test_mae,
         100.0 * AVG(CASE WHEN tr AND value <> 0 THEN abs(e) / abs(value) END) AS train_mape,
         100.0 * AVG(CASE WHEN NOT tr AND value <> 0 THEN abs(e) / abs(value) END) AS test_mape
  FROM res GROUP BY 1, 2, 3, 4, 5
)
SELECT kpi, segment_type, segment, train_size, test_size,
       CASE WHEN tr_sst > 0 THEN 1.0 - tr_ssr / tr_sst ELSE 0.0 END AS train_r2,
       CASE WHEN te_sst > 0 THEN 1.0 - te_ssr / te_sst ELSE 0.0 END AS test_r2,
       train_mae, test_mae, train_mape, test_mape,
       CASE WHEN (CASE WHEN te_sst > 0 THEN 1.0 - te_ssr / te_sst ELSE 0.0 END) >= 0.8 THEN 'strong'
            WHEN (CASE WHEN te_sst > 0 THEN 1.0 - te_ssr / te_sst ELSE 0.0 END) >= 0.5 THEN 'moderate' ELSE 'weak' END AS fit
FROM st
"""


SEGMENT_TREND_ALERTS_SQL = SILVER_CTES + _SERIES_CTES + """
, th(kpi, direction, threshold) AS (VALUES ('days_in_ar', 'above', 35.0), ('net_collection_rate', 'below', 95.0),
                                           ('clean_claim_rate', 'below', 90.0), ('denial_rate', 'above', 10.0))
SELECT s.kpi, s.segment_type, s.segment, s.period, s.value, CAST(th.threshold AS DOUBLE) AS threshold, th.direction
FROM series s JOIN th ON th.kpi = s.kpi
WHERE (th.direction = 'above' AND s.value > th.threshold) OR (th.direction = 'below' AND s.value < th.threshold)
"""
