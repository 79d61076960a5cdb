"""Gold layer jobs, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcycle.operators import gold as G
from revcycle.plans.common import open_silver
from revcycle.plans.silver_sql import SILVER_CTES


def _published(name: str, view: DataFrame) -> DataFrame:
    """Make the rows available to SQL under the view's name."""
    view.createOrReplaceTempView(name)
    return view


def gold_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfiltered monthly claims, charges, payments and rates as fractions."""
    return _published("gold_monthly_kpis", G.gold_monthly_kpis(open_silver(spark, data_dir)))


GOLD_MONTHLY_KPIS_SQL = SILVER_CTES + """
, c AS (SELECT s.*, COALESCE(p.paid, 0) AS paid FROM s_claims s LEFT JOIN pay_per_claim p ON p.claim_id = s.claim_id)
SELECT strftime(date_of_service, '%Y-%m') AS period, COUNT(*) AS total_claims,
       SUM(total_charge_amount) AS total_charges, SUM(paid) AS total_payments,
       SUM(CASE WHEN is_clean_claim = 1 THEN 1 ELSE 0 END) * 1.0 / NULLIF(COUNT(*), 0) AS clean_claim_rate,
       SUM(CASE WHEN claim_status = 'Denied' THEN 1 ELSE 0 END) * 1.0 / NULLIF(COUNT(*), 0) AS denial_rate,
       CAST(SUM(paid) AS DOUBLE) / NULLIF(CAST(SUM(total_charge_amount) AS DOUBLE), 0) AS gross_collection_rate
FROM c GROUP BY 1
"""


def gold_payer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payer's claims, charges, payments and rates, including payers without claims."""
    return _published("gold_payer_performance", G.gold_payer_performance(open_silver(spark, data_dir)))


GOLD_PAYER_PERFORMANCE_SQL = SILVER_CTES + """
, c AS (SELECT s.*, COALESCE(p.paid, 0) AS paid FROM s_claims s LEFT JOIN pay_per_claim p ON p.claim_id = s.claim_id),
g AS (SELECT payer_id, COUNT(*) AS total_claims, SUM(total_charge_amount) AS total_charges, SUM(paid) AS payments,
             SUM(CASE WHEN claim_status = 'Denied' THEN 1 ELSE 0 END) AS denied FROM c GROUP BY payer_id)
SELECT p.payer_id, p.payer_name, p.payer_type, COALESCE(g.total_claims, 0) AS total_claims, g.total_charges,
       COALESCE(g.payments, 0) AS total_payments,
       g.denied * 1.0 / NULLIF(g.total_claims, 0) AS denial_rate,
       CAST(COALESCE(g.payments, 0) AS DOUBLE) / NULLIF(CAST(g.total_charges AS DOUBLE), 0) AS gross_collection_rate
FROM s_payers p LEFT JOIN g ON g.payer_id = p.payer_id
"""


def gold_department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters, charge-line totals, payments and revenue per encounter by department."""
    return _published("gold_department_performance", G.gold_department_performance(open_silver(spark, data_dir)))


GOLD_DEPARTMENT_PERFORMANCE_SQL = SILVER_CTES + """
, lines AS (SELECT encounter_id, SUM(charge_amount) AS line_charges FROM s_charges GROUP BY 1),
ep AS (SELECT c.encounter_id, SUM(p.paid) AS enc_paid FROM s_claims c JOIN pay_per_claim p ON p.claim_id = c.claim_id
       GROUP BY 1)
SELECT e.department, COUNT(*) AS total_encounters, COALESCE(SUM(l.line_charges), 0) AS total_charges,
       COALESCE(SUM(ep.enc_paid), 0) AS total_payments,
       CAST(COALESCE(SUM(ep.enc_paid), 0) AS DOUBLE) / NULLIF(COUNT(*), 0) AS revenue_per_encounter
FROM s_encounters e LEFT JOIN lines l ON l.encounter_id = e.encounter_id
                    LEFT JOIN ep ON ep.encounter_id = e.encounter_id
GROUP BY e.department
"""


def gold_ar_aging(spark: SparkSession, data_dir: str, as_of=G.DEFAULT_AS_OF) -> DataFrame:
    """Claims not fully paid by age bucket, with billed, collected and outstanding amounts."""
    return _published("gold_ar_aging", G.gold_ar_aging(open_silver(spark, data_dir), as_of))


GOLD_AR_AGING_SQL = SILVER_CTES + """
, c AS (SELECT s.*, COALESCE(p.paid, 0) AS paid, date_diff('day', s.date_of_service, DATE '2026-07-01') AS age
        FROM s_claims s LEFT JOIN pay_per_claim p ON p.claim_id = s.claim_id WHERE s.claim_status <> 'Paid')
SELECT CASE WHEN age <= 30 THEN '0-30 days' WHEN age <= 60 THEN '31-60 days' WHEN age <= 90 THEN '61-90 days'
            WHEN age <= 120 THEN '91-120 days' ELSE '120+ days' END AS aging_bucket,
       COUNT(*) AS claim_count, SUM(total_charge_amount) AS total_billed, SUM(paid) AS total_collected,
       SUM(total_charge_amount) - SUM(paid) AS outstanding_balance
FROM c GROUP BY 1
"""


def gold_denial_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """All denials by reason with amounts and the share won over all denials."""
    return _published("gold_denial_analysis", G.gold_denial_analysis(open_silver(spark, data_dir)))


GOLD_DENIAL_ANALYSIS_SQL = SILVER_CTES + """
SELECT denial_reason_code, denial_reason_description, COUNT(*) AS denial_count, SUM(denied_amount) AS total_denied,
       SUM(recovered_amount) AS total_recovered,
       SUM(CASE WHEN appeal_status = 'Won' THEN 1 ELSE 0 END) * 1.0 / COUNT(*) AS appeal_success_rate
FROM s_denials GROUP BY 1, 2
"""


# -- the same views as sums over row-level joins (each claim value repeated once per joined row) --

def gold_monthly_kpis_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gold figures with claim values summed over the claim-payment join rows."""
    return G.gold_monthly_kpis(open_silver(spark, data_dir), joined_rows=True)


def gold_payer_performance_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer gold figures with claim values summed over the claim-payment join rows."""
    return G.gold_payer_performance(open_silver(spark, data_dir), joined_rows=True)


def gold_department_performance_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department gold figures summed over the encounter-line-claim-payment join rows."""
    return G.gold_department_performance(open_silver(spark, data_dir), joined_rows=True)


def gold_ar_aging_joined_rows(spark: SparkSession, data_dir: str, as_of=G.DEFAULT_AS_OF) -> DataFrame:
    """Aging gold figures with claims counted and billed once per claim-payment join row."""
    return G.gold_ar_aging(open_silver(spark, data_dir), as_of, joined_rows=True)
