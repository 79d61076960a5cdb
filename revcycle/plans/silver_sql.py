"""The silver layer stated in plain SQL (DuckDB dialect), so tests can check the jobs against it.

``SILVER_CTES`` is a ``WITH`` list over the raw tables (registered as views
under their own names) that defines ``s_<table>`` for all ten tables, the
filtered claims ``fc`` and the claim ledger ``ledger`` with the default
filter. It states the same rules as :mod:`revcycle.operators.silver` in a
different form (a ``row_number`` window per key instead of a struct
maximum), so each job's SQL can be checked against the DataFrame job.
Every job's check SQL is this prefix followed by its own query.
"""

from __future__ import annotations

FLAG_TRUE_SQL = "upper(trim({c})) IN ('TRUE', '1', 'YES')"

NEWEST_ORDER = "ORDER BY _loaded_at DESC, _source_file DESC, _line DESC"

SILVER_CTES = f"""
WITH
s_payers AS (
  SELECT payer_id, payer_name, payer_type, avg_reimbursement_pct, contract_id
  FROM payers
  WHERE payer_id IS NOT NULL AND payer_id <> '' AND payer_name IS NOT NULL AND payer_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payer_id ORDER BY payer_name DESC, payer_type DESC,
          avg_reimbursement_pct DESC NULLS LAST, contract_id DESC NULLS LAST) = 1
),
s_providers AS (
  SELECT provider_id, provider_name, npi, department, specialty
  FROM providers
  WHERE provider_id IS NOT NULL AND provider_id <> '' AND provider_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY provider_name DESC, npi DESC NULLS LAST,
          department DESC NULLS LAST, specialty DESC NULLS LAST) = 1
),
s_operating_costs AS (
  SELECT period,
         CASE WHEN regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])')
              THEN CAST(period || '-01' AS DATE) END AS period_start,
         billing_staff_cost, software_cost, outsourcing_cost, supplies_overhead, total_rcm_cost
  FROM operating_costs
  WHERE period IS NOT NULL AND period <> '' AND total_rcm_cost IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY period ORDER BY total_rcm_cost DESC) = 1
),
s_patients AS (
  SELECT patient_id, first_name, last_name, date_of_birth, gender, primary_payer_id, member_id, zip_code,
         _loaded_at AS loaded_at
  FROM patients
  WHERE patient_id IS NOT NULL AND patient_id <> '' AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND (primary_payer_id IS NULL OR primary_payer_id IN (SELECT payer_id FROM s_payers))
  QUALIFY row_number() OVER (PARTITION BY patient_id {NEWEST_ORDER}) = 1
),
s_encounters AS (
  SELECT encounter_id, patient_id, provider_id, date_of_service, discharge_date, encounter_type, department,
         _loaded_at AS loaded_at
  FROM encounters
  WHERE encounter_id IS NOT NULL AND encounter_id <> ''
    AND patient_id IS NOT NULL AND provider_id IS NOT NULL AND date_of_service IS NOT NULL
    AND patient_id IN (SELECT patient_id FROM s_patients)
    AND provider_id IN (SELECT provider_id FROM s_providers)
  QUALIFY row_number() OVER (PARTITION BY encounter_id {NEWEST_ORDER}) = 1
),
s_charges AS (
  SELECT charge_id, encounter_id, cpt_code, cpt_description, units, charge_amount, service_date, post_date,
         icd10_code, _loaded_at AS loaded_at
  FROM charges
  WHERE charge_id IS NOT NULL AND charge_id <> ''
    AND encounter_id IS NOT NULL AND cpt_code IS NOT NULL AND charge_amount IS NOT NULL AND service_date IS NOT NULL
    AND encounter_id IN (SELECT encounter_id FROM s_encounters)
  QUALIFY row_number() OVER (PARTITION BY charge_id {NEWEST_ORDER}) = 1
),
s_claims AS (
  SELECT claim_id, encounter_id, patient_id, payer_id, date_of_service, submission_date, total_charge_amount,
         claim_status,
         CASE WHEN {FLAG_TRUE_SQL.format(c="is_clean_claim")} THEN 1 ELSE 0 END AS is_clean_claim,
         submission_method, NULLIF(trim(fail_reason), '') AS fail_reason, _loaded_at AS loaded_at
  FROM claims
  WHERE claim_id IS NOT NULL AND claim_id <> ''
    AND encounter_id IS NOT NULL AND patient_id IS NOT NULL AND payer_id IS NOT NULL
    AND date_of_service IS NOT NULL AND submission_date IS NOT NULL AND total_charge_amount IS NOT NULL
    AND claim_status IS NOT NULL
    AND encounter_id IN (SELECT encounter_id FROM s_encounters)
    AND patient_id IN (SELECT patient_id FROM s_patients)
    AND payer_id IN (SELECT payer_id FROM s_payers)
  QUALIFY row_number() OVER (PARTITION BY claim_id {NEWEST_ORDER}) = 1
),
s_payments AS (
  SELECT payment_id, claim_id, payer_id, payment_amount, allowed_amount, payment_date, payment_method,
         CASE WHEN {FLAG_TRUE_SQL.format(c="is_accurate_payment")} THEN 1 ELSE 0 END AS is_accurate_payment,
         _loaded_at AS loaded_at
  FROM payments
  WHERE payment_id IS NOT NULL AND payment_id <> ''
    AND claim_id IS NOT NULL AND payer_id IS NOT NULL AND payment_amount IS NOT NULL AND payment_date IS NOT NULL
    AND claim_id IN (SELECT claim_id FROM s_claims)
  QUALIFY row_number() OVER (PARTITION BY payment_id {NEWEST_ORDER}) = 1
),
s_denials AS (
  SELECT denial_id, claim_id, denial_reason_code, denial_reason_description, denial_date, denied_amount,
         appeal_status, appeal_date, COALESCE(recovered_amount, 0) AS recovered_amount, _loaded_at AS loaded_at
  FROM denials
  WHERE denial_id IS NOT NULL AND denial_id <> ''
    AND claim_id IS NOT NULL AND denial_reason_code IS NOT NULL AND denial_date IS NOT NULL
    AND denied_amount IS NOT NULL
    AND claim_id IN (SELECT claim_id FROM s_claims)
  QUALIFY row_number() OVER (PARTITION BY denial_id {NEWEST_ORDER}) = 1
),
s_adjustments AS (
  SELECT adjustment_id, claim_id, adjustment_type_code, adjustment_type_description, adjustment_amount,
         adjustment_date, _loaded_at AS loaded_at
  FROM adjustments
  WHERE adjustment_id IS NOT NULL AND adjustment_id <> ''
    AND claim_id IS NOT NULL AND adjustment_type_code IS NOT NULL AND adjustment_amount IS NOT NULL
    AND adjustment_date IS NOT NULL
    AND claim_id IN (SELECT claim_id FROM s_claims)
  QUALIFY row_number() OVER (PARTITION BY adjustment_id {NEWEST_ORDER}) = 1
),
fc AS (
  SELECT * FROM s_claims WHERE date_of_service BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
),
pay_per_claim AS (
  SELECT claim_id, SUM(payment_amount) AS paid, COUNT(*) AS payment_count,
         SUM(CASE WHEN is_accurate_payment = 1 THEN 1 ELSE 0 END) AS accurate_count
  FROM s_payments GROUP BY claim_id
),
adj_per_claim AS (
  SELECT claim_id, SUM(adjustment_amount) AS adjustments_total,
         SUM(CASE WHEN adjustment_type_code = 'CONTRACTUAL' THEN adjustment_amount END) AS contractual,
         SUM(CASE WHEN adjustment_type_code = 'WRITEOFF' THEN adjustment_amount END) AS writeoff
  FROM s_adjustments GROUP BY claim_id
),
ledger AS (
  SELECT c.claim_id, c.payer_id, c.encounter_id, c.date_of_service, c.submission_date,
         strftime(c.date_of_service, '%Y-%m') AS period, c.total_charge_amount, c.claim_status, c.is_clean_claim,
         COALESCE(p.paid, 0) AS paid, COALESCE(p.payment_count, 0) AS payment_count,
         COALESCE(a.adjustments_total, 0) AS adjustments_total, COALESCE(a.contractual, 0) AS contractual,
         COALESCE(a.writeoff, 0) AS writeoff
  FROM fc c LEFT JOIN pay_per_claim p ON p.claim_id = c.claim_id
            LEFT JOIN adj_per_claim a ON a.claim_id = c.claim_id
),
priced AS (
  SELECT p.*, c.payer_id AS claim_payer_id, c.encounter_id, c.date_of_service,
         CASE WHEN p.allowed_amount - p.payment_amount > 0 THEN p.allowed_amount - p.payment_amount ELSE 0 END
           AS gap
  FROM s_payments p JOIN fc c ON c.claim_id = p.claim_id
  WHERE p.allowed_amount > 0
)
"""


def pct_sql(num: str, den: str) -> str:
    """100 * num / den in doubles when den > 0, else 0."""
    return (f"(CASE WHEN CAST({den} AS DOUBLE) > 0 THEN 100.0 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) "
            f"ELSE 0.0 END)")


def round_sql(expr: str, digits: int) -> str:
    """Round half up: floor(x * 10^k + 0.5) / 10^k."""
    scale = 10 ** digits
    return f"(floor(CAST({expr} AS DOUBLE) * {scale}.0 + 0.5) / {scale}.0)"
