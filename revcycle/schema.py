"""Tables of the billing model: keys, required columns, parent links and silver columns.

Three reference tables (payers, providers, operating_costs) are small and
fixed. The seven feeds arrive as landed file lines and carry the load stamp
columns ``_source_file``, ``_line`` and ``_loaded_at``; a later load of a key
is a newer version of that record.
"""

from __future__ import annotations

from dataclasses import dataclass, field

FIXED_TABLES = ("payers", "providers", "operating_costs")
FEED_TABLES = ("patients", "encounters", "charges", "claims", "payments", "denials", "adjustments")
ALL_TABLES = FIXED_TABLES + FEED_TABLES

# Load stamp columns, in the order that decides which version is newest.
VERSION_COLUMNS = ("_loaded_at", "_source_file", "_line")


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    required: tuple[str, ...]
    # child column -> parent table whose silver key it must match (when non-null)
    parents: tuple[tuple[str, str], ...] = ()
    silver_columns: tuple[str, ...] = field(default_factory=tuple)
    is_feed: bool = True


SPECS: dict[str, TableSpec] = {
    "payers": TableSpec(
        "payers", "payer_id", ("payer_name", "payer_type"),
        silver_columns=("payer_id", "payer_name", "payer_type", "avg_reimbursement_pct", "contract_id"),
        is_feed=False),
    "providers": TableSpec(
        "providers", "provider_id", ("provider_name",),
        silver_columns=("provider_id", "provider_name", "npi", "department", "specialty"),
        is_feed=False),
    "operating_costs": TableSpec(
        "operating_costs", "period", ("total_rcm_cost",),
        silver_columns=("period", "period_start", "billing_staff_cost", "software_cost",
                        "outsourcing_cost", "supplies_overhead", "total_rcm_cost"),
        is_feed=False),
    "patients": TableSpec(
        "patients", "patient_id", ("first_name", "last_name"),
        parents=(("primary_payer_id", "payers"),),
        silver_columns=("patient_id", "first_name", "last_name", "date_of_birth", "gender",
                        "primary_payer_id", "member_id", "zip_code", "loaded_at")),
    "encounters": TableSpec(
        "encounters", "encounter_id", ("patient_id", "provider_id", "date_of_service"),
        parents=(("patient_id", "patients"), ("provider_id", "providers")),
        silver_columns=("encounter_id", "patient_id", "provider_id", "date_of_service",
                        "discharge_date", "encounter_type", "department", "loaded_at")),
    "charges": TableSpec(
        "charges", "charge_id", ("encounter_id", "cpt_code", "charge_amount", "service_date"),
        parents=(("encounter_id", "encounters"),),
        silver_columns=("charge_id", "encounter_id", "cpt_code", "cpt_description", "units",
                        "charge_amount", "service_date", "post_date", "icd10_code", "loaded_at")),
    "claims": TableSpec(
        "claims", "claim_id",
        ("encounter_id", "patient_id", "payer_id", "date_of_service", "submission_date",
         "total_charge_amount", "claim_status"),
        parents=(("encounter_id", "encounters"), ("patient_id", "patients"), ("payer_id", "payers")),
        silver_columns=("claim_id", "encounter_id", "patient_id", "payer_id", "date_of_service",
                        "submission_date", "total_charge_amount", "claim_status", "is_clean_claim",
                        "submission_method", "fail_reason", "loaded_at")),
    "payments": TableSpec(
        "payments", "payment_id", ("claim_id", "payer_id", "payment_amount", "payment_date"),
        parents=(("claim_id", "claims"),),
        silver_columns=("payment_id", "claim_id", "payer_id", "payment_amount", "allowed_amount",
                        "payment_date", "payment_method", "is_accurate_payment", "loaded_at")),
    "denials": TableSpec(
        "denials", "denial_id", ("claim_id", "denial_reason_code", "denial_date", "denied_amount"),
        parents=(("claim_id", "claims"),),
        silver_columns=("denial_id", "claim_id", "denial_reason_code", "denial_reason_description",
                        "denial_date", "denied_amount", "appeal_status", "appeal_date",
                        "recovered_amount", "loaded_at")),
    "adjustments": TableSpec(
        "adjustments", "adjustment_id", ("claim_id", "adjustment_type_code", "adjustment_amount",
                                         "adjustment_date"),
        parents=(("claim_id", "claims"),),
        silver_columns=("adjustment_id", "claim_id", "adjustment_type_code",
                        "adjustment_type_description", "adjustment_amount", "adjustment_date",
                        "loaded_at")),
}

# Build order: every parent comes before its children.
SILVER_ORDER = ("payers", "providers", "operating_costs", "patients", "encounters", "charges",
                "claims", "payments", "denials", "adjustments")

# Columns and types that a delivered file of each table must have, besides the optional load stamps.
DECLARED = {
    "payers": "payer_id string, payer_name string, payer_type string, avg_reimbursement_pct double, contract_id string",
    "providers": "provider_id string, provider_name string, specialty string, npi string, department string",
    "operating_costs": "period string, billing_staff_cost decimal(18,2), software_cost decimal(18,2), "
                       "outsourcing_cost decimal(18,2), supplies_overhead decimal(18,2), total_rcm_cost decimal(18,2)",
    "patients": "patient_id string, first_name string, last_name string, date_of_birth date, gender string, "
                "primary_payer_id string, member_id string, zip_code string",
    "encounters": "encounter_id string, patient_id string, provider_id string, date_of_service date, discharge_date date, "
                  "encounter_type string, department string",
    "charges": "charge_id string, encounter_id string, cpt_code string, cpt_description string, units int, "
               "charge_amount decimal(18,2), service_date date, post_date date, icd10_code string",
    "claims": "claim_id string, encounter_id string, patient_id string, payer_id string, date_of_service date, "
              "submission_date date, total_charge_amount decimal(18,2), claim_status string, is_clean_claim string, "
              "submission_method string, fail_reason string",
    "payments": "payment_id string, claim_id string, payer_id string, payment_amount decimal(18,2), "
                "allowed_amount decimal(18,2), payment_date date, payment_method string, is_accurate_payment string",
    "denials": "denial_id string, claim_id string, denial_reason_code string, denial_reason_description string, "
               "denial_date date, denied_amount decimal(18,2), appeal_status string, appeal_date date, "
               "recovered_amount decimal(18,2)",
    "adjustments": "adjustment_id string, claim_id string, adjustment_type_code string, "
                   "adjustment_type_description string, adjustment_amount decimal(18,2), adjustment_date date",
}


def declared_types(name: str) -> dict[str, str]:
    """Type of each declared column of a table, in order."""
    return dict(column.split(" ") for column in DECLARED[name].split(", "))
