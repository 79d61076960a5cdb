"""Build small raw feed tables in a test, with load stamps filled in.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revcycle.operators.silver import SilverLayer
from revcycle.sources.feeds import FeedSet

RAW_SCHEMAS = {
    "payers": "payer_id string, payer_name string, payer_type string, avg_reimbursement_pct double, "
              "contract_id string",
    "providers": "provider_id string, provider_name string, npi string, department string, specialty string",
    "operating_costs": "period string, billing_staff_cost decimal(18,2), software_cost decimal(18,2), "
                       "outsourcing_cost decimal(18,2), supplies_overhead decimal(18,2), "
                       "total_rcm_cost decimal(18,2)",
    "patients": "patient_id string, first_name string, last_name string, date_of_birth date, gender string, "
                "primary_payer_id string, member_id string, zip_code string",
    "encounters": "encounter_id string, patient_id string, provider_id string, date_of_service date, "
                  "discharge_date date, encounter_type string, department string",
    "charges": "charge_id string, encounter_id string, cpt_code string, cpt_description string, units int, "
               "charge_amount decimal(18,2), service_date date, post_date date, icd10_code string",
    "claims": "claim_id string, encounter_id string, patient_id string, payer_id string, date_of_service date, "
              "submission_date date, total_charge_amount decimal(18,2), claim_status string, "
              "is_clean_claim string, submission_method string, fail_reason string",
    "payments": "payment_id string, claim_id string, payer_id string, payment_amount decimal(18,2), "
                "allowed_amount decimal(18,2), payment_date date, payment_method string, "
                "is_accurate_payment string",
    "denials": "denial_id string, claim_id string, denial_reason_code string, denial_reason_description string, "
               "denial_date date, denied_amount decimal(18,2), appeal_status string, appeal_date date, "
               "recovered_amount decimal(18,2)",
    "adjustments": "adjustment_id string, claim_id string, adjustment_type_code string, "
                   "adjustment_type_description string, adjustment_amount decimal(18,2), adjustment_date date",
}
FIXED = ("payers", "providers", "operating_costs")
STAMP_SCHEMA = "_source_file string, _line bigint, _loaded_at timestamp"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def _columns(name: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in RAW_SCHEMAS[name].split(", ")]


def feed_frames(spark, rows: dict[str, list[dict]]) -> dict:
    """DataFrames for every table; feed rows get stamps unless they carry their own."""
    frames = {}
    for name in RAW_SCHEMAS:
        cols = _columns(name)
        data = []
        for i, row in enumerate(rows.get(name, [])):
            values = [row.get(c) for c in cols]
            if name not in FIXED:
                values += [row.get("_source_file", f"{name}/20240301/shard-000.csv"), row.get("_line", i + 2),
                           row.get("_loaded_at", dt.datetime(2024, 3, 1, 2, 0, 0))]
            data.append(tuple(values))
        schema = RAW_SCHEMAS[name] if name in FIXED else RAW_SCHEMAS[name] + ", " + STAMP_SCHEMA
        frames[name] = spark.createDataFrame(data, schema)
    return frames


def layer(spark, rows: dict[str, list[dict]]) -> SilverLayer:
    return SilverLayer(FeedSet.from_frames(spark, feed_frames(spark, rows)))


def kpi_fixture() -> dict[str, list[dict]]:
    """Four 2024 claims on two payers and two providers, with payments, denials and adjustments."""
    payers = [dict(payer_id="PYR001", payer_name="Alpha Health", payer_type="Commercial", avg_reimbursement_pct=0.8),
              dict(payer_id="PYR002", payer_name="State Plan", payer_type="Government", avg_reimbursement_pct=0.7)]
    providers = [dict(provider_id="PRV001", provider_name="Dr A", department="Cardiology", specialty="Cardio"),
                 dict(provider_id="PRV002", provider_name="Dr B", department="Orthopedics", specialty="Ortho")]
    costs = [dict(period="2024-01", total_rcm_cost=money(17500), billing_staff_cost=money(17500)),
             dict(period="2024-02", total_rcm_cost=money(17500), billing_staff_cost=money(17500))]
    claims_spec = [
        ("CLM001", "ENC010", "PAT001", "PYR001", "PRV001", "Outpatient", "01-15", "01-17", 1000, "Paid", "1", None),
        ("CLM002", "ENC020", "PAT002", "PYR001", "PRV001", "Outpatient", "01-20", "01-22", 2000, "Denied", "0",
         "CODING_ERROR"),
        ("CLM003", "ENC030", "PAT003", "PYR002", "PRV002", "Inpatient", "02-10", "02-12", 1500, "Paid", "1", None),
        ("CLM004", "ENC040", "PAT004", "PYR002", "PRV002", "Emergency", "02-25", "02-27", 500, "Appealed", "0",
         "MISSING_AUTH"),
    ]
    dept = {"PRV001": "Cardiology", "PRV002": "Orthopedics"}
    patients, encounters, claims = [], [], []
    for cid, eid, pid, payer, prov, etype, svc, sub, amount, status, clean, reason in claims_spec:
        patients.append(dict(patient_id=pid, first_name="Pat", last_name=pid, primary_payer_id=payer))
        encounters.append(dict(encounter_id=eid, patient_id=pid, provider_id=prov, date_of_service=d("2024-" + svc),
                               encounter_type=etype, department=dept[prov]))
        claims.append(dict(claim_id=cid, encounter_id=eid, patient_id=pid, payer_id=payer,
                           date_of_service=d("2024-" + svc), submission_date=d("2024-" + sub),
                           total_charge_amount=money(amount), claim_status=status, is_clean_claim=clean,
                           submission_method="Electronic", fail_reason=reason))
    charges = [
        dict(charge_id="CHG001", encounter_id="ENC010", cpt_code="99213", units=1, charge_amount=money(200),
             service_date=d("2024-01-15"), post_date=d("2024-01-17")),
        dict(charge_id="CHG002", encounter_id="ENC020", cpt_code="99214", units=1, charge_amount=money(350),
             service_date=d("2024-01-20"), post_date=d("2024-01-25")),
        dict(charge_id="CHG003", encounter_id="ENC030", cpt_code="27447", units=1, charge_amount=money(15000),
             service_date=d("2024-02-10"), post_date=d("2024-02-12")),
    ]
    payments = [
        dict(payment_id="PAY001", claim_id="CLM001", payer_id="PYR001", payment_amount=money(900),
             allowed_amount=money(950), payment_date=d("2024-02-01"), is_accurate_payment="1"),
        dict(payment_id="PAY002", claim_id="CLM003", payer_id="PYR002", payment_amount=money(700),
             allowed_amount=money(750), payment_date=d("2024-03-01"), is_accurate_payment="1"),
        dict(payment_id="PAY003", claim_id="CLM003", payer_id="PYR002", payment_amount=money(300),
             allowed_amount=money(350), payment_date=d("2024-03-15"), is_accurate_payment="0"),
    ]
    denials = [
        dict(denial_id="DEN001", claim_id="CLM002", denial_reason_code="CO-4", denial_date=d("2024-02-01"),
             denied_amount=money(2000), appeal_status="Won", recovered_amount=money(1800)),
        dict(denial_id="DEN002", claim_id="CLM004", denial_reason_code="CO-97", denial_date=d("2024-03-05"),
             denied_amount=money(500), appeal_status="Lost", recovered_amount=money(0)),
        dict(denial_id="DEN003", claim_id="CLM002", denial_reason_code="CO-4", denial_date=d("2024-02-15"),
             denied_amount=money(200), appeal_status="In Progress", recovered_amount=money(0)),
    ]
    adjustments = [
        dict(adjustment_id="ADJ001", claim_id="CLM001", adjustment_type_code="CONTRACTUAL",
             adjustment_amount=money(50), adjustment_date=d("2024-02-01")),
        dict(adjustment_id="ADJ002", claim_id="CLM002", adjustment_type_code="CONTRACTUAL",
             adjustment_amount=money(100), adjustment_date=d("2024-02-05")),
        dict(adjustment_id="ADJ003", claim_id="CLM003", adjustment_type_code="WRITEOFF",
             adjustment_amount=money(200), adjustment_date=d("2024-03-01")),
    ]
    return dict(payers=payers, providers=providers, operating_costs=costs, patients=patients,
                encounters=encounters, claims=claims, charges=charges, payments=payments, denials=denials,
                adjustments=adjustments)
