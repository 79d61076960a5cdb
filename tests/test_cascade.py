"""The six-table slice against a brute-force count in DuckDB over the same silver rules."""

from __future__ import annotations

import os

import pytest
from compare import duckdb_rows

from revcycle.plans.silver_jobs import cascade_filter
from revcycle.plans.silver_sql import SILVER_CTES

RANGE = "BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"


def brute_force_counts(folder: str, payer_name, department) -> dict[str, int]:
    payer = f"AND payer_id IN (SELECT payer_id FROM s_payers WHERE payer_name = '{payer_name}')" if payer_name else ""
    dept = f"AND department = '{department}'" if department else ""
    enc_link = "AND encounter_id IN (SELECT encounter_id FROM e)" if department else ""
    sql = SILVER_CTES + f"""
, e AS (SELECT * FROM s_encounters WHERE date_of_service {RANGE} {dept}),
c AS (SELECT * FROM s_claims WHERE date_of_service {RANGE} {payer} {enc_link})
SELECT 'claims', COUNT(*) FROM c
UNION ALL SELECT 'encounters', COUNT(*) FROM e
UNION ALL SELECT 'charges', COUNT(*) FROM s_charges WHERE encounter_id IN (SELECT encounter_id FROM e)
UNION ALL SELECT 'payments', COUNT(*) FROM s_payments WHERE claim_id IN (SELECT claim_id FROM c)
UNION ALL SELECT 'denials', COUNT(*) FROM s_denials WHERE claim_id IN (SELECT claim_id FROM c)
UNION ALL SELECT 'adjustments', COUNT(*) FROM s_adjustments WHERE claim_id IN (SELECT claim_id FROM c)
"""
    _, rows = duckdb_rows(folder, sql)
    return {name: n for name, n in rows}


@pytest.mark.parametrize("payer_name,department", [(None, None), ("Northgate Health Plan", None),
                                                   (None, "Cardiology"), ("Northgate Health Plan", "Cardiology")])
def test_cascade_counts_match_brute_force(spark, data_root, payer_name, department):
    folder = os.path.join(data_root, "odd")
    got = {r["table_name"]: r["row_count"] for r in cascade_filter(
        spark, folder, "2024-01-01", "2024-12-31", payer_name=payer_name, department=department).collect()}
    assert got == brute_force_counts(folder, payer_name, department)
