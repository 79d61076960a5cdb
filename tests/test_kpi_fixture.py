"""KPIs on a four-claim fixture whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import kpi_fixture, layer
from revcycle.operators import kpis as K
from revcycle.operators import reports as R
from revcycle.operators import scorecard as S
from revcycle.operators.filters import ClaimFilter, filter_claims
from revcycle.sources.silver_store import write_silver

YEAR_2024 = ClaimFilter("2024-01-01", "2024-12-31")


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    return write_silver(layer(spark, kpi_fixture()), str(tmp_path_factory.mktemp("silver")))


@pytest.fixture(scope="module")
def k(written):
    return K.KpiInputs(written, YEAR_2024)


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_collection_rates(k):
    assert rows_by(K.net_collection_rate(k), "period")["ALL"]["ncr"] == 39.18
    gcr = rows_by(K.gross_collection_rate(k), "period")
    assert gcr["ALL"]["gcr"] == 38.0
    assert gcr["2024-01"]["gcr"] == pytest.approx(30.0)


def test_aging_buckets_always_five(k):
    rows = rows_by(K.ar_aging(k, dt.date(2024, 3, 31)), "bucket")
    assert list(rows) == ["0-30", "31-60", "61-90", "91-120", "120+"]
    assert (rows["31-60"]["claim_count"], float(rows["31-60"]["total_ar"])) == (2, 1000.0)
    assert (rows["61-90"]["claim_count"], float(rows["61-90"]["total_ar"])) == (2, 2100.0)
    assert rows["0-30"]["claim_count"] == 0 and float(rows["120+"]["total_ar"]) == 0.0


def test_waterfall_and_scenarios(k):
    steps = [float(r["amount"]) for r in R.revenue_waterfall(k.silver, "2024-01-01", "2024-12-31").collect()]
    assert steps == [5000.0, -350.0, -900.0, -1850.0, 1900.0]
    book = rows_by(S.what_if_scenarios(k), "segment")["all"]
    assert book["annual_recovery"] == pytest.approx(456.0)
    assert book["cash_released"] == pytest.approx(416.6667, abs=1e-3)
    assert book["annual_saving"] == pytest.approx(18.0)
    assert book["combined"] == pytest.approx(890.6667, abs=1e-3)


def test_breakdown_shares_add_to_100(k):
    rows = K.clean_claim_breakdown(k).collect()
    assert {r["fail_reason"] for r in rows} == {"CODING_ERROR", "MISSING_AUTH"}
    assert sum(r["pct_of_dirty"] for r in rows) == pytest.approx(100.0)
    assert rows_by(K.clean_claim_breakdown(k), "fail_reason")["CODING_ERROR"]["label"] == \
        "Procedure does not fit the diagnosis"


def test_filters_select_the_right_claims(written):
    silver = written

    def ids(**kw):
        return sorted(r["claim_id"] for r in filter_claims(silver, ClaimFilter("2024-01-01", "2024-12-31", **kw))
                      .collect())

    assert ids(payer_id="PYR001") == ["CLM001", "CLM002"]
    assert ids(department="Cardiology") == ["CLM001", "CLM002"]
    assert ids(encounter_type="Outpatient") == ["CLM001", "CLM002"]
    assert ids(payer_id="") == ["CLM001", "CLM002", "CLM003", "CLM004"]
    assert filter_claims(silver, ClaimFilter("2025-01-01", "2025-12-31")).count() == 0


def test_report_grades(k):
    grades = {r["figure"]: (r["value"], r["grade"]) for r in R.report_grades(k).collect()}
    assert grades["ar_within_60_pct"] == (0.0, "bad")
    assert grades["high_denial_codes"] == (1.0, "warn")
    assert grades["high_denial_providers"] == (2.0, "warn")
    assert grades["mean_provider_collection_rate"][0] == pytest.approx(40.0)
    assert grades["mean_provider_denial_rate"] == (50.0, "bad")
    assert grades["underpayment_rate"][0] == pytest.approx(100 * 150 / 2050)
    assert grades["patient_resp_rate"][1] == "good"
