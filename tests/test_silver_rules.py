"""Silver merge rules on odd rows the test builds: versions, repeats, blank keys, orphans."""

from __future__ import annotations

import datetime as dt

from builders import d, kpi_fixture, layer, money

from revcycle.operators import silver as SV
from revcycle.sources.silver_store import write_silver


def _odd_rows():
    rows = kpi_fixture()
    claim = dict(rows["claims"][0])
    # a newer version of CLM001 with a new status, landed a day later
    newer = dict(claim, claim_status="Partially Paid", is_clean_claim=" yes",
                 _source_file="claims/20240302/shard-000.csv", _line=2, _loaded_at=dt.datetime(2024, 3, 2, 2))
    # a still newer version without a status: invalid, so it must not replace the valid one
    invalid = dict(claim, claim_status=None, _source_file="claims/20240303/shard-000.csv", _line=2,
                   _loaded_at=dt.datetime(2024, 3, 3, 2))
    # an exact repeat of a landed line
    repeat = dict(rows["claims"][1], _source_file="claims/20240301/shard-000.csv", _line=3)
    rows["claims"][1] = dict(repeat)
    blank = dict(claim, claim_id="", _line=40)
    orphan_payment = dict(rows["payments"][0], payment_id="PAY999", claim_id="CLM404", _line=50)
    flag_text = dict(rows["claims"][2], is_clean_claim="Y", fail_reason="  ")
    rows["claims"][2] = flag_text
    rows["claims"] += [newer, invalid, repeat, blank]
    rows["payments"].append(orphan_payment)
    rows["denials"].append(dict(rows["denials"][0], denial_id="DEN009", recovered_amount=None, appeal_status="",
                                denial_date=d("2024-02-20"), denied_amount=money(10), _line=9))
    return rows


def test_newest_valid_version_wins(spark):
    silver = layer(spark, _odd_rows())
    claims = {r["claim_id"]: r for r in silver.table("claims").collect()}
    assert sorted(claims) == ["CLM001", "CLM002", "CLM003", "CLM004"]
    assert claims["CLM001"]["claim_status"] == "Partially Paid"
    assert claims["CLM001"]["is_clean_claim"] == 1
    assert claims["CLM001"]["loaded_at"] == dt.datetime(2024, 3, 2, 2)
    assert claims["CLM003"]["is_clean_claim"] == 0 and claims["CLM003"]["fail_reason"] is None
    denials = {r["denial_id"]: r for r in silver.table("denials").collect()}
    assert float(denials["DEN009"]["recovered_amount"]) == 0.0 and denials["DEN009"]["appeal_status"] == ""
    assert "PAY999" not in {r["payment_id"] for r in silver.table("payments").collect()}


def test_quarantine_and_silver_add_up_to_distinct_rows(spark):
    silver = layer(spark, _odd_rows())
    reasons = {(r["table_name"], r["reason"]): r["rows"] for r in SV.quarantine_summary(silver).collect()}
    assert reasons[("claims", "blank_key")] == 1
    assert reasons[("claims", "missing_required")] == 1
    assert reasons[("claims", "superseded")] == 1
    assert reasons[("payments", "orphan")] == 1
    for table in ("claims", "payments"):
        distinct = silver.raw(table).dropDuplicates(["_source_file", "_line"]).count()
        kept = silver.table(table).count()
        out = sum(n for (t, _), n in reasons.items() if t == table)
        assert kept + out == distinct


def test_layer_counts(spark):
    silver = layer(spark, _odd_rows())
    counts = {r["table_name"]: r for r in SV.layer_row_counts(silver).collect()}
    assert counts["claims"]["bronze_rows"] == 8
    assert counts["claims"]["silver_rows"] == 4
    assert counts["payments"]["rejected_rows"] == 1


def test_written_layer_equals_derived_layer(spark, scratch):
    derived = layer(spark, _odd_rows())
    written = write_silver(layer(spark, _odd_rows()), scratch)
    for table in ("patients", "encounters", "claims", "payments", "denials", "adjustments", "charges"):
        assert sorted(derived.table(table).collect()) == sorted(written.table(table).collect())


def test_repartitioning_changes_nothing(spark):
    rows = _odd_rows()
    base = layer(spark, rows)
    frames = {t: base.raw(t).repartition(5) for t in rows}
    from revcycle.sources.feeds import FeedSet
    shuffled = SV.SilverLayer(FeedSet.from_frames(spark, frames))
    assert sorted(base.table("claims").collect()) == sorted(shuffled.table("claims").collect())
