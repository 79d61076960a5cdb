"""Loads merged one after the other into stored silver: any grouping, late parents, stops and new files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import feed_frames, kpi_fixture, layer
from pyspark.sql import functions as F

from revcycle.operators.silver import SilverLayer, quarantine_summary
from revcycle.plans.layer_jobs import refresh_layers
from revcycle.schema import FEED_TABLES, SILVER_ORDER
from revcycle.sources import silver_store
from revcycle.sources.feeds import FeedSet, table_path
from revcycle.sources.silver_store import SilverStore, load_new_files


def _rows():
    """Made-up feeds in which claims change, a sent key has an invalid newest row, and one payment has no claim."""
    rows = kpi_fixture()
    first = rows["claims"][0]
    for day, change in enumerate([dict(claim_status="Pending"), dict(claim_status="Denied"), dict(claim_status=None)]):
        rows["claims"].append(dict(first, **change, _source_file=f"claims/2024030{day + 2}/shard-000.csv", _line=2,
                                   _loaded_at=dt.datetime(2024, 3, day + 2, 2)))
    rows["claims"].append(dict(first, claim_id="", _line=77))
    rows["payments"].append(dict(rows["payments"][0], payment_id="PAY900", claim_id="CLM404", _line=78))
    rows["payments"].append(dict(rows["payments"][1], _line=3))  # lands twice
    return rows


def _assert_same_layer(got: SilverLayer, want: SilverLayer):
    for name in SILVER_ORDER:
        assert sorted(map(str, got.table(name).collect())) == sorted(map(str, want.table(name).collect())), name
    assert sorted(quarantine_summary(got).collect()) == sorted(quarantine_summary(want).collect())


def test_children_first_and_versions_out_of_order_equal_one_full_run(spark, scratch):
    rows = _rows()
    frames = feed_frames(spark, rows)
    store = SilverStore(spark, scratch, buckets=3)
    newest = F.col("_loaded_at") > F.lit(dt.datetime(2024, 3, 2, 12))
    money = ("payments", "denials", "adjustments", "charges")
    store.load({name: frames[name] for name in money})
    assert store.stored("payments") is None  # every row waits for its claim
    store.load({"claims": frames["claims"].where(newest)}, label="late")
    store.load({name: frames[name] for name in SILVER_ORDER if name not in (*money, "claims")})
    assert store.stored("claims").count() == 1
    store.load({"claims": frames["claims"].where(~newest), "payments": frames["payments"].limit(1)})
    _assert_same_layer(store.layer(FeedSet.from_frames(spark, frames)), layer(spark, rows))
    changes = {(r["table_name"], r["lines"], r["added"], r["replaced"]) for r in store.changes().collect() if r["added"]}
    assert {("claims", 0, 1, 0), ("payments", 0, 1, 0), ("claims", 6, 3, 0), ("payments", 1, 2, 0)} <= changes
    before = {name: store.stored(name).count() for name in FEED_TABLES}
    store.load(frames)  # everything once more
    assert {name: store.stored(name).count() for name in FEED_TABLES} == before
    _assert_same_layer(store.layer(FeedSet.from_frames(spark, frames)), layer(spark, rows))


def test_only_touched_buckets_are_rewritten(spark, scratch):
    rows = kpi_fixture()
    store = SilverStore(spark, scratch, buckets=16)
    store.load(feed_frames(spark, rows))

    def files():
        return {os.path.join(folder, f) for folder, _, names in os.walk(os.path.join(scratch, "silver")) for f in names
                if f.endswith(".parquet")}

    before = files()
    changed = dict(rows["claims"][0], claim_status="Denied", _source_file="claims/20240401/shard-000.csv", _line=2,
                   _loaded_at=dt.datetime(2024, 4, 1))
    store.load({"claims": feed_frames(spark, {"claims": [changed]})["claims"]})
    assert len(before - files()) == 1 and len(files() - before) == 1
    assert store.stored("claims").where("claim_status = 'Denied'").count() == 2


def test_large_tables_are_dealt_over_tasks_and_checked_by_absent_parents(spark, scratch, monkeypatch):
    monkeypatch.setattr(silver_store, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(silver_store, "MANY_KEYS", 0)
    rows = _rows()
    frames = feed_frames(spark, rows)
    store = SilverStore(spark, scratch, buckets=1)
    first = F.col("_loaded_at") < F.lit(dt.datetime(2024, 3, 2, 12))
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")  # so few rows would be put together again
    try:
        store.load(frames | {"claims": frames["claims"].where(first)})
        assert len(store.stored("claims").inputFiles()) > 1
    finally:
        spark.conf.set(joined, "true")
    store.load({"claims": frames["claims"].where(~first)})
    _assert_same_layer(store.layer(FeedSet.from_frames(spark, frames)), layer(spark, rows))


def test_superseded_versions_are_told_apart_while_rows_are_merged(spark, scratch, monkeypatch):
    rows = _rows()
    want = sorted(quarantine_summary(layer(spark, rows), ["claims"]).collect())

    def compare_again(*_):
        raise AssertionError("all versions would move once more to be compared with the chosen ones")

    store = SilverStore(spark, scratch, buckets=2)
    with monkeypatch.context() as patch:
        patch.setattr(SilverLayer, "quarantine", compare_again)
        store.load({name: frame for name, frame in feed_frames(spark, rows).items() if name not in ("charges", "payments", "denials")})
    got = store.layer(FeedSet.from_frames(spark, {}))
    assert sorted(quarantine_summary(got, ["claims"]).collect()) == want
    assert any(r["reason"] == "superseded" for r in want)


def test_lines_are_sorted_out_while_merged_without_holding_the_feed(spark, scratch, monkeypatch):
    rows = _rows()
    tables = ["payers", "providers", "patients", "encounters", "claims"]
    want = sorted(quarantine_summary(layer(spark, rows), tables).collect())

    def hold(*_):
        raise AssertionError("whole feeds would be held by the executors")

    store = SilverStore(spark, scratch, buckets=2)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(1)), "persist", hold)
        store.load({name: frame for name, frame in feed_frames(spark, rows).items() if name in tables})
    assert sorted(quarantine_summary(store.layer(FeedSet.from_frames(spark, {})), tables).collect()) == want


@pytest.mark.parametrize("stop", ["before", "after"])
def test_a_stopped_load_resumes(spark, scratch, monkeypatch, stop):
    rows = kpi_fixture()
    folder = os.path.join(scratch, "feeds")
    frames = feed_frames(spark, rows)
    for name, frame in frames.items():
        frame.where("claim_id != 'CLM001'" if name == "claims" else "true").write.parquet(table_path(folder, name))
    store = SilverStore(spark, os.path.join(scratch, "store"))
    assert load_new_files(store, folder) > 0 and load_new_files(store, folder) == 0
    assert store.stored("payments").count() == 2
    frames["claims"].where("claim_id = 'CLM001'").coalesce(1).write.mode("append").parquet(table_path(folder, "claims"))

    def fail(*_):
        raise RuntimeError("stopped")

    put = SilverStore._put_in_place
    step = "_stage" if stop == "before" else "_put_in_place"
    with monkeypatch.context() as patch:
        patch.setattr(SilverStore, step, fail)
        with pytest.raises(RuntimeError):
            load_new_files(store, folder)
    assert put is SilverStore._put_in_place
    assert load_new_files(store, folder) == (1 if stop == "before" else 0)
    assert store.stored("payments").count() == 3 and store.stored("claims").count() == 4
    assert store.log().groupBy("file").count().where("count > 1").isEmpty()


def test_refresh_merges_new_files_from_bronze_and_keeps_missing_feeds(spark, scratch):
    rows = kpi_fixture()
    folder, warehouse = os.path.join(scratch, "feeds"), os.path.join(scratch, "warehouse")
    frames = feed_frames(spark, rows)
    for name, frame in frames.items():
        frame.write.parquet(table_path(folder, name))
    first = {r["table_name"]: r["silver_rows"] for r in refresh_layers(spark, folder, warehouse).collect()}
    assert first["claims"] == 4 and first["payments"] == 3
    # the next delivery has one changed claim in a new file and no payments feed at all
    later = os.path.join(scratch, "later")
    changed = dict(rows["claims"][0], claim_status="Denied", _source_file="claims/20240401/shard-000.csv",
                   _loaded_at=dt.datetime(2024, 4, 1))
    for name, frame in (frames | {"claims": feed_frames(spark, {"claims": [changed]})["claims"]}).items():
        if name != "payments":
            frame.write.parquet(table_path(later, name))
    second = {r["table_name"]: (r["bronze_rows"], r["silver_rows"]) for r in refresh_layers(spark, later, warehouse).collect()}
    assert second["claims"] == (5, 4) and second["payments"] == (3, 3)
    assert spark.sql("SELECT claim_status FROM silver_claims WHERE claim_id = 'CLM001'").first()[0] == "Denied"


def test_opening_a_folder_follows_its_files(spark, scratch, monkeypatch):
    rows = kpi_fixture()
    folder = os.path.join(scratch, "feeds")
    for name, frame in feed_frames(spark, rows).items():
        frame.coalesce(1).write.parquet(table_path(folder, name))

    def open_anew():
        monkeypatch.setattr(silver_store, "_opened", {})  # as another session would
        return silver_store.stored_silver(spark, folder).table("claims"), silver_store._store_for(spark, folder).folder

    claims, first = open_anew()
    assert claims.count() == 4 and open_anew()[1] == first
    more = dict(rows["claims"][0], claim_id="CLM009", _line=90)
    feed_frames(spark, {"claims": [more]})["claims"].coalesce(1).write.mode("append").parquet(table_path(folder, "claims"))
    claims, second = open_anew()
    assert claims.count() == 5 and second == first
    # replaced files start a new store, so rows that are gone do not linger
    feed_frames(spark, {"claims": [more]})["claims"].write.mode("overwrite").parquet(table_path(folder, "claims"))
    claims, third = open_anew()
    assert [r["claim_id"] for r in claims.collect()] == ["CLM009"] and third != first
