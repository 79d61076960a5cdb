"""Landing, CSV export and the two streams, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import os
import random

from builders import d, feed_frames, kpi_fixture, layer, money
from pyspark.sql import functions as F

from revcycle.plans import io_jobs
from revcycle.sources.export import export_bundle, latest_version, read_csv
from revcycle.sources.feeds import FeedSet
from revcycle.sources.landing import land_feeds, read_bronze, read_load_log
from revcycle.sources.silver_store import write_silver
from revcycle.streaming.claim_status import read_current_status, run_claim_status_stream
from revcycle.streaming.daily_cash import read_daily_cash, run_daily_cash_stream
from revcycle.streaming.newest import stream_path


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up text with commas, quotes, a line break and non-ASCII letters
    rows = [("a", 'says "hi", then leaves'), ("b", "line one\nline two"), ("c", "Zoë, Ørsted"), ("d", None),
            ("e", "  denied ")]
    df = spark.createDataFrame(rows, "k string, note string")
    empty = spark.createDataFrame([], "k string, note string")
    manifest = {r["member"]: r for r in export_bundle(spark, {"notes": df, "none": empty}, scratch, "b1").collect()}
    assert manifest["notes"]["row_count"] == 5 and manifest["none"]["row_count"] == 0
    version = latest_version(spark, os.path.join(scratch, "b1"))
    back = read_csv(spark, os.path.join(version, "notes"), "k string, note string")
    assert sorted(back.collect()) == sorted(df.collect())
    header_files = [f for f in os.listdir(os.path.join(version, "none")) if f.endswith(".csv")]
    assert header_files
    assert any(open(os.path.join(version, "none", f)).read().startswith("k,note") for f in header_files)
    again = export_bundle(spark, {"notes": df.limit(1)}, scratch, "b1")
    assert again.first()["row_count"] == 1
    assert latest_version(spark, os.path.join(scratch, "b1")) != version


def test_landing_is_idempotent_and_reloads_replace(spark, scratch):
    frames = feed_frames(spark, kpi_fixture())
    bronze, log = os.path.join(scratch, "bronze"), os.path.join(scratch, "log")
    first = {(r["domain"], r["source_file"]): r["row_count"]
             for r in land_feeds(FeedSet.from_frames(spark, frames), bronze, log).collect()}
    assert first[("claims", "claims/20240301/shard-000.csv")] == 4
    land_feeds(FeedSet.from_frames(spark, frames), bronze, log)
    assert read_load_log(spark, log).count() == len(first)
    assert read_bronze(spark, bronze, log, "claims").count() == 4
    assert dict(read_bronze(spark, bronze, log, "claims").dtypes)["total_charge_amount"] == "string"
    fewer = dict(frames, claims=frames["claims"].limit(2))
    land_feeds(FeedSet.from_frames(spark, {"claims": fewer["claims"]}), bronze, log, tables=("claims",))
    assert read_bronze(spark, bronze, log, "claims").count() == 2
    assert read_bronze(spark, bronze, log, "payments").count() == 3


def _claim_versions():
    rows = kpi_fixture()
    extra = []
    for i, claim in enumerate(rows["claims"]):
        # each claim first lands as Pending, then again with its final status weeks later
        extra.append(dict(claim, claim_status="Pending", _source_file=f"claims/20240101/shard-00{i}.csv", _line=2,
                          _loaded_at=dt.datetime(2024, 1, 1, 2)))
    late = dict(rows["claims"][0], claim_status="Denied", _source_file="claims/20240401/shard-000.csv", _line=2,
                _loaded_at=dt.datetime(2024, 4, 1, 2))
    rows["claims"] = extra + rows["claims"] + [late]
    return rows


def _split_into_files(df, folder, table, parts, seed):
    """Write the feed as several files in a random grouping (arrival order differs from load order)."""
    keys = [r["_source_file"] for r in df.select("_source_file").distinct().collect()]
    random.Random(seed).shuffle(keys)
    groups = [keys[i::parts] for i in range(parts)]
    for i, group in enumerate(groups):
        df.filter(F.col("_source_file").isin(group)).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i}", f"{table}.parquet"))
    return [os.path.join(folder, f"part{i}") for i in range(len(groups))]


def _move_in(spark, source_folder, stream_folder, table, n):
    df = spark.read.parquet(os.path.join(source_folder, f"{table}.parquet"))
    df.write.mode("overwrite").parquet(os.path.join(stream_folder, f"{table}-{n}.parquet"))


def test_claim_status_stream_equals_silver_after_restarts(spark, scratch):
    rows = _claim_versions()
    silver = write_silver(layer(spark, rows), os.path.join(scratch, "silver"))
    claims = feed_frames(spark, rows)["claims"]
    parts = _split_into_files(claims, os.path.join(scratch, "split"), "claims", 3, seed=5)
    arriving = os.path.join(scratch, "arriving")
    state = os.path.join(scratch, "state")
    for n, part in enumerate(parts):
        _move_in(spark, part, arriving, "claims", n)
        query = run_claim_status_stream(spark, os.path.join(arriving, "*.parquet"), silver, state)
        query.awaitTermination()
    # a replayed file changes nothing
    _move_in(spark, parts[0], arriving, "claims", 99)
    run_claim_status_stream(spark, os.path.join(arriving, "*.parquet"), silver, state).awaitTermination()
    got = sorted(read_current_status(spark, state, silver).collect())
    want = sorted(silver.table("claims").select("claim_id", "claim_status", "is_clean_claim", "loaded_at").collect())
    assert got == want
    assert {r["claim_id"]: r["claim_status"] for r in got}["CLM001"] == "Denied"


def test_daily_cash_moves_resent_payments(spark, scratch):
    rows = kpi_fixture()
    moved = dict(rows["payments"][0], payment_date=d("2024-02-09"), payment_amount=money(950),
                 _source_file="payments/20240305/shard-000.csv", _line=2, _loaded_at=dt.datetime(2024, 3, 5, 2))
    rows["payments"].append(moved)
    silver = write_silver(layer(spark, rows), os.path.join(scratch, "silver"))
    payments = feed_frames(spark, rows)["payments"]
    first = payments.filter(F.col("_loaded_at") < F.lit(dt.datetime(2024, 3, 4)))
    second = payments.filter(F.col("_loaded_at") >= F.lit(dt.datetime(2024, 3, 4)))
    source = os.path.join(scratch, "source")
    first.write.parquet(os.path.join(source, "payments.parquet"))
    state = os.path.join(scratch, "state")
    run_daily_cash_stream(spark, os.path.join(source, "payments.parquet"), silver, state).awaitTermination()
    before = {(r["payment_date"], r["payer_id"]): float(r["cash"]) for r in read_daily_cash(spark, state, silver).collect()}
    assert before[(d("2024-02-01"), "PYR001")] == 900.0
    second.write.mode("append").parquet(os.path.join(source, "payments.parquet"))
    run_daily_cash_stream(spark, os.path.join(source, "payments.parquet"), silver, state).awaitTermination()
    after = {(r["payment_date"], r["payer_id"]): (r["payment_count"], float(r["cash"]))
             for r in read_daily_cash(spark, state, silver).collect()}
    assert (d("2024-02-01"), "PYR001") not in after
    assert after[(d("2024-02-09"), "PYR001")] == (1, 950.0)
    want = {(r["payment_date"], r["payer_id"]): (r["n"], float(r["cash"])) for r in
            silver.table("payments").groupBy("payment_date", "payer_id").agg(
                F.count(F.lit(1)).alias("n"), F.sum("payment_amount").alias("cash")).collect()}
    assert after == want


def test_claim_status_stream_on_a_feed_folder(spark, scratch):
    rows = _claim_versions()
    frames = feed_frames(spark, rows)
    source = os.path.join(scratch, "feeds")
    frames["claims"].write.parquet(os.path.join(source, "claims.parquet"))
    silver = write_silver(layer(spark, rows), os.path.join(scratch, "silver"))
    state = os.path.join(scratch, "state")
    run_claim_status_stream(spark, stream_path(source, "claims"), silver, state).awaitTermination()
    assert read_current_status(spark, state, silver).count() == 4


def test_rows_that_arrive_before_their_parents_count_once_these_are_known(spark, scratch):
    rows = kpi_fixture()
    # an older version of a claim names a known encounter, the newer one an encounter that comes later
    rows["claims"].append(dict(rows["claims"][0], encounter_id="ENC030", claim_status="Pending", _line=90,
                               _loaded_at=dt.datetime(2024, 2, 1)))
    frames = feed_frames(spark, rows)
    source, state = os.path.join(scratch, "feeds"), os.path.join(scratch, "state")
    for name in ("claims", "payments"):
        frames[name].write.parquet(os.path.join(source, name + ".parquet"))
    early = layer(spark, rows | {"encounters": rows["encounters"][2:]})
    late = layer(spark, rows)
    run_claim_status_stream(spark, stream_path(source, "claims"), early, state).awaitTermination()
    run_daily_cash_stream(spark, stream_path(source, "payments"), layer(spark, rows | {"claims": []}),
                          state + "-cash").awaitTermination()
    assert read_daily_cash(spark, state + "-cash", layer(spark, rows | {"claims": []})).isEmpty()
    for silver in (early, late):
        want = silver.table("claims").select("claim_id", "claim_status", "is_clean_claim", "loaded_at").collect()
        assert sorted(read_current_status(spark, state, silver).collect()) == sorted(want)
        cash = silver.table("payments").groupBy("payment_date", "payer_id").agg(F.count("*"), F.sum("payment_amount"))
        assert sorted(map(tuple, read_daily_cash(spark, state + "-cash", silver).collect())) == sorted(map(tuple, cash.collect()))
    assert {r["claim_id"]: r["claim_status"] for r in read_current_status(spark, state, early).collect()}["CLM001"] == "Pending"


def test_the_registered_stream_goes_on_where_it_stopped(spark, scratch):
    rows = kpi_fixture()
    source = os.path.join(scratch, "feeds")
    for name, frame in feed_frames(spark, rows).items():
        frame.coalesce(1).write.parquet(os.path.join(source, name + ".parquet"))
    assert io_jobs.streaming_claim_status(spark, source).count() == 4
    more = feed_frames(spark, {"claims": [dict(rows["claims"][0], claim_id="CLM009", _line=91)]})["claims"]
    more.coalesce(1).write.mode("append").parquet(os.path.join(source, "claims.parquet"))
    assert io_jobs.streaming_claim_status(spark, source).count() == 5
    state = io_jobs._stream_folder(io_jobs.open_silver(spark, source), "claim_status")
    batches = sorted(os.listdir(os.path.join(state.replace("file:", ""), "changes")))
    assert batches == ["batch_id=0", "batch_id=1"]


def test_csv_feed_is_bound_by_header_name(spark, scratch):
    from revcycle.sources.feeds import read_feed_csv

    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    # made-up claim lines: columns out of order, a doubled quote, null tokens and an uncastable amount
    with open(os.path.join(folder, "claims-1.csv"), "w") as fh:
        fh.write('total_charge_amount,claim_id,claim_status,fail_reason\n'
                 '120.50,CLM1,Paid,"said ""no"", twice"\n'
                 'NA,CLM2,null,\n'
                 'abc,CLM3,Denied,MISSING_AUTH\n')
    columns = ["claim_id", "claim_status", "total_charge_amount", "fail_reason", "payer_id"]
    df = read_feed_csv(spark, folder, columns, {"total_charge_amount": "decimal(18,2)"})
    rows = {r["claim_id"]: r for r in df.collect()}
    assert float(rows["CLM1"]["total_charge_amount"]) == 120.5
    assert rows["CLM1"]["fail_reason"] == 'said "no", twice'
    assert rows["CLM2"]["total_charge_amount"] is None and rows["CLM2"]["claim_status"] is None
    assert rows["CLM3"]["total_charge_amount"] is None and rows["CLM3"]["payer_id"] is None
    assert len({r["_line"] for r in rows.values()}) == 3 and rows["CLM1"]["_source_file"].endswith("claims-1.csv")
    import pytest
    with pytest.raises(ValueError):
        read_feed_csv(spark, folder, ["claim_id"])
