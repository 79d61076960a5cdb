"""Series jobs on series the test builds, checked against a brute-force NumPy version."""

from __future__ import annotations

import numpy as np
import pytest

from revcycle.operators import timeseries as T


def _series(spark, values, name="s", start_year=2024):
    rows = []
    for i, v in enumerate(values):
        year, month = start_year + i // 12, i % 12 + 1
        rows.append(("payments", "all", name, f"{year}-{month:02d}", None if v is None else float(v)))
    return T.series_frame(spark, rows)


def _by_period(df):
    return {r["period"]: r for r in df.collect()}


def test_quartile_fences_interpolate(spark):
    rows = _by_period(T.kpi_anomalies(_series(spark, [10, 20, 30, 40])))
    assert rows["2024-01"]["lower"] == pytest.approx(-5.0)
    assert rows["2024-01"]["upper"] == pytest.approx(55.0)


def test_outlier_is_flagged_and_short_series_is_not(spark):
    rows = _by_period(T.kpi_anomalies(_series(spark, [10, 11, 12, 10, 11, 12, 10, 0])))
    assert [p for p, r in rows.items() if r["is_anomaly"]] == ["2024-08"]
    short = _by_period(T.kpi_anomalies(_series(spark, [10, 20])))
    assert all(r["lower"] is None and not r["is_anomaly"] for r in short.values())


def test_nulls_are_never_flagged(spark):
    rows = _by_period(T.kpi_anomalies(_series(spark, [10, None, 11, 12, 500, 10])))
    assert rows["2024-02"]["is_anomaly"] is False
    assert rows["2024-05"]["is_anomaly"] is True


def test_seasonality(spark):
    flat = T.kpi_seasonality(_series(spark, [10] * 12)).first()
    assert (flat["strength"], flat["label"], flat["pattern"]) == (0.0, "none", None)
    seasonal = T.kpi_seasonality(_series(spark, ([100] * 6 + [50] * 6) * 2)).first()
    assert seasonal["strength"] == pytest.approx(1.0) and seasonal["label"] == "strong"
    assert seasonal["pattern"][1] == pytest.approx(100.0) and seasonal["pattern"][12] == pytest.approx(50.0)


def test_seasonality_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(np.round(rng.normal(100, 15, 30), 3))
    got = T.kpi_seasonality(_series(spark, values)).first()
    months = np.array([i % 12 for i in range(30)])
    means = np.array([np.mean(np.array(values)[months == m]) for m in range(12)])
    assert got["strength"] == pytest.approx(min(np.var(means) / np.var(values), 1.0))


def test_linear_forecast(spark):
    flagged = T.kpi_anomalies(_series(spark, [100, 200, 300, 400, 500]))
    rows = _by_period(T.kpi_forecasts(flagged))
    assert [rows[p]["forecast"] for p in ("2024-06", "2024-07", "2024-08")] == pytest.approx([600, 700, 800])
    assert rows["2024-06"]["std"] == pytest.approx(0.0, abs=1e-9)
    assert rows["2024-08"]["direction"] == "up"
    gap = _by_period(T.kpi_forecasts(T.kpi_anomalies(_series(spark, [10, None, 30, 40, 50]))))
    assert [gap[p]["forecast"] for p in ("2024-06", "2024-07", "2024-08")] == pytest.approx([60, 70, 80])
    assert T.kpi_forecasts(T.kpi_anomalies(_series(spark, [10, 20, 30]))).count() == 0


def test_forecast_matches_numpy_polyfit(spark):
    rng = np.random.default_rng(3)
    values = list(np.round(np.arange(20) * 3.0 + rng.normal(0, 2, 20), 4))
    rows = _by_period(T.kpi_forecasts(T.kpi_anomalies(_series(spark, values))))
    slope, intercept = np.polyfit(np.arange(20), values, 1)
    resid = np.array(values) - (intercept + slope * np.arange(20))
    assert rows["2025-09"]["forecast"] == pytest.approx(intercept + slope * 20)
    assert rows["2025-09"]["std"] == pytest.approx(np.std(resid))


def test_backtest(spark):
    flagged = T.kpi_anomalies(_series(spark, [100 * i for i in range(1, 13)]))
    row = T.forecast_backtest(flagged).first()
    assert (row["train_size"], row["test_size"]) == (9, 3)
    assert row["train_r2"] == pytest.approx(1.0) and row["test_r2"] == pytest.approx(1.0)
    assert row["fit"] == "strong"
    assert T.forecast_backtest(T.kpi_anomalies(_series(spark, [1, 2, 3, 4, 5, 6]))).count() == 1
    assert T.forecast_backtest(T.kpi_anomalies(_series(spark, [1, 2, 3, 4, 5]))).count() == 0


def test_many_series_in_one_job(spark):
    rows = []
    for name, values in (("a", [1, 2, 3, 4, 5]), ("b", [5, 4, 3, 2, 1])):
        rows += [("payments", "payer", name, f"2024-{i + 1:02d}", float(v)) for i, v in enumerate(values)]
    out = {(r["segment"], r["period"]): r["forecast"]
           for r in T.kpi_forecasts(T.kpi_anomalies(T.series_frame(spark, rows))).collect()}
    assert out[("a", "2024-06")] == pytest.approx(6.0) and out[("b", "2024-06")] == pytest.approx(0.0)
