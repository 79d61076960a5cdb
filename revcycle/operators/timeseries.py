"""Monthly KPI series and the jobs that read them: anomalies, seasonality, forecasts, backtests.

A series is identified by ``(kpi, segment_type, segment)`` and holds one
value per month. All jobs work on the long form and partition by the series
key, so one job handles any number of series. Each job is a single chain of
window functions and aggregations over that partitioning, with no self-join,
so its input is computed once. Each series is short (one row per month), so
the per-series windows stay small however many segments there are.
Quartiles use Spark's exact ``percentile`` (linear interpolation between
order statistics); fits use ``regr_slope`` and ``regr_intercept``.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.columns import as_double, money_sum, pct
from revcycle.operators.kpis import KpiInputs
from revcycle.operators.scorecard import (
    ALERT_THRESHOLDS, SEGMENT_KEYS, monthly_totals, tag_segments, with_month_grains)

SERIES_KEYS = ("kpi", "segment_type", "segment")
SERIES_SEGMENTS = ("all", "payer", "department")

# KPI series that get forecasts, and the level above which a forecast is a breach.
FORECAST_BREACH = {"payments": None, "days_in_ar": 35.0, "denial_rate": 10.0}



def monthly_kpi_series(k: KpiInputs, segment_types: tuple[str, ...] = SERIES_SEGMENTS) -> DataFrame:
    """Long monthly series of payments, DAR, GCR, NCR, CCR and denial rate for every segment.

    One grouped aggregation over (segment, grain, month) feeds every KPI; DAR's
    running sums are a window per segment over the aggregated months.
    """
    rows = with_month_grains(tag_segments(monthly_totals(k), segment_types))
    monthly = rows.groupBy(*SEGMENT_KEYS, "grain", "month").agg(
        *[money_sum(c).alias(c) for c in ("charges", "payments", "contractual")],
        *[F.sum(c).alias(c) for c in ("claims", "clean", "denied")])
    w = Window.partitionBy(*SEGMENT_KEYS, "grain").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ar = as_double(F.sum("charges").over(w)) - as_double(F.sum("payments").over(w))
    monthly = monthly.withColumn(
        "_dar", F.when(as_double("charges") > 0, ar / (as_double("charges") / F.lit(30.0))).otherwise(F.lit(0.0)))
    dar = F.col("_dar")
    def kv(kpi: str, value: Column) -> Column:
        return F.struct(F.lit(kpi).alias("kpi"), value.cast("double").alias("value"))

    service = F.array(
        kv("payments", F.col("payments")), kv("days_in_ar", dar),
        kv("gross_collection_rate", pct("payments", "charges")),
        kv("net_collection_rate", pct("payments", F.col("charges") - F.col("contractual"))))
    submission = F.array(kv("clean_claim_rate", pct("clean", "claims")), kv("denial_rate", pct("denied", "claims")))
    values = F.when(F.col("grain") == "service", service).otherwise(submission)
    long = monthly.select(*SEGMENT_KEYS, F.col("month").alias("period"), F.explode(values).alias("_kv"))
    return long.select(F.col("_kv.kpi").alias("kpi"), *SEGMENT_KEYS, "period", F.col("_kv.value").alias("value"))


def segment_trend_alerts(series: DataFrame, thresholds=ALERT_THRESHOLDS) -> DataFrame:
    """Months where a segment's monthly KPI breaches its alert threshold (strictly, unrounded values)."""
    known = [name for name, _, _ in thresholds]
    threshold = direction = None
    for name, side, level in thresholds:
        is_kpi = F.col("kpi") == name
        threshold = (F.when(is_kpi, F.lit(float(level))) if threshold is None
                     else threshold.when(is_kpi, F.lit(float(level))))
        direction = F.when(is_kpi, F.lit(side)) if direction is None else direction.when(is_kpi, F.lit(side))
    rows = series.filter(F.col("kpi").isin(*known)).withColumn("threshold", threshold).withColumn("direction", direction)
    breach = (((F.col("direction") == "above") & (F.col("value") > F.col("threshold")))
              | ((F.col("direction") == "below") & (F.col("value") < F.col("threshold"))))
    return rows.filter(breach).select(*SERIES_KEYS, "period", "value", "threshold", "direction")


def _usable(value: Column) -> Column:
    """Null for NaN, so NaN never takes part in quartiles or fits."""
    return F.when(~F.isnan(value), value)


def kpi_anomalies(series: DataFrame, min_points: int = 4, fence: float = 1.5) -> DataFrame:
    """Flag values strictly outside the quartile fences of their own series."""
    w = Window.partitionBy(*SERIES_KEYS)
    clean = series.withColumn("_v", _usable(F.col("value")))
    q1 = F.percentile("_v", 0.25).over(w)
    q3 = F.percentile("_v", 0.75).over(w)
    enough = F.count("_v").over(w) >= min_points
    out = (clean.withColumn("lower", F.when(enough, q1 - fence * (q3 - q1)))
                .withColumn("upper", F.when(enough, q3 + fence * (q3 - q1))))
    flag = F.coalesce((F.col("_v") < F.col("lower")) | (F.col("_v") > F.col("upper")), F.lit(False))
    return out.select(*SERIES_KEYS, "period", "value", "lower", "upper", flag.alias("is_anomaly"))


def kpi_seasonality(series: DataFrame, min_points: int = 12) -> DataFrame:
    """Share of a series' variance explained by month-of-year means (capped at 1)."""
    clean = (series.withColumn("_v", _usable(F.col("value"))).filter(F.col("_v").isNotNull())
             .withColumn("_month", F.substring("period", 6, 2).cast("int")))
    by_month = Window.partitionBy(*SERIES_KEYS, "_month")
    first = F.row_number().over(by_month.orderBy("period")) == 1
    rows = clean.withColumn("_mean", F.avg("_v").over(by_month)).withColumn("_first", first)
    month_mean = F.when(F.col("_first"), F.col("_mean"))
    out = rows.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_points"), F.var_pop("_v").alias("_var"), F.var_pop(month_mean).alias("_month_var"),
        F.map_from_entries(F.sort_array(F.collect_list(
            F.when(F.col("_first"), F.struct("_month", "_mean"))))).alias("_pattern"))
    ok = (F.col("n_points") >= min_points) & (F.col("_var") > 0)
    strength = F.when(ok, F.least(F.col("_month_var") / F.col("_var"), F.lit(1.0))).otherwise(F.lit(0.0))
    out = out.withColumn("strength", strength)
    label = F.when(F.col("strength") >= 0.5, "strong").when(F.col("strength") >= 0.3, "moderate").otherwise("none")
    return out.select(*SERIES_KEYS, "n_points", "strength", label.alias("label"),
                      F.when(ok, F.col("_pattern")).alias("pattern"))


def kpi_forecasts(flagged: DataFrame, periods_ahead: int = 3, min_points: int = 4,
                  breach_levels: dict = FORECAST_BREACH) -> DataFrame:
    """Linear forecasts with a one-std band for the forecast KPIs of every segment.

    ``flagged`` is the output of :func:`kpi_anomalies`. Null and anomalous
    points keep their position but are left out of the fit.
    """
    ordered = Window.partitionBy(*SERIES_KEYS).orderBy("period")
    whole = Window.partitionBy(*SERIES_KEYS)
    used = F.when(F.col("value").isNotNull() & ~F.isnan("value") & ~F.col("is_anomaly"), F.col("value"))
    rows = (flagged.filter(F.col("kpi").isin(*breach_levels.keys()))
            .withColumn("_pos", (F.row_number().over(ordered) - 1).cast("double")).withColumn("_y", used))
    rows = (rows.withColumn("_b", F.regr_slope("_y", "_pos").over(whole))
                .withColumn("_a", F.regr_intercept("_y", "_pos").over(whole))
                .withColumn("_used", F.count("_y").over(whole))
                .withColumn("_n", F.count(F.lit(1)).over(whole)))
    rows = rows.withColumn("std", F.stddev_pop(F.col("_y") - (F.col("_a") + F.col("_b") * F.col("_pos"))).over(whole))
    last = rows.filter((F.col("_pos") == F.col("_n") - 1) & (F.col("_used") >= min_points))
    ahead = last.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(periods_ahead))))
    pos = (F.col("_n") - 1 + F.col("_step")).cast("double")
    forecast = F.col("_a") + F.col("_b") * pos
    last_forecast = F.col("_a") + F.col("_b") * (F.col("_n") - 1 + F.lit(periods_ahead)).cast("double")
    period = F.date_format(F.add_months(F.to_date(F.concat(F.col("period"), F.lit("-01"))), F.col("_step")),
                           "yyyy-MM")
    breach = F.lit(False)
    for kpi, level in breach_levels.items():
        if level is not None:
            breach = F.when(F.col("kpi") == kpi, forecast > level).otherwise(breach)
    return ahead.select(
        *SERIES_KEYS, period.alias("period"), forecast.alias("forecast"), (forecast - F.col("std")).alias("lower"),
        (forecast + F.col("std")).alias("upper"), "std",
        F.when(last_forecast > F.col("value"), "up").otherwise("down").alias("direction"), breach.alias("breach"))


def forecast_backtest(flagged: DataFrame, test_frac: float = 0.25, min_train: int = 4, min_points: int = 6,
                      min_test: int = 2) -> DataFrame:
    """Train/test accuracy of the linear fit, after dropping null and anomalous points."""
    ordered = Window.partitionBy(*SERIES_KEYS).orderBy("period")
    whole = Window.partitionBy(*SERIES_KEYS)
    usable = flagged.filter(F.col("value").isNotNull() & ~F.isnan("value") & ~F.col("is_anomaly"))
    rows = (usable.withColumn("_pos", (F.row_number().over(ordered) - 1).cast("double"))
            .withColumn("_n", F.count(F.lit(1)).over(whole)))
    train_size = F.greatest(F.floor(F.col("_n") * (1.0 - test_frac)), F.lit(min_train)).cast("int")
    rows = (rows.withColumn("train_size", train_size)
            .withColumn("test_size", (F.col("_n") - F.col("train_size")).cast("int"))
            .filter((F.col("_n") >= min_points) & (F.col("test_size") >= min_test))
            .withColumn("_train", F.col("_pos") < F.col("train_size")))
    y_train = F.when(F.col("_train"), F.col("value"))
    rows = (rows.withColumn("_b", F.regr_slope(y_train, "_pos").over(whole))
                .withColumn("_a", F.regr_intercept(y_train, "_pos").over(whole))
                .withColumn("_res", F.col("value") - (F.col("_a") + F.col("_b") * F.col("_pos"))))

    def part_stats(flag: Column, prefix: str) -> list[Column]:
        y = F.when(flag, F.col("value"))
        res = F.when(flag, F.col("_res"))
        nz = F.when(flag & (F.col("value") != 0), F.abs(F.col("_res")) / F.abs(F.col("value")))
        return [F.sum(res * res).alias(f"_{prefix}_ssr"), F.var_pop(y).alias(f"_{prefix}_var"),
                F.count(y).alias(f"_{prefix}_n"), F.avg(F.abs(res)).alias(f"{prefix}_mae"),
                (F.lit(100.0) * F.avg(nz)).alias(f"{prefix}_mape")]

    stats = rows.groupBy(*SERIES_KEYS).agg(
        F.max("train_size").alias("train_size"), F.max("test_size").alias("test_size"),
        *part_stats(F.col("_train"), "train"), *part_stats(~F.col("_train"), "test"))

    def r2(prefix: str) -> Column:
        sst = F.col(f"_{prefix}_var") * F.col(f"_{prefix}_n")
        return F.when(sst > 0, F.lit(1.0) - F.col(f"_{prefix}_ssr") / sst).otherwise(F.lit(0.0))

    stats = stats.withColumn("train_r2", r2("train")).withColumn("test_r2", r2("test"))
    fit_label = F.when(F.col("test_r2") >= 0.8, "strong").when(F.col("test_r2") >= 0.5, "moderate").otherwise("weak")
    return stats.select(*SERIES_KEYS, "train_size", "test_size", "train_r2", "test_r2", "train_mae", "test_mae",
                        "train_mape", "test_mape", fit_label.alias("fit"))


def series_frame(spark, rows: list[tuple], keys=SERIES_KEYS) -> DataFrame:
    """Build a long series DataFrame from (kpi, segment_type, segment, period, value) tuples."""
    schema = ", ".join([f"{k} string" for k in keys] + ["period string", "value double"])
    return spark.createDataFrame(rows, schema)