"""Linear trend forecasts for any number of keyed daily series in one job.

Each series is ``(keys..., day, value)`` with one row per day that has data
(gaps are skipped, not zero-filled). A series with at least ``min_points``
days gets an ordinary least-squares line over x = calendar days since its
first day, projected ``horizon`` days past its last day and floored at 0.

The fit is an aggregate per series (``regr_slope`` / ``regr_intercept``), so
all series are fitted in parallel and no series is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter.config import FORECAST_HORIZON, FORECAST_MIN_POINTS


def _with_x(series: DataFrame, keys: list[str], day: str) -> DataFrame:
    first = F.min(day).over(Window.partitionBy(*keys)) if keys else F.min(day).over(Window.partitionBy())
    return series.withColumn("_x", F.datediff(F.col(day), first).cast("double"))


def fit_lines(series: DataFrame, keys: list[str], day: str = "day", value: str = "value",
              min_points: int = FORECAST_MIN_POINTS) -> DataFrame:
    """Per series: slope ``a``, intercept ``b``, last x and last day; short series dropped."""
    s = _with_x(series, keys, day)
    y = F.col(value).cast("double")
    fit = s.groupBy(*keys).agg(
        F.regr_slope(y, F.col("_x")).alias("a"),
        F.regr_intercept(y, F.col("_x")).alias("b"),
        F.count(F.lit(1)).alias("points"),
        F.max("_x").alias("x_last"),
        F.max(day).alias("last_day"))
    return fit.where(F.col("points") >= min_points)


def linear_forecast(series: DataFrame, keys: list[str], day: str = "day", value: str = "value",
                    horizon: int = FORECAST_HORIZON, min_points: int = FORECAST_MIN_POINTS) -> DataFrame:
    """``keys..., day, forecast`` for h = 1..horizon past each series' last day, floored at 0."""
    fit = fit_lines(series, keys, day, value, min_points)
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    steps = fit.select(*keys, "a", "b", "x_last", "last_day", h)
    pred = F.col("a") * (F.col("x_last") + F.col("h")) + F.col("b")
    return steps.select(
        *keys,
        F.date_add(F.col("last_day"), F.col("h")).alias("day"),
        F.greatest(pred, F.lit(0.0)).alias("forecast"))


def actual_and_forecast(series: DataFrame, keys: list[str], day: str = "day", value: str = "value",
                        horizon: int = FORECAST_HORIZON, min_points: int = FORECAST_MIN_POINTS) -> DataFrame:
    """``keys..., day, value, kind``: each actual point, then the forecast line of series long enough.

    The line starts with the last actual point and continues with the
    ``horizon`` floored forecasts. The fit runs as window aggregates over each
    series (one row per day), so the series is computed once and every output
    row comes from one pass over it.
    """
    s = _with_x(series, keys, day)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    y, x = F.col(value).cast("double"), F.col("_x")
    s = s.select(*keys, F.col(day).alias("_day"), y.alias("_y"), x,
                 F.regr_slope(y, x).over(w).alias("_a"), F.regr_intercept(y, x).over(w).alias("_b"),
                 F.count(F.lit(1)).over(w).alias("_n"), F.max(F.col(day)).over(w).alias("_last"))
    actual = F.array(F.struct(F.col("_day").alias("day"), F.col("_y").alias("value"), F.lit("actual").alias("kind")))
    line = F.transform(F.sequence(F.lit(0), F.lit(horizon)), lambda h: F.struct(
        F.date_add(F.col("_day"), h).alias("day"),
        F.when(h == 0, F.col("_y")).otherwise(
            F.greatest(F.col("_a") * (F.col("_x") + h) + F.col("_b"), F.lit(0.0))).alias("value"),
        F.lit("forecast").alias("kind")))
    with_line = (F.col("_day") == F.col("_last")) & (F.col("_n") >= min_points)
    rows = F.when(with_line, F.concat(actual, line)).otherwise(actual)
    return s.select(*keys, F.inline(rows))


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Tiles for one forecast series: truncated total, mean, day-last minus day-first, direction."""
    agg = forecast.agg(
        F.sum("forecast").alias("s"), F.avg("forecast").alias("daily_avg"),
        (F.max_by("forecast", "day") - F.min_by("forecast", "day")).alias("trend"),
        F.count(F.lit(1)).alias("n"))
    return agg.where(F.col("n") > 0).select(
        F.col("s").cast("bigint").alias("total"), "daily_avg", "trend",
        F.when(F.col("trend") >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))


def rolling_origin_backtest(series: DataFrame, day: str = "day", value: str = "value",
                            horizon: int = FORECAST_HORIZON,
                            min_points: int = FORECAST_MIN_POINTS) -> DataFrame:
    """Refit the line at every cutoff day on data up to it and compare with what happened.

    Running sums of n, x, y, xy and x² over the (one-row-per-day) series give
    every cutoff's least-squares line in one window pass, with no pairing of
    cutoffs and days. Predictions are joined back to the actual series by day.
    """
    s = _with_x(series, [], day).withColumn("_y", F.col(value).cast("double"))
    run = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max(day).over(Window.partitionBy())
    sums = s.select(
        F.col(day).alias("cutoff"), F.col("_x").alias("xc"), last.alias("last_day"),
        F.count(F.lit(1)).over(run).alias("n"),
        F.sum("_x").over(run).alias("sx"), F.sum("_y").over(run).alias("sy"),
        F.sum(F.col("_x") * F.col("_y")).over(run).alias("sxy"),
        F.sum(F.col("_x") * F.col("_x")).over(run).alias("sxx"))
    fits = sums.where((F.col("n") >= min_points) & (F.col("cutoff") < F.col("last_day")))
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("n", "sx", "sy", "sxy", "sxx"))
    a = (n * sxy - sx * sy) / (n * sxx - sx * sx)
    fits = fits.select("cutoff", "xc", "last_day", a.alias("a"), n.alias("n"), sx.alias("sx"), sy.alias("sy"))
    fits = fits.withColumn("b", (F.col("sy") - F.col("a") * F.col("sx")) / F.col("n"))
    steps = fits.select("cutoff", "xc", "last_day", "a", "b",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    pred = steps.select(
        "cutoff", F.col("h").cast("int").alias("h"), F.date_add("cutoff", F.col("h")).alias("day"),
        "last_day",
        F.greatest(F.col("a") * (F.col("xc") + F.col("h")) + F.col("b"), F.lit(0.0)).alias("forecast"))
    actual = series.select(F.col(day).alias("_d"), F.col(value).cast("bigint").alias("actual"))
    j = pred.join(actual, pred["day"] == actual["_d"], "left")
    act = F.when(F.col("day") <= F.col("last_day"), F.col("actual"))
    return j.select(
        "cutoff", "h", "day", "forecast", act.alias("actual"),
        F.abs(F.col("forecast") - act).alias("abs_error"),
    ).orderBy("cutoff", "h")
