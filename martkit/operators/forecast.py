"""Monthly revenue forecasting for any number of series at once.

The model is additive: a linear trend in the month index plus a yearly effect
per calendar month (no weekly or daily terms). It is fitted in closed form by
grouped sums, so it is pure DataFrame code, runs on the executors for millions
of series, and each series' fit depends only on its own points:

* with month index ``t`` and per-calendar-month means ``t̄ₘ`` and ``ȳₘ``, the
  slope is ``b = Σ(t - t̄ₘ)(y - ȳₘ) / Σ(t - t̄ₘ)²`` and each month's level is
  ``aₘ = ȳₘ - b·t̄ₘ``, which is exactly least squares for ``y = b·t + aₘ``;
* ``trend = ā + b·t`` (``ā`` the mean level) and ``yearly = aₘ - ā``, so the
  yearly term depends only on the calendar month;
* 80% bounds come from the residual variance and the prediction variance
  ``σ²(1 + 1/nₘ + (t - t̄ₘ)² / Σ(t - t̄ₘ)²)``.

Series with fewer than ``SEASONAL_MIN_POINTS`` points use a trend-only line,
and series with fewer than 3 points repeat their last value with NULL bounds.
Because the fit is linear in ``y``, scaling a series scales every output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.reports import dated_facts

Z_80 = 1.2815515655446004  # two-sided 80% normal quantile


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the keys of a series, any of which may be null."""
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(other, same, how).drop(*[f"_right_{k}" for k in keys])


def _t(ds: Column) -> Column:
    """Month index of a date, counted from January 2000; gaps keep their place."""
    return ((F.year(ds) - 2000) * 12 + F.month(ds) - 1).cast("double")


def monthly_series(fact: DataFrame, by_facts: Sequence[str] = ()) -> DataFrame:
    """Revenue per month start (``ds``, ``y`` as double) over facts with a real date."""
    rows = dated_facts(fact)
    return rows.groupBy(*by_facts, F.trunc("_date", "month").alias("ds")).agg(
        F.sum("total_amount").cast("double").alias("y")
    )


def fit_models(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One model row per series: mode, slope, level, month effects and error terms."""
    keys = list(keys)
    pts = series.select(*keys, "ds", "y").withColumn("t", _t(F.col("ds"))).withColumn("m", F.month("ds"))

    # Per (series, calendar month) sums.
    per_month = pts.groupBy(*keys, "m").agg(
        F.count(F.lit(1)).alias("n_m"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    per_month = per_month.select(
        *keys,
        "m",
        "n_m",
        (F.col("st") / F.col("n_m")).alias("tbar_m"),
        (F.col("sy") / F.col("n_m")).alias("ybar_m"),
        (F.col("stt") - F.col("st") * F.col("st") / F.col("n_m")).alias("Stt_m"),
        (F.col("sty") - F.col("st") * F.col("sy") / F.col("n_m")).alias("Sty_m"),
        (F.col("syy") - F.col("sy") * F.col("sy") / F.col("n_m")).alias("Syy_m"),
    )
    seasonal = per_month.groupBy(*keys).agg(
        F.sum("Stt_m").alias("s_Stt"),
        F.sum("Sty_m").alias("s_Sty"),
        F.sum("Syy_m").alias("s_Syy"),
        F.count(F.lit(1)).alias("n_months"),
        F.collect_list(F.struct("m", "n_m", "tbar_m", "ybar_m")).alias("_months"),
    )

    # Whole-series sums for the trend-only line and for bookkeeping.
    whole = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.max("ds").alias("last_ds"),
        F.max_by("y", "ds").alias("last_y"),
    )
    whole = whole.select(
        *keys,
        "n",
        "last_ds",
        "last_y",
        (F.col("st") / F.col("n")).alias("tbar"),
        (F.col("sy") / F.col("n")).alias("ybar"),
        (F.col("stt") - F.col("st") * F.col("st") / F.col("n")).alias("Stt"),
        (F.col("sty") - F.col("st") * F.col("sy") / F.col("n")).alias("Sty"),
        (F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")).alias("Syy"),
    )
    model = _join(whole, seasonal, keys) if keys else whole.crossJoin(seasonal)

    # A calendar month that repeats tells the trend from the yearly effects.
    seasonal_ok = (F.col("n") >= 3) & (F.col("s_Stt") > 0)
    trend_ok = (F.col("n") >= 3) & (F.col("Stt") > 0)
    mode = F.when(seasonal_ok, F.lit("seasonal")).when(trend_ok, F.lit("trend")).otherwise(F.lit("last_value"))
    model = model.withColumn("mode", mode)

    b_season = F.col("s_Sty") / F.col("s_Stt")
    b_trend = F.col("Sty") / F.col("Stt")
    slope = F.when(F.col("mode") == "seasonal", b_season).when(F.col("mode") == "trend", b_trend).otherwise(F.lit(0.0))
    model = model.withColumn("slope", slope)

    # Month levels aₘ = ȳₘ - b·t̄ₘ and their mean ā.
    months = F.transform(
        F.col("_months"),
        lambda s: F.struct(
            s["m"].alias("m"),
            s["n_m"].alias("n_m"),
            s["tbar_m"].alias("tbar_m"),
            (s["ybar_m"] - F.col("slope") * s["tbar_m"]).alias("a_m"),
        ),
    )
    model = model.withColumn("_months", months)
    mean_a = F.aggregate(F.col("_months"), F.lit(0.0), lambda acc, s: acc + s["a_m"]) / F.size("_months")
    level = (
        F.when(F.col("mode") == "seasonal", mean_a)
        .when(F.col("mode") == "trend", F.col("ybar") - F.col("slope") * F.col("tbar"))
        .otherwise(F.col("last_y"))
    )
    model = model.withColumn("level", level)
    effects = F.map_from_entries(
        F.transform(F.col("_months"), lambda s: F.struct(s["m"], s["a_m"] - F.col("level")))
    )
    month_n = F.map_from_entries(F.transform(F.col("_months"), lambda s: F.struct(s["m"], s["n_m"])))
    month_tbar = F.map_from_entries(F.transform(F.col("_months"), lambda s: F.struct(s["m"], s["tbar_m"])))

    sse_season = F.col("s_Syy") - F.col("s_Sty") * F.col("s_Sty") / F.col("s_Stt")
    sse_trend = F.col("Syy") - F.col("Sty") * F.col("Sty") / F.col("Stt")
    dof = F.greatest(F.lit(1), F.when(F.col("mode") == "seasonal", F.col("n") - 1 - F.col("n_months")).otherwise(F.col("n") - 2))
    sse = F.when(F.col("mode") == "seasonal", sse_season).otherwise(sse_trend)
    sigma = F.when(F.col("mode") != "last_value", F.sqrt(F.greatest(sse, F.lit(0.0)) / dof))
    s_tt = F.when(F.col("mode") == "seasonal", F.col("s_Stt")).otherwise(F.col("Stt"))

    return model.select(
        *keys,
        "mode",
        "n",
        "last_ds",
        "last_y",
        "slope",
        "level",
        F.when(F.col("mode") == "seasonal", effects).alias("yearly_effects"),
        F.when(F.col("mode") == "seasonal", month_n).alias("month_n"),
        F.when(F.col("mode") == "seasonal", month_tbar).alias("month_tbar"),
        "tbar",
        s_tt.alias("s_tt"),
        sigma.alias("sigma"),
    )


def future_months(series: DataFrame, keys: Sequence[str] = (), periods: int = 6) -> DataFrame:
    """Observed month starts plus the ``periods`` month starts after each series' last one."""
    keys = list(keys)
    observed = series.select(*keys, "ds", F.lit(False).alias("is_future"))
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    ahead = last.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_i"),
        "_last",
    ).select(*keys, F.add_months("_last", F.col("_i")).alias("ds"), F.lit(True).alias("is_future"))
    return observed.unionByName(ahead)


def predict(models: DataFrame, frame: DataFrame, keys: Sequence[str] = (), z: float = Z_80) -> DataFrame:
    """Trend, yearly effect, prediction and bounds for each (series, ds) of ``frame``."""
    keys = list(keys)
    joined = _join(frame, models, keys) if keys else frame.crossJoin(F.broadcast(models))
    t = _t(F.col("ds"))
    m = F.month("ds")
    is_last = F.col("mode") == "last_value"
    trend = F.when(is_last, F.col("last_y")).otherwise(F.col("level") + F.col("slope") * t)
    yearly = F.when(F.col("mode") == "seasonal", F.coalesce(F.element_at("yearly_effects", m), F.lit(0.0))).otherwise(
        F.lit(0.0)
    )
    n_m = F.element_at("month_n", m).cast("double")
    tbar_m = F.element_at("month_tbar", m)
    lev_season = F.when(
        n_m.isNotNull(), F.lit(1.0) / n_m + (t - tbar_m) * (t - tbar_m) / F.col("s_tt")
    ).otherwise(F.lit(1.0) / F.col("n") + (t - F.col("tbar")) * (t - F.col("tbar")) / F.col("s_tt"))
    lev_trend = F.lit(1.0) / F.col("n") + (t - F.col("tbar")) * (t - F.col("tbar")) / F.col("s_tt")
    leverage = F.when(F.col("mode") == "seasonal", lev_season).otherwise(lev_trend)
    half = F.lit(z) * F.col("sigma") * F.sqrt(F.lit(1.0) + leverage)
    yhat = trend + yearly
    return joined.select(
        *keys,
        "ds",
        *[c for c in frame.columns if c not in keys and c != "ds"],
        trend.alias("trend"),
        yearly.alias("yearly"),
        yhat.alias("yhat"),
        F.when(~is_last, yhat - half).alias("yhat_lower"),
        F.when(~is_last, yhat + half).alias("yhat_upper"),
    )


def forecast(series: DataFrame, keys: Sequence[str] = (), periods: int = 6, models: DataFrame | None = None) -> DataFrame:
    """The next ``periods`` months per series with 80% bounds, from saved models if given."""
    keys = list(keys)
    models = fit_models(series, keys) if models is None else models
    frame = future_months(series, keys, periods).where(F.col("is_future")).drop("is_future")
    return predict(models, frame, keys).select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(series: DataFrame, keys: Sequence[str] = (), periods: int = 6,
                        models: DataFrame | None = None) -> DataFrame:
    """Actual beside fitted trend, yearly effect and prediction, history and future, from saved models if given."""
    keys = list(keys)
    models = fit_models(series, keys) if models is None else models
    frame = _join(future_months(series, keys, periods), series.select(*keys, "ds", "y"), [*keys, "ds"], "left")
    return predict(models, frame, keys).select(*keys, "ds", "y", "trend", "yearly", "yhat")


def backtest(series: DataFrame, holdout: int = 6) -> DataFrame:
    """Fit on all but the last ``holdout`` points and score the held-out months.

    The single series is small (one row per month), so a window over it is cheap.
    """
    w = Window.orderBy(F.desc("ds"))
    ranked = series.withColumn("_r", F.row_number().over(w))
    train = ranked.where(F.col("_r") > holdout).select("ds", "y")
    test = ranked.where(F.col("_r") <= holdout).select("ds", "y")
    models = fit_models(train)
    pred = predict(models, test.select("ds", "y"))
    year_ago = series.select(F.add_months("ds", 12).alias("ds"), F.col("y").alias("_naive"))
    scored = pred.join(year_ago, "ds", "left")
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    scores = scored.agg(
        F.avg(F.abs(F.col("y") - F.col("yhat")) / F.abs("y")).alias("mape"),
        F.when(
            F.count_if(F.col("_naive").isNull()) == 0, F.avg(F.abs(F.col("y") - F.col("_naive")) / F.abs("y"))
        ).alias("naive_mape"),
        F.avg(
            F.when((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper")), 1.0).otherwise(0.0)
        ).alias("coverage"),
        F.count(F.lit(1)).cast("int").alias("n_holdout"),
    )
    return n_train.crossJoin(scores).select(
        F.col("n_train").cast("long"), "n_holdout", "mape", "naive_mape", "coverage"
    )


# Check SQL for DuckDB over a view named fact_sales; tests compare the
# Spark results with it.
MONTHLY_REVENUE_SERIES_SQL = """
SELECT CAST(date_trunc('month', d) AS DATE) AS ds, CAST(SUM(total_amount) AS DOUBLE) AS y
FROM (SELECT total_amount, CAST(TRY_STRPTIME(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM fact_sales)
WHERE d IS NOT NULL GROUP BY 1
"""

FUTURE_MONTHS_SQL = f"""
WITH s AS ({MONTHLY_REVENUE_SERIES_SQL})
SELECT ds, FALSE AS is_future FROM s
UNION ALL
SELECT CAST((SELECT MAX(ds) FROM s) + to_months(CAST(i AS INTEGER)) AS DATE), TRUE FROM range(1, 7) t(i)
"""


def compare_actuals(actuals: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set new months' revenue beside what saved models predicted for them.

    ``actuals`` has the ``keys``, ``ds`` and ``actual``. Months up to the last one
    that a series' model was fitted on are left out.
    ``status`` is 'above' or 'below' the predicted bounds, 'within' them, or
    'unknown' where there are none, as for a series without a model.
    """
    keys = list(keys)
    last = models.select(*keys, F.col("last_ds").alias("_last"))
    new = _join(actuals, last, keys, "left").where("_last is null or ds > _last")
    predicted = predict(models, new, keys).select(*keys, "ds", "actual", "yhat", "yhat_lower", "yhat_upper")
    none = [F.lit(None).cast("double").alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")]
    both = predicted.unionByName(new.where("_last is null").select(*keys, "ds", "actual", *none))
    status = (F.when(F.col("yhat_lower").isNull(), "unknown").when(F.col("actual") > F.col("yhat_upper"), "above")
              .when(F.col("actual") < F.col("yhat_lower"), "below").otherwise("within"))
    return both.withColumn("status", status)
