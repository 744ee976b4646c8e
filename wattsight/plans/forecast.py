"""Hourly load forecast: temporal split, ridge model, scoring and error reports.

Features are calendar, weather, lags, the *previous* 7-day baseline (``[t - 168 h, t - 1 h]``,
so the label never leaks into its own feature) and the hour's price. The split cuts at the
distinct hour starting the last fifth; the model is fitted only on rows before the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.rules import first_match, safe_ratio
from wattsight.operators.joins import attach_scalars
from wattsight.operators.regression import RidgeModel, fit_ridge, regression_metrics
from wattsight.plans.consumption import silver_enriched_frame
from wattsight.sources.sinks import materialize
from wattsight.sources.tables import Tables

FEATURES = ["hour_of_day", "day_of_week", "temperature_c", "wind_speed_ms", "lag_24h_mw",
            "lag_168h_mw", "baseline_prev_mw", "price_eur_mwh"]
LABEL = "load_mw"
REG_PARAM = 0.01
TRAIN_SHARE_PCT = 80


def usable_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows (with ``baseline_prev_mw``) whose features are all present."""
    cond = None
    for c in FEATURES:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return enriched.filter(cond)


def split_cut(usable: DataFrame, train_share_pct: int = TRAIN_SHARE_PCT):
    """The distinct hour at 0-based index floor(share * n) of the sorted distinct hours.

    The distinct hours are bounded by the span (one per hour), not by the data volume;
    their count is one small action and the pick an ordered offset of one row.
    """
    hours = usable.select("hour_ts").distinct()
    n = hours.count()
    if n == 0:
        return None
    k = (n * train_share_pct) // 100
    return hours.orderBy("hour_ts").offset(k).limit(1).collect()[0]["hour_ts"]


def with_split(usable: DataFrame, cut) -> DataFrame:
    cut_col = F.lit(cut).cast("timestamp")
    return (usable.withColumn("cut_ts", cut_col)
            .withColumn("split", F.when(F.col("hour_ts") < cut_col, "train").otherwise("test")))


def prepared_rows(t: Tables) -> DataFrame:
    """Usable enriched rows, stored once so that the fit and the scoring read them back."""
    enriched = silver_enriched_frame(t, with_prev_baseline=True)
    return materialize(usable_rows(enriched).select(
        "site_id", "hour_ts", LABEL, *[c for c in FEATURES if c != LABEL]), "usable_hours")


def fit_and_score(rows: DataFrame) -> tuple[DataFrame, RidgeModel]:
    split = with_split(rows, split_cut(rows))
    model = fit_ridge(split.filter(F.col("split") == "train"), FEATURES, LABEL, REG_PARAM)
    scored = split.withColumn("forecast_mw", model.predict())
    return scored, model


def forecast_frame(t: Tables) -> tuple[DataFrame, RidgeModel]:
    """Predictions (train and test rows) with the features, plus the fitted model."""
    return fit_and_score(prepared_rows(t))


def save_model(model: RidgeModel, spark: SparkSession, path: str) -> None:
    """Store the model as a one-row JSON table next to the predictions."""
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(path)


# ---------------------------------------------------------------------------------------

def temporal_split(spark: SparkSession, base: str) -> DataFrame:
    """Train/test label of each usable hourly row and the cut hour."""
    rows = prepared_rows(Tables(spark, base))
    return with_split(rows, split_cut(rows)).select("site_id", "hour_ts", "split", "cut_ts")


def load_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Fit the ridge load model; return predictions for train and test rows.

    The fitted model and the predictions are written under the shared folder.
    """
    from wattsight.sources.sinks import table_location
    scored, model = forecast_frame(Tables(spark, base))
    location = table_location(spark, "load_forecast")
    save_model(model, spark, location + "_model")
    return materialize(scored.select("site_id", "hour_ts", "split", LABEL, "forecast_mw"),
                       "load_forecast", location)


def _test_rows(spark: SparkSession, base: str) -> DataFrame:
    scored, _ = forecast_frame(Tables(spark, base))
    return scored.filter(F.col("split") == "test")


def forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MAE and R^2 of the forecast on test rows, and a grade."""
    m = regression_metrics(_test_rows(spark, base), LABEL, "forecast_mw")
    grade = first_match([(F.col("r2") > 0.7, "GOOD"), (F.col("r2") > 0.5, "ACCEPTABLE")], "WEAK")
    return m.select(F.col("rows").cast("bigint"), "rmse", "mae", "r2", grade.alias("grade"))


def forecast_error_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Ten worst test rows by absolute error, each with the error statistics of all test rows."""
    test = _test_rows(spark, base).withColumn("abs_error", F.abs(F.col(LABEL) - F.col("forecast_mw")))
    stats = test.agg(F.avg("abs_error").alias("mean_error"), F.stddev_samp("abs_error").alias("stddev_error"),
                     F.min("abs_error").alias("min_error"), F.max("abs_error").alias("max_error"))
    worst = test.orderBy(F.desc("abs_error"), "site_id", "hour_ts").limit(10)
    ranked = worst.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("abs_error"), "site_id", "hour_ts")).cast("int"))
    return attach_scalars(ranked, stats).select(
        "rank", "site_id", "hour_ts", LABEL, "forecast_mw", "abs_error",
        "mean_error", "stddev_error", "min_error", "max_error")


def naive_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE of the model against repeating the load of 24 hours earlier."""
    test = _test_rows(spark, base)
    e_model = F.col(LABEL) - F.col("forecast_mw")
    e_naive = F.col(LABEL) - F.col("lag_24h_mw")
    m = test.agg(F.sqrt(F.avg(e_model * e_model)).alias("rmse_model"),
                 F.sqrt(F.avg(e_naive * e_naive)).alias("rmse_naive"))
    return m.select("rmse_model", "rmse_naive",
                    (safe_ratio(F.col("rmse_naive") - F.col("rmse_model"), F.col("rmse_naive")) * 100).alias("gain_pct"))


def forecast_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per-site accuracy on test rows with the weighted percentage error and a band."""
    test = _test_rows(spark, base)
    err = F.col(LABEL) - F.col("forecast_mw")
    per = test.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("avg_load_mw"),
        F.avg("forecast_mw").alias("avg_forecast_mw"), F.avg(F.abs(err)).alias("mae_mw"),
        F.stddev_samp(err).alias("error_stddev_mw"))
    wape = safe_ratio(F.col("mae_mw"), F.col("avg_load_mw")) * 100
    per = per.withColumn("wape_pct", wape)
    quality = first_match([(F.col("wape_pct") < 10, "EXCELLENT"), (F.col("wape_pct") < 20, "GOOD")], "POOR")
    return per.select("site_id", F.col("rows").cast("bigint"), "avg_load_mw", "avg_forecast_mw", "mae_mw",
                      "error_stddev_mw", "wape_pct", quality.alias("quality"))
