"""Train a load forecasting model on the engineered feature table.

The model is a distributed Spark ML linear regression of ``Value`` on the
calendar parts and the 1- and 24-row lags, each row scaled by the median
absolute load of the 24 readings before it in its series, so that series of
very different size share one model and single mis-scaled readings do not
dominate the fit.  ``Rolling_Mean_24h`` is left out
by default because it includes the current reading, i.e. part of the target
(pass ``features=`` to use it anyway).  The split is by time: rows before the
``train_fraction`` time quantile train the model, later rows test it, so no
future hour leaks into training.  The result reports error metrics for the
model and for the naive persistence forecast (the previous hour's value) on
both periods; only the cut-off time (one value) is computed on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions.calendar import add_calendar
from loadsmith.operators.blocked import DEFAULT_BLOCK_HOURS, add_history_blocked
from loadsmith.operators.features import add_features, drop_incomplete
from loadsmith.operators.strategy import BLOCK_HOURS_CONF, choose
from loadsmith.plans.features import FEATURES, _export_parsed
from loadsmith.spec import EXPORT_SPEC, SeriesSpec

FORECAST_FEATURES = ("Load_Lag_1h", "Load_Lag_24h")
ONE_HOT = ("Hour", "DayOfWeek", "Month", "IsWeekend")


def time_cutoff(df: DataFrame, fraction: float, time_col: str = "DateUTC"):
    """The ``fraction`` quantile of the time column (approximate, one value)."""
    row = df.agg(F.percentile_approx(F.unix_micros(F.col(time_col).cast("timestamp")), fraction).alias("q")).first()
    return row["q"]


def _metrics(pred: DataFrame, model: str, prediction: str) -> DataFrame:
    err = F.col("Value") - F.col(prediction)
    return pred.groupBy("split").agg(
        F.lit(model).alias("model"),
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.sum(err * err) / F.sum((F.col("Value") - F.col("__mean")) ** 2)).alias("r2"),
    )


def model_table(parsed: DataFrame, spec: SeriesSpec = EXPORT_SPEC, rows: int = 24) -> DataFrame:
    """The complete-row feature table plus ``__scale``: the median absolute load
    of the ``rows`` readings before each row in its series (known at forecast
    time, so nothing leaks from the target or the future; 1 when unknown).

    The scale is computed before incomplete rows are dropped, on the same
    series window as the features, so it adds no shuffle; for series too long
    for one task it is computed per time block with the features.
    """
    out_cols = [c for c in parsed.columns if c != spec.tiebreak] + FEATURES

    def past_median(w):
        return F.percentile(F.abs(F.col(spec.value)), 0.5).over(w.rowsBetween(-rows, -1))

    if choose(parsed, spec) == "blocked":
        dated = add_calendar(parsed, spec.time)
        hours = int(parsed.sparkSession.conf.get(BLOCK_HOURS_CONF, str(DEFAULT_BLOCK_HOURS)))
        featured = add_history_blocked(dated, spec, block_hours=hours, extra={"__past": past_median})
    else:
        featured = add_features(spec.with_salt(parsed), spec).withColumn("__past", past_median(spec.window()))
    scale = F.col("__past")
    scaled = featured.withColumn("__scale", F.coalesce(F.when(scale > 0, scale), F.lit(1.0)))
    return drop_incomplete(scaled.select(*out_cols, "__scale"), out_cols)


def score_forecast(
    table: DataFrame,
    features: tuple[str, ...] = FORECAST_FEATURES,
    one_hot: tuple[str, ...] = ONE_HOT,
    train_fraction: float = 0.8,
):
    """Fit the model on the early period of a :func:`model_table`; return the
    model and every row with its ``split`` and ``prediction``."""
    cutoff = time_cutoff(table, train_fraction)
    micros = F.unix_micros(F.col("DateUTC").cast("timestamp"))
    data = table.withColumn("split", F.when(micros < F.lit(cutoff), "train").otherwise("test"))
    scaled = [f"{c}_scaled" for c in features]
    for c, name in zip(features, scaled):
        data = data.withColumn(name, F.col(c) / F.col("__scale"))
    data = data.withColumn("__label", F.col("Value") / F.col("__scale"))
    encoded = [f"{c}_vec" for c in one_hot]
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=list(one_hot), outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*scaled, *encoded], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="__label", predictionCol="__scaled_prediction"),
        ]
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn("prediction", F.col("__scaled_prediction") * F.col("__scale"))
    return model, scored


def train_forecast(
    table: DataFrame,
    features: tuple[str, ...] = FORECAST_FEATURES,
    one_hot: tuple[str, ...] = ONE_HOT,
    train_fraction: float = 0.8,
):
    """Fit the model on the early period of a :func:`model_table`; return ``(model, metrics)``."""
    model, scored = score_forecast(table, features, one_hot, train_fraction)
    means = scored.groupBy("split").agg(F.avg("Value").alias("__mean"))
    scored = scored.join(F.broadcast(means), "split")
    metrics = _metrics(scored, "linear_regression", "prediction").unionByName(
        _metrics(scored, "persistence", "Load_Lag_1h")
    )
    return model, metrics.select("model", "split", "rows", "rmse", "mae", "r2")


def errors_by_series(scored: DataFrame, spec: SeriesSpec = EXPORT_SPEC) -> DataFrame:
    """Held-out squared and absolute errors per series, for the model and for persistence.

    One aggregation, partial on the map side: a row per series and model.
    """
    test = scored.where(F.col("split") == "test")
    parts = []
    for model, prediction in (("linear_regression", "prediction"), ("persistence", "Load_Lag_1h")):
        err = F.col("Value") - F.col(prediction)
        parts.append(
            test.groupBy(*spec.keys).agg(
                F.lit(model).alias("model"),
                F.count(F.lit(1)).alias("rows"),
                F.sqrt(F.avg(err * err)).alias("rmse"),
                F.avg(F.abs(err)).alias("mae"),
            )
        )
    return parts[0].unionByName(parts[1]).select(*spec.keys, "model", "rows", "rmse", "mae")


def forecast_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the load forecast per series, beside the persistence forecast,
    to find the areas the shared model serves badly."""
    _, scored = score_forecast(model_table(_export_parsed(spark, data_dir)))
    return errors_by_series(scored)


def train_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out and in-sample errors of a load forecast trained on the feature table."""
    _, metrics = train_forecast(model_table(_export_parsed(spark, data_dir)))
    return metrics
