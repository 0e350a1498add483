"""Forecast each sensor's mean temperature one hour ahead.

A single linear model for the whole fleet predicts the change from the previous hour. Its features are derived from
each sensor's own history, so it generalises to sensors not seen in training.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions import stats
from roomtide.functions.times import (
    DAY,
    HOUR,
    trunc_hour,
    hour_of_day,
    timestamp_lit,
    period_index,
    period_start,
)
from roomtide.learning.training import (
    Evaluation,
    daily_fourier_features,
    save_model,
    load_or_fit_model,
    with_features,
)
from roomtide.operators.selection import plausible, filter_time_range
from roomtide.operators.trends import summarise
from roomtide.schemas import READING_ORDER
from roomtide.session import materialize
from roomtide.sources.lake import Lake

MODEL_NAME = "temperature_forecast"
# Prior weight, in days, that shrinks a sensor's mean change at each hour of day towards zero.
_PRIOR_DAYS = 3


def aggregate_sensor_hours(temperatures: DataFrame) -> DataFrame:
    """Compute the mean (``actual``), min, max and last plausible value per sensor and clock hour."""
    closing_value = F.max_by("value", F.struct(*READING_ORDER))
    hourly_df = summarise(
        plausible(temperatures),
        trunc_hour().alias("hour"),
        "sensor_id",
        closing_value=closing_value,
    )
    return hourly_df.select(
        "sensor_id",
        "hour",
        stats.mean().alias("actual"),
        "min_value",
        "max_value",
        "closing_value",
    )


def build_examples(hourly_df: DataFrame) -> DataFrame:
    """Build an example for each :func:`aggregate_sensor_hours` row that has data for the preceding hour.

    Features use earlier hours only. The windows run over hourly aggregates, so partition size is bounded by the
    time span even for the busiest sensor.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour_number")
    same_hour_window = Window.partitionBy("sensor_id", hour_of_day("hour")).orderBy(
        "hour_number"
    )
    prior_days_window = same_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    usual_change = F.sum("change").over(prior_days_window) / (
        F.count("change").over(prior_days_window) + _PRIOR_DAYS
    )

    def lag_one_hour(col_name: str) -> Column:
        is_adjacent = (
            F.lag("hour_number").over(sensor_window) == F.col("hour_number") - 1
        )
        return F.when(is_adjacent, F.lag(col_name).over(sensor_window)).cast("double")

    return (
        hourly_df.withColumn("hour_number", period_index("hour", HOUR))
        .withColumn("previous", lag_one_hour("actual"))
        .withColumn("change", F.col("actual") - F.col("previous"))
        .select(
            "sensor_id",
            "hour",
            "actual",
            "previous",
            "change",
            lag_one_hour("change").alias("previous_change"),
            *[
                lag_one_hour(name).alias(f"previous_{name}")
                for name in ("closing_value", "min_value", "max_value")
            ],
            F.avg("actual")
            .over(sensor_window.rangeBetween(-4, -1))
            .alias("recent_mean"),
            F.avg("actual")
            .over(sensor_window.rangeBetween(-24, -1))
            .alias("daily_mean"),
            usual_change.alias("usual_change"),
        )
        .filter(F.col("previous").isNotNull())
    )


def fit(train_df: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression in a single pass over the examples. Return ``None`` if there are none."""
    if train_df.isEmpty():
        return None
    return LinearRegression(labelCol="change", regParam=0.001, solver="normal").fit(
        _build_features(train_df)
    )


def predict(model: LinearRegressionModel | None, examples_df: DataFrame) -> DataFrame:
    """Add ``predicted``. Without a model, fall back to the previous hour's mean."""
    scored_df = (
        model.transform(_build_features(examples_df))
        if model
        else examples_df.withColumn("prediction", F.lit(0.0))
    )
    predicted = (F.col("previous") + F.col("prediction")).alias("predicted")
    return scored_df.select("sensor_id", "hour", "actual", "previous", predicted)


def backtest(temperatures: DataFrame, lake: Lake, split_at: datetime) -> DataFrame:
    """Train on the hours before ``split_at``, save the model, and forecast the held-out hours."""
    examples_df = materialize(build_examples(aggregate_sensor_hours(temperatures)))
    model = fit(filter_time_range(examples_df, end=split_at, time="hour"))
    forecasts_df = predict(model, filter_time_range(examples_df, split_at, time="hour"))
    rmse_cols = [
        F.sqrt(F.avg((F.col(name) - F.col("actual")) ** 2))
        for name in ("predicted", "previous")
    ]
    save_model(
        lake,
        MODEL_NAME,
        model,
        Evaluation(
            "root_mean_squared_error",
            *forecasts_df.agg(F.count("*"), *rmse_cols).first(),
        ),
    )
    return forecasts_df


def forecast_current_hour(
    temperatures: DataFrame, lake: Lake, as_of: datetime
) -> DataFrame:
    """Forecast the clock hour containing ``as_of`` for each sensor that reported in the previous hour.

    Uses the model saved in the lake, or fits one on all completed hours if there is none.
    """
    start = period_start(as_of, HOUR)
    active_sensors_df = (
        plausible(filter_time_range(temperatures, start - HOUR, start))
        .select("sensor_id")
        .distinct()
    )
    current_hour_df = active_sensors_df.withColumn("hour", timestamp_lit(start))
    history_df = filter_time_range(temperatures, end=start)
    model = load_or_fit_model(
        lake,
        MODEL_NAME,
        LinearRegressionModel,
        lambda: fit(materialize(build_examples(aggregate_sensor_hours(history_df)))),
    )
    # The features only need the last 24 hours, plus the current and previous hour of day on earlier days.
    is_needed = (F.col("timestamp") >= timestamp_lit(start - DAY)) | hour_of_day().isin(
        start.hour, (start - HOUR).hour
    )
    examples_df = build_examples(
        aggregate_sensor_hours(history_df.filter(is_needed)).unionByName(
            current_hour_df, allowMissingColumns=True
        )
    )
    return predict(model, filter_time_range(examples_df, start, time="hour")).drop(
        "actual"
    )


def _build_features(examples_df: DataFrame) -> DataFrame:
    level_cols = (
        "previous_closing_value",
        "previous_min_value",
        "previous_max_value",
        "recent_mean",
        "daily_mean",
    )
    level_offsets = [F.col(name) - F.col("previous") for name in level_cols]
    changes = [F.col("previous_change"), F.col("usual_change")]
    return with_features(
        examples_df,
        [
            *level_offsets,
            *changes,
            *daily_fourier_features(hour_of_day("hour"), harmonics=2),
        ],
    )
