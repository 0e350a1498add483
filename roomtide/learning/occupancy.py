"""Predict whether a motion sensor will detect occupancy in the coming hour.

A logistic regression uses the sensor's historical occupancy rates, its state in the previous hour, and the time of day.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomtide.functions.times import (
    HOUR,
    trunc_day,
    trunc_hour,
    hour_of_day,
    timestamp_lit,
    period_start,
    shift_timestamp,
)
from roomtide.learning.training import (
    Evaluation,
    daily_fourier_features,
    save_model,
    load_or_fit_model,
    with_features,
)
from roomtide.model import MOTION
from roomtide.operators.selection import drop_null_sensor_ids, filter_time_range
from roomtide.session import materialize
from roomtide.sources.lake import Lake

MODEL = "occupancy"
# Prior weight, in hours, that shrinks each occupancy rate towards the next coarser rate.
_PRIOR_HOURS = 2
_DAYPART_HOURS = 3


def aggregate_sensor_hours(motion: DataFrame) -> DataFrame:
    """Aggregate events per sensor and clock hour, flagging whether any was a detection and whether the last one was."""
    last_detected_at = F.max(F.when(F.col("detected"), F.col("timestamp")))
    return (
        drop_null_sensor_ids(motion)
        .groupBy("sensor_id", trunc_hour().alias("hour"))
        .agg(
            F.bool_or("detected").alias("occupied"),
            last_detected_at.eqNullSafe(F.max("timestamp")).alias("ended_occupied"),
        )
    )


def build_examples(hourly_df: DataFrame) -> DataFrame:
    """Build an example for each :func:`aggregate_sensor_hours` row, with ``occupied`` as the label.

    Features use earlier hours only. The windows run over hourly aggregates, so partition size is bounded by the
    time span even for the busiest sensor.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")

    def occupancy_rate(window: WindowSpec, prior_rate: Column) -> Column:
        history_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return _smoothed_occupancy_rate(
            F.count_if("occupied").over(history_window),
            F.count("*").over(history_window),
            prior_rate,
        )

    def time_of_day_window(time_of_day: Column) -> WindowSpec:
        return Window.partitionBy("sensor_id", time_of_day).orderBy("hour")

    def lag_one_hour(col_name: str) -> Column:
        return F.when(
            F.lag("hour").over(sensor_window) == shift_timestamp("hour", -HOUR),
            F.lag(col_name).over(sensor_window),
        )

    return (
        hourly_df.withColumns(
            {
                "was_occupied": lag_one_hour("occupied"),
                "still_occupied": lag_one_hour("ended_occupied"),
                "overall_habit": occupancy_rate(sensor_window, F.lit(0.5)),
            }
        )
        .withColumn(
            "daypart_habit",
            occupancy_rate(time_of_day_window(_daypart()), F.col("overall_habit")),
        )
        .withColumn(
            "hourly_habit",
            occupancy_rate(
                time_of_day_window(hour_of_day("hour")), F.col("daypart_habit")
            ),
        )
        .drop("ended_occupied")
    )


def fit(train_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the examples. Return ``None`` unless both classes are present."""
    if _mean_occupancy_rate(train_df) in (None, 0, 1):
        return None
    labelled_df = _build_features(train_df).withColumn("label", _label())
    return LogisticRegression(
        regParam=0.005, maxIter=25, tol=1e-4, probabilityCol="chances"
    ).fit(labelled_df)


def predict(model: LogisticRegressionModel | None, examples_df: DataFrame) -> DataFrame:
    """Add ``probability``. Without a model, fall back to the sensor's occupancy rate for that hour of day."""
    if model is None:
        scored_df = examples_df.withColumn("probability", F.col("hourly_habit"))
    else:
        scored_df = model.transform(_build_features(examples_df)).withColumn(
            "probability", vector_to_array("chances")[1]
        )
    return scored_df.select("sensor_id", "hour", "occupied", "probability")


def backtest(motion: DataFrame, lake: Lake, split_at: datetime) -> DataFrame:
    """Train on the hours before ``split_at``, save the model, and predict the held-out hours."""
    examples_df = materialize(build_examples(aggregate_sensor_hours(motion)))
    train_df = filter_time_range(examples_df, end=split_at, time="hour")
    model = fit(train_df)
    predictions_df = predict(
        model, filter_time_range(examples_df, split_at, time="hour")
    )
    mse_cols = [
        F.avg((prediction - _label()) ** 2)
        for prediction in (F.col("probability"), F.lit(_mean_occupancy_rate(train_df)))
    ]
    save_model(
        lake,
        MODEL,
        model,
        Evaluation(
            "mean_squared_error", *predictions_df.agg(F.count("*"), *mse_cols).first()
        ),
    )
    return predictions_df


def predict_current_hour(
    motion: DataFrame, sensors: DataFrame, lake: Lake, as_of: datetime
) -> DataFrame:
    """Predict occupancy in the clock hour containing ``as_of`` for each sensor registered for or reporting motion.

    Uses the model saved in the lake, or fits one on all completed hours if there is none. Features for this one
    hour need only a single aggregation instead of the window functions in :func:`build_examples`.
    """
    start = period_start(as_of, HOUR)
    history_df = aggregate_sensor_hours(filter_time_range(motion, end=start))
    model = load_or_fit_model(
        lake,
        MODEL,
        LogisticRegressionModel,
        lambda: fit(materialize(build_examples(history_df))),
    )

    def occupancy_rate(condition: Column, prior_rate: Column) -> Column:
        occupied = F.when(condition, F.col("occupied"))
        return _smoothed_occupancy_rate(
            F.count_if(occupied), F.count(occupied), prior_rate
        )

    overall_rate = occupancy_rate(F.lit(True), F.lit(0.5))
    daypart_rate = occupancy_rate(
        _daypart() == start.hour // _DAYPART_HOURS, overall_rate
    )
    is_previous_hour = F.col("hour") == timestamp_lit(start - HOUR)
    registered_df = sensors.filter(F.col("type") == MOTION.name).select("sensor_id")
    features_df = (
        history_df.unionByName(registered_df, allowMissingColumns=True)
        .groupBy("sensor_id")
        .agg(
            F.max(F.when(is_previous_hour, F.col("occupied"))).alias("was_occupied"),
            F.max(F.when(is_previous_hour, F.col("ended_occupied"))).alias(
                "still_occupied"
            ),
            overall_rate.alias("overall_habit"),
            daypart_rate.alias("daypart_habit"),
            occupancy_rate(hour_of_day("hour") == start.hour, daypart_rate).alias(
                "hourly_habit"
            ),
        )
    )
    return predict(
        model,
        features_df.withColumns(
            {"hour": timestamp_lit(start), "occupied": F.lit(None)}
        ),
    ).drop("occupied")


def _smoothed_occupancy_rate(
    occupied_hours: Column, total_hours: Column, prior_rate: Column
) -> Column:
    return (occupied_hours + _PRIOR_HOURS * prior_rate) / (total_hours + _PRIOR_HOURS)


def _daypart() -> Column:
    return F.floor(hour_of_day("hour") / _DAYPART_HOURS)


def _label() -> Column:
    return F.col("occupied").cast("double")


def _mean_occupancy_rate(examples_df: DataFrame) -> float | None:
    return examples_df.agg(F.avg(_label())).first()[0]


def _build_features(examples_df: DataFrame) -> DataFrame:
    log_odds = [
        F.log(F.col(name) / (1 - F.col(name)))
        for name in ("overall_habit", "daypart_habit", "hourly_habit")
    ]
    # Encode true as 1 and false as -1, reserving 0 for an hour without events.
    lag_features = [
        F.col(name).cast("int") * 2 - 1 for name in ("was_occupied", "still_occupied")
    ]
    is_weekend = F.weekday(trunc_day("hour")) >= 5
    return with_features(
        examples_df,
        [
            *log_odds,
            *lag_features,
            is_weekend,
            *daily_fourier_features(hour_of_day("hour"), harmonics=4),
        ],
    )
