"""Predictive maintenance: predict which sensors will fail a technician's inspection.

A random forest is trained on past inspections, with sensor symptoms as features: missing data, error codes, stuck
values, jumps, and an abnormal level, spread or trend. Symptoms are normalised by the sensor kind's valid range, so
temperature and humidity sensors share one model.
"""

from datetime import datetime
from functools import partial

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true
from roomtide.functions.kinds import limits_by_kind
from roomtide.functions.times import HOUR, trunc_hour, shift_timestamp
from roomtide.learning.training import (
    Evaluation,
    repartition_deterministically,
    save_model,
    load_or_fit_model,
    with_features,
)
from roomtide.model import CLIMATE, Kinds
from roomtide.operators.asof import asof_join
from roomtide.operators.selection import (
    drop_null_sensor_ids,
    get_latest_records,
    filter_time_range,
)
from roomtide.operators.series import build_sensor_series
from roomtide.session import materialize
from roomtide.sources.lake import Lake

MODEL_NAME = "sensor_faults"
# Fractions of the valid range's width: how far out of range an error code lies, and the step size that counts as a jump.
ERROR_CODE_MARGIN = 0.35
JUMP_THRESHOLD = 0.04


def build_health_history(readings: DataFrame, kinds: Kinds = CLIMATE) -> DataFrame:
    """Compute cumulative symptoms for each sensor and hour with readings. ``timestamp`` is the end of the hour."""
    low, high = limits_by_kind(lambda kind: kind.valid_range, kinds)
    normalised_value = (F.col("value").cast("double") - low) / (high - low)
    is_error_code = ~normalised_value.between(-ERROR_CODE_MARGIN, 1 + ERROR_CODE_MARGIN)
    step_size = F.when(
        F.col("timestamp") > F.col("previous_at"),
        F.abs(F.col("value") - F.col("previous_value")).cast("double") / (high - low),
    )
    hourly_df = (
        build_sensor_series(readings)
        .with_previous(previous_at="timestamp", previous_value="value")
        .groupBy("sensor_id", shift_timestamp(trunc_hour(), HOUR).alias("hour_end"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_error_code).alias("codes"),
            F.count(step_size).alias("steps"),
            F.count_if(step_size == 0).alias("flat_steps"),
            F.avg((step_size > JUMP_THRESHOLD).cast("int")).alias("jumpiness"),
            F.avg(F.when(~is_error_code, normalised_value)).alias("level"),
        )
    )
    cumulative_window = (
        Window.partitionBy("sensor_id")
        .orderBy("hour_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    mean_level = F.avg("level").over(cumulative_window)

    def cumulative_ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(
            F.sum(numerator).over(cumulative_window),
            F.sum(denominator).over(cumulative_window),
        )

    symptoms = F.struct(
        cumulative_ratio("codes", "readings").alias("code_share"),
        cumulative_ratio("flat_steps", "steps").alias("flat_share"),
        F.avg("jumpiness").over(cumulative_window).alias("jumpiness"),
        F.abs(mean_level - 0.5).alias("off_centre"),
        F.stddev_pop("level").over(cumulative_window).alias("spread"),
        F.abs(
            F.avg("level").over(cumulative_window.rowsBetween(-5, 0)) - mean_level
        ).alias("drift"),
        F.abs(F.avg("level").over(cumulative_window.rowsBetween(-2, 0)) - 0.5).alias(
            "lately_off_centre"
        ),
    )
    return hourly_df.select(
        "sensor_id", F.col("hour_end").alias("timestamp"), symptoms.alias("symptoms")
    )


def examples(inspections: DataFrame, history: DataFrame) -> DataFrame:
    """Join each inspection to its sensor's ``symptoms`` as of the last complete hour, or null if there are none."""
    inspections_df = drop_null_sensor_ids(inspections).withColumnsRenamed(
        {"inspection_id": "id", "inspected_at": "timestamp"}
    )
    return asof_join(
        inspections_df, history.withColumn("id", F.lit(0)), "sensor_id"
    ).select(
        F.col("id").alias("inspection_id"),
        "sensor_id",
        "timestamp",
        "faulty",
        "match.symptoms",
    )


def fit(train_df: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a random forest on the labelled inspections. Return ``None`` unless both classes are present."""
    labelled_df, _, has_both_classes = _label_inspections(train_df)
    if not has_both_classes:
        return None
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=5, minInstancesPerNode=2, seed=1
    )
    return classifier.fit(
        _build_features(repartition_deterministically(labelled_df, "inspection_id"))
    )


def predict(
    model: RandomForestClassificationModel | None, symptoms_df: DataFrame
) -> DataFrame:
    """Add ``fault_score`` based on the ``symptoms`` column. Without a model, every row scores 0.5."""
    if model is None:
        return symptoms_df.withColumn("fault_score", F.lit(0.5))
    fault_score = vector_to_array("probability")[1].alias("fault_score")
    return model.transform(_build_features(symptoms_df)).select(
        *symptoms_df.columns, fault_score
    )


def backtest(
    inspections: DataFrame, readings: DataFrame, lake: Lake, split_at: datetime
) -> DataFrame:
    """Train on the inspections before ``split_at``, save the model, and score the held-out inspections."""
    examples_df = materialize(
        examples(inspections, _health_history_since(readings, inspections))
    )
    model = fit(filter_time_range(examples_df, end=split_at))
    scores_df = predict(model, filter_time_range(examples_df, split_at)).drop(
        "timestamp", "symptoms"
    )
    labelled_df, labelled_count, has_both_classes = _label_inspections(scores_df)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="fault_score").evaluate(
            labelled_df
        )
        if has_both_classes
        else None
    )
    save_model(
        lake, MODEL_NAME, model, Evaluation("area_under_roc", labelled_count, auc, 0.5)
    )
    return scores_df


def score_fleet(
    inspections: DataFrame, readings: DataFrame, sensors: DataFrame, lake: Lake
) -> DataFrame:
    """Return each registered climate sensor's ``fault_score`` and symptoms as of its latest reading.

    Sensors flagged ``never_reported`` have null for all other symptoms. Uses the model saved in the lake, or fits
    one on all inspections if there is none.
    """
    history = _health_history_since(readings, inspections)
    build_examples = partial(examples, inspections, history)
    model = load_or_fit_model(
        lake,
        MODEL_NAME,
        RandomForestClassificationModel,
        lambda: fit(materialize(build_examples())),
    )
    never_reported = F.col("symptoms").isNull()
    fleet_df = sensors.join(
        get_latest_records(history, ["sensor_id"], ["timestamp"]), "sensor_id", "left"
    )
    scored_df = predict(
        model,
        fleet_df.filter(
            F.col("type").isin([kind.name for kind in CLIMATE]) | ~never_reported
        ),
    )
    symptom_cols = never_reported.alias("never_reported"), "symptoms.*"
    return scored_df.select(
        "sensor_id", "location", "status", "fault_score", *symptom_cols
    )


def _health_history_since(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return :func:`build_health_history` without the rows already superseded at the first inspection."""
    first_inspected_at = inspections.agg(F.min("inspected_at")).scalar()
    is_outdated = (
        F.lead("timestamp").over(Window.partitionBy("sensor_id").orderBy("timestamp"))
        <= first_inspected_at
    )
    history = build_health_history(readings)
    return materialize(
        history.withColumn("outdated", is_true(is_outdated))
        .filter(~F.col("outdated"))
        .drop("outdated")
    )


def _label_inspections(inspections: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the inspections with a non-null ``faulty`` as ``label``, their count, and whether both classes occur."""
    labelled_df = inspections.dropna(subset="faulty").withColumn(
        "label", F.col("faulty").cast("double")
    )
    labelled_count, faulty_count = labelled_df.agg(
        F.count("*"), F.count_if("faulty")
    ).first()
    return labelled_df, labelled_count, 0 < faulty_count < labelled_count


def _build_features(symptoms_df: DataFrame) -> DataFrame:
    symptom_cols = [
        F.col("symptoms")[name]
        for name in symptoms_df.schema["symptoms"].dataType.names
    ]
    return with_features(symptoms_df, [*symptom_cols, F.col("symptoms").isNull()])
