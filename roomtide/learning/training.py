"""Shared training utilities: feature assembly, reproducible partitioning, and saving models with their evaluation."""

import logging
import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import create_single_row_df
from roomtide.session import TRAINING_TASKS
from roomtide.sources.lake import Lake, JobRun

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "model string, version int, saved boolean, "
    "metric string, examples bigint, model_value double, baseline_value double"
)


class Evaluation(NamedTuple):
    """Metric values for a model and a naive baseline on held-out examples."""

    metric: str
    examples: int
    model_value: float | None
    baseline_value: float | None


def with_features(df: DataFrame, features: Iterable[Column]) -> DataFrame:
    """Assemble the ``features`` vector column, replacing nulls with 0."""
    feature_cols = {
        f"_feature_{index}": F.zeroifnull(feature.cast("double"))
        for index, feature in enumerate(features)
    }
    return (
        VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        .transform(df.withColumns(feature_cols))
        .drop(*feature_cols)
    )


def daily_fourier_features(hour_of_day: Column, harmonics: int) -> list[Column]:
    """Encode the time of day as sine and cosine terms, so a linear model can fit smooth daily seasonality."""
    angle = hour_of_day * (2 * math.pi / 24)
    return [
        trig_fn(angle * harmonic)
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    ]


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by ``key``. Seeded sampling is reproducible only with fixed partitioning and row order."""
    return df.repartition(TRAINING_TASKS.of(df.sparkSession), key).sortWithinPartitions(
        key
    )


def save_model(
    lake: Lake, name: str, model: Model | None, evaluation: Evaluation
) -> None:
    """Save a model as ``models/<name>/<version>``, then append its evaluation to ``model_reports`` and log it.

    ``model`` is ``None`` when there was too little training data; only the evaluation is recorded in that case.
    """
    run = JobRun(lake, name, has_worked=True)
    version = run.number
    run.end()
    if model is not None:
        model.write().save(lake.folder / f"models/{name}/{version}")
    lake["model_reports"].append(
        create_single_row_df(
            lake.spark, _REPORT_SCHEMA, (name, version, model is not None, *evaluation)
        )
    )
    log.info(
        "%s: %s on %d held-out examples is %s, against a baseline of %s",
        name,
        *evaluation,
    )


def load_or_fit_model(
    lake: Lake, name: str, model_class: type[Model], fit_fn: Callable[[], Model | None]
) -> Model | None:
    """Load the latest saved version of a model. If there is none, fit one and save it for reuse."""
    if lake["model_reports"].exists():
        saved_models_df = (
            lake["model_reports"]
            .read()
            .filter((F.col("model") == name) & F.col("saved"))
        )
        if version := saved_models_df.agg(F.max("version")).first()[0]:
            return model_class.load(lake.folder / f"models/{name}/{version}")
    model = fit_fn()
    save_model(lake, name, model, Evaluation("not_evaluated", 0, None, None))
    return model
