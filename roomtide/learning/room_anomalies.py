"""Compute a multivariate anomaly score for each room-hour from temperature, humidity and motion.

Each room is modelled by a baseline per hour of day and a multivariate Gaussian over the three signals' residuals.
The score increases with the Mahalanobis distance, so a warm hour is less anomalous when the room is occupied and
occupancy usually warms it up. For rooms with little history, the variance is shrunk towards the fleet's.

The model is fitted on plausible values only, but each hour is scored on all reported values.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.times import hour_of_day
from roomtide.model import KINDS
from roomtide.session import materialize
from roomtide.sources.lake import Lake

SIGNALS = tuple(kind.name for kind in KINDS)
SIGNAL_PAIRS = tuple(combinations(SIGNALS, 2))

# Prior weights (pseudo-counts) for shrinking a room's hourly baseline and its variance, respectively.
PRIOR_DAYS = 1
PRIOR_HOURS = 12
# Variance floor that prevents division by zero for a constant signal.
_MIN_VARIANCE = 1e-4


def add_residuals(hourly_df: DataFrame) -> DataFrame:
    """Add each hour's deviation from the baseline estimated from the room's other days.

    ``<signal>_residual`` uses plausible readings only, and ``<signal>_surprise`` uses all readings. The windows run
    over hourly aggregates, so partition size is bounded by the time span even for the busiest room.
    """
    room_window = Window.partitionBy("location")
    same_hour_window = Window.partitionBy("location", hour_of_day("hour"))
    # Fall back to the midpoint of the valid range for a room with no plausible values.
    default_levels = {
        kind.name: F.lit(sum(kind.valid_range) / 2 if kind.numeric else 0.0)
        for kind in KINDS
    }
    room_levels = {
        f"{name}_level": F.coalesce(F.avg(name).over(room_window), default_levels[name])
        for name in SIGNALS
    }
    levels_df = hourly_df.withColumns(room_levels)

    def expected_level(signal: str) -> Column:
        offset = F.col(signal) - F.col(f"{signal}_level")
        other_days_count = F.count(offset).over(
            same_hour_window
        ) - offset.isNotNull().cast("int")
        other_days_sum = F.zeroifnull(
            F.sum(offset).over(same_hour_window)
        ) - F.zeroifnull(offset)
        return F.col(f"{signal}_level") + other_days_sum / (
            other_days_count + PRIOR_DAYS
        )

    return levels_df.withColumns(
        {f"{name}_level": expected_level(name) for name in SIGNALS}
    ).select(
        *hourly_df.columns,
        *[
            (F.col(name) - F.col(f"{name}_level")).alias(f"{name}_residual")
            for name in SIGNALS
        ],
        *[
            (F.col(f"{name}_reported") - F.col(f"{name}_level")).alias(
                f"{name}_surprise"
            )
            for name in SIGNALS
        ],
    )


def fit(residuals_df: DataFrame) -> DataFrame:
    """Estimate each room's standard deviations (``<signal>_spread``) and correlations (``<signal>_<signal>``)."""
    residuals = {name: F.col(f"{name}_residual") for name in SIGNALS}
    fleet_variances = residuals_df.agg(
        *[F.avg(residual**2).alias(name) for name, residual in residuals.items()]
    ).first()

    def sum_or_zero(product: Column) -> Column:
        return F.coalesce(F.sum(product), F.lit(0.0))

    # Adding the prior only to the diagonal keeps every room's correlation matrix invertible.
    sum_squares = {
        name: sum_or_zero(residual**2)
        + PRIOR_HOURS * max(fleet_variances[name] or 0, _MIN_VARIANCE)
        for name, residual in residuals.items()
    }
    return residuals_df.groupBy("location").agg(
        *[
            F.sqrt(sum_squares[name] / (F.count(residuals[name]) + PRIOR_HOURS)).alias(
                f"{name}_spread"
            )
            for name in SIGNALS
        ],
        *[
            (
                sum_or_zero(residuals[a] * residuals[b])
                / F.sqrt(sum_squares[a] * sum_squares[b])
            ).alias(f"{a}_{b}")
            for a, b in SIGNAL_PAIRS
        ],
    )


def score_anomalies(residuals_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute each hour's Mahalanobis ``distance``, its ``score`` on a standard normal scale, and its ``main_signal``.

    An hour with a missing signal is scored on the remaining signals.
    """
    z_scores = {
        name: F.col(f"{name}_surprise") / F.col(f"{name}_spread") for name in SIGNALS
    }
    x, y, z = (F.coalesce(z_scores[name], F.lit(0.0)) for name in SIGNALS)
    xy, xz, yz = (
        F.when(
            z_scores[a].isNotNull() & z_scores[b].isNotNull(), F.col(f"{a}_{b}")
        ).otherwise(0.0)
        for a, b in SIGNAL_PAIRS
    )
    # Evaluate the quadratic form of the inverse 3 x 3 correlation matrix using cofactors.
    determinant = 1 + 2 * xy * xz * yz - xy**2 - xz**2 - yz**2
    diagonal_terms = x**2 * (1 - yz**2) + y**2 * (1 - xz**2) + z**2 * (1 - xy**2)
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    degrees_of_freedom = sum(z_scores[name].isNotNull().cast("int") for name in SIGNALS)
    # The Wilson-Hilferty transformation makes chi-squared values with different degrees of freedom comparable.
    variance = 2 / (9 * degrees_of_freedom)
    normal_score = (
        F.cbrt(F.col("distance") ** 2 / degrees_of_freedom) - 1 + variance
    ) / F.sqrt(variance)
    reported_cols = [F.col(f"{name}_reported").alias(name) for name in SIGNALS]
    magnitudes = [
        F.struct(F.abs(z_scores[name]).alias("size"), F.lit(name).alias("signal"))
        for name in SIGNALS
    ]
    return (
        residuals_df.join(models_df, "location")
        .withColumn(
            "distance", F.sqrt((diagonal_terms + 2 * cross_terms) / determinant)
        )
        .withColumns(
            {"score": normal_score, "main_signal": F.greatest(*magnitudes)["signal"]}
        )
        .select(
            "location",
            "hour",
            *reported_cols,
            "implausible_readings",
            "distance",
            "score",
            "main_signal",
        )
    )


def fit_and_score(hourly_df: DataFrame, lake: Lake) -> DataFrame:
    """Fit a model per room on ``aggregate_room_hours`` output, publish ``room_models``, and score the same hours."""
    residuals_df = materialize(add_residuals(hourly_df))
    return score_anomalies(residuals_df, lake.publish("room_models", fit(residuals_df)))
