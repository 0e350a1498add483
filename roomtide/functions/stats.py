"""Statistics computed from exact integer sums.

Values have two decimal places, so they are summed as integer hundredths ("cents"). These sums can be merged in
any order without rounding error. As a result, statistics are independent of partitioning, late readings can be
merged into a stored summary, and ties, such as a mean of exactly 21.005, round correctly.

A *summary* is a row containing :data:`SUM_COLUMNS`. Functions below that take no column argument read from one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions.columns import ColumnLike, as_column

SUM_COLUMNS = ("reading_count", "cents_sum", "squares_high", "squares_low")
METRIC_TYPE = "decimal(10,2)"

# Squares are split at this bit into high and low parts that are summed separately. This is much faster than a wide
# decimal, and neither sum overflows for groups of fewer than 70 trillion readings.
_SPLIT_BITS = 17
# Maximum reading count for which products of a summary's sums fit in a bigint.
_SMALL_COUNT_THRESHOLD = 30_000
_WIDE_INTEGER_TYPE = "decimal(38,0)"


def to_cents(value: ColumnLike = "value") -> Column:
    return F.rint(as_column(value).cast("double") * 100).cast("bigint")


def sum_terms(value_cents: Column) -> dict[str, Column]:
    """Return a single value's contribution to each of :data:`SUM_COLUMNS`."""
    square = value_cents * value_cents
    square_parts = (
        F.shiftright(square, _SPLIT_BITS),
        square.bitwiseAND(2**_SPLIT_BITS - 1),
    )
    return dict(zip(SUM_COLUMNS, (F.lit(1), value_cents, *square_parts), strict=True))


def moment_aggregates(value: ColumnLike = "value") -> list[Column]:
    """Return aggregate expressions for a group's summary, minimum and maximum. Catalyst prunes unused ones."""
    sums = [
        F.sum(term).alias(name) for name, term in sum_terms(to_cents(value)).items()
    ]
    return [*sums, F.min(value).alias("min_value"), F.max(value).alias("max_value")]


def merge_moment_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial results of :func:`moment_aggregates`."""
    sums = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    return [
        *sums,
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def mean(
    total: ColumnLike = "cents_sum", count: ColumnLike = "reading_count"
) -> Column:
    """Return the mean in the original units, or null if there are no readings."""
    return F.try_divide(total, as_column(count) * 100.0)


def std_dev() -> Column:
    """Return the sample standard deviation, which is 0 for a single reading or identical readings."""
    return _std_dev_cents() / 100


def rounded_mean(factor: int = 1) -> Column:
    """Return the mean multiplied by ``factor``, rounded half away from zero to two decimal places."""
    total = F.col("cents_sum") * factor
    count = F.col("reading_count")
    magnitude = F.call_function("div", 2 * F.abs(total) + count, 2 * count)
    return _from_cents(F.when(total < 0, -magnitude).otherwise(magnitude))


def rounded_std_dev() -> Column:
    """Return :func:`std_dev` rounded half away from zero to two decimal places."""
    return _from_cents(F.floor(_std_dev_cents() + 0.5))


def is_outlier(value_cents: Column, z_threshold: int) -> Column:
    """Check whether a value is strictly more than ``z_threshold`` sample standard deviations from the mean.

    Both sides of the inequality are squared and rearranged to avoid division. The comparison uses doubles,
    falling back to exact 38-digit integers for near ties.
    """
    count, total, sum_squares = _cast_sums("double")
    scaled_diff = F.col("reading_count") * value_cents - F.col("cents_sum")
    excess = (count - 1) * scaled_diff * scaled_diff - z_threshold**2 * count * (
        count * sum_squares - total * total
    )
    is_near_tie = F.abs(excess) <= 1e-13 * z_threshold**2 * count * count * sum_squares

    exact_diff = scaled_diff.cast(_WIDE_INTEGER_TYPE)
    exact_distance = F.try_multiply(exact_diff * exact_diff, F.col("reading_count") - 1)
    exact_limit = F.try_multiply(
        _variance_numerator(_WIDE_INTEGER_TYPE), F.col("reading_count") * z_threshold**2
    )
    return (scaled_diff != 0) & F.coalesce(
        F.when(is_near_tie, exact_distance > exact_limit), excess > 0
    )


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is not positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator).otherwise(0.0)


def percentage(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    return safe_divide(as_column(numerator) * 100.0, denominator)


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def round_half_even(value: Column, tolerance: float = 1e-9) -> Column:
    """Round a double half to even at two decimal places, treating values within ``tolerance`` of a tie as ties."""
    midpoint = F.floor(value * 100) + 0.5
    return (
        F.rint(
            F.when(F.abs(value - midpoint / 100) <= tolerance, midpoint).otherwise(
                value * 100
            )
        )
        / 100
    )


def _cast_sums(data_type: str) -> tuple[Column, Column, Column]:
    """Return the count, sum and sum of squares as ``data_type``."""
    count, total, squares_high, squares_low = (
        F.col(name).cast(data_type) for name in SUM_COLUMNS
    )
    return count, total, squares_high * 2**_SPLIT_BITS + squares_low


def _variance_numerator(data_type: str) -> Column:
    """Return the count multiplied by the sum of squared deviations from the mean."""
    count, total, sum_squares = _cast_sums(data_type)
    return count * sum_squares - total * total


def _std_dev_cents() -> Column:
    count = F.col("reading_count").cast("double")
    from_bigint, from_decimal = (
        _variance_numerator(data_type).cast("double")
        for data_type in ("bigint", _WIDE_INTEGER_TYPE)
    )
    numerator = F.when(count <= _SMALL_COUNT_THRESHOLD, from_bigint).otherwise(
        from_decimal
    )
    return F.when(count > 1, F.sqrt(numerator / (count * (count - 1)))).otherwise(0.0)


def _from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(
        METRIC_TYPE
    )
