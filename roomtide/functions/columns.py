"""Helpers for building column expressions and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(number: ColumnLike) -> Column:
    """Return false for infinities and for NaN, which Spark treats as greater than any other number."""
    return F.abs(number) < float("inf")


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, or null if none matches."""
    (condition, value), *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, F.when(condition, value)
    )


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive ``columns`` in a generator so that downstream filters do not recompute them.

    Spark pushes a filter through a plain projection by inlining its expressions, but not through a generator.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def create_single_row_df(
    spark: SparkSession, schema: StructType | str, values: Sequence[object]
) -> DataFrame:
    """Create a single-row DataFrame from literals. Unlike ``createDataFrame``, reading it needs no Python worker."""
    field_values = zip(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        values,
        strict=True,
    )
    literals = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for field, value in field_values
    ]
    return spark.range(1, numPartitions=1).select(*literals)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_single_row_df(spark, schema, [None] * len(schema)).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality. Supports inner, left outer, left semi and left anti joins."""
    aliases = {key: f"_other_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())
