"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.session import apply_defaults, create_work_dir
from roomtide.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager that stores an operator's intermediate tables in a new shared directory, deleted on exit.

    Saved tables survive executor loss, so their upstream shuffle files are cleaned up as soon as they are written.
    """

    def __init__(self, spark: SparkSession):
        self._spark = apply_defaults(spark)
        self._folder = Folder(spark, create_work_dir(spark, "steps"))
        self._saved = 0

    def __enter__(self) -> Self:
        self._freed_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._freed_before)
        self._folder.remove("")

    def save(self, df: DataFrame) -> DataFrame:
        self._saved += 1
        path = self._folder / str(self._saved)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining back to a DataFrame with potentially skewed keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. Emitting the keys as
    aggregates forces Spark to reshuffle the result instead of reusing its existing partitioning.
    """
    grouped = df.groupBy(*[F.col(key).alias(f"_by_{key}") for key in keys])
    return grouped.agg(*[F.max(key).alias(key) for key in keys], *aggregates).drop(
        *[f"_by_{key}" for key in keys]
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus.

    Files of ids compress so well that Spark could otherwise underestimate the table's size and broadcast it.
    """
    return df.hint("merge")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the columns of ``df`` whose lowercased names are not in ``names``, escaping special characters."""
    return [
        df["`" + name.replace("`", "``") + "`"]
        for name in df.columns
        if name.lower() not in names
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and add its fields to ``df``, replacing any columns with the same names."""
    apply_defaults(df.sparkSession)
    fields = F.inline(F.array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)
