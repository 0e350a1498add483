"""Readers that load the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide import schemas
from roomtide.functions.columns import union_all
from roomtide.model import KINDS, SensorKind
from roomtide.session import tune_shuffle_partitions, repartition_small_scan
from roomtide.sources.lake import Lake
from roomtide.sources.table import LOAD_COLUMN, Table

# Reader options for JSON and CSV files.
TEXT_OPTIONS = {"timeZone": "UTC", "header": "true"}

_KIND_BY_TABLE = {kind.table: kind for kind in KINDS}


class TableError(RuntimeError):
    """Raised when a table is missing, unreadable or does not match its declared schema."""


class Dataset:
    """The input tables in a directory, read from ``<name>.parquet`` exports with a fallback to lake tables.

    This lets every report run unchanged on either an export or the output of the ingest jobs. The session's shuffle
    partition count scales up with the total size of the opened tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.lake = Lake(spark, data_dir)
        self._opened_bytes: dict[str, int] = {}

    def __contains__(self, name: str) -> bool:
        return (
            self._is_exported(name)
            or self.lake["readings" if name in _KIND_BY_TABLE else name].exists()
        )

    def __getitem__(self, name: str) -> DataFrame:
        if self._is_exported(name):
            self._make_room_for(f"{name}.parquet")
            df = read_table(self.spark, self.location(name), name)
            return repartition_small_scan(df) if "payload" in df.columns else df
        self._make_room_for("readings" if name in _KIND_BY_TABLE else name)
        return read_lake_table(self.lake, name)

    def location(self, name: str) -> str:
        return self.lake.folder / f"{name}.parquet"

    def readings(self, *kinds: SensorKind) -> DataFrame:
        """Return the readings for ``kinds`` (default: all) as one DataFrame. Lake reads keep the ``month`` column."""
        kinds = kinds or KINDS
        if not any(self._is_exported(kind.table) for kind in kinds):
            self._make_room_for("readings")
            return (
                self.lake["readings"]
                .read()
                .filter(F.col("sensor_type").isin([kind.name for kind in kinds]))
            )
        return union_all(to_readings(self[kind.table], kind) for kind in kinds)

    def store(self, *kinds: SensorKind) -> DataFrame | Table:
        """Return :meth:`readings` if exported, else the lake's full readings table, which allows incremental reads."""
        has_export = any(self._is_exported(kind.table) for kind in kinds or KINDS)
        return self.readings(*kinds) if has_export else self.lake["readings"]

    def sql(self, query: str) -> DataFrame:
        """Register the available tables as temporary views and run a Spark SQL query."""
        for name in schemas.TABLE_SCHEMAS:
            if name in self:
                self[name].createOrReplaceTempView(name)
        return self.spark.sql(query)

    def verify(self, name: str) -> None:
        """Raise :class:`TableError` unless the table is readable and has its declared columns and types."""
        try:
            df = (
                self.spark.read.parquet(self.location(name))
                if self._is_exported(name)
                else self[name]
            )
            df.take(1)
        except Exception as error:
            raise TableError(f"Table {name} is missing or unreadable") from error
        actual_types = {
            column: dtype.removesuffix("_ntz") for column, dtype in df.dtypes
        }
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
            for field in StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise TableError(
                f"Table {name} differs from its declared schema: {'; '.join(mismatches)}"
            )

    def _is_exported(self, name: str) -> bool:
        return self.lake.folder.exists(f"{name}.parquet")

    def _make_room_for(self, path: str) -> None:
        if path not in self._opened_bytes and self.lake.folder.exists(path):
            # Exclude the lake's staging directories, as concurrent writers may rename them at any time.
            data_paths = (
                [path]
                if path.endswith(".parquet")
                else self.lake.folder.glob(f"{path}/{LOAD_COLUMN}=*")
            )
            self._opened_bytes[path] = sum(map(self.lake.folder.size, data_paths))
            tune_shuffle_partitions(self.spark, sum(self._opened_bytes.values()))


def read_lake_table(lake: Lake, name: str) -> DataFrame:
    """Read table ``name`` from the lake, selecting only the columns in its declared schema."""
    if kind := _KIND_BY_TABLE.get(name):
        df = lake["readings"].read().filter(F.col("sensor_type") == kind.name)
    else:
        df = lake[name].read()
    return df.select(*StructType.fromDDL(schemas.TABLE_SCHEMAS[name]).names)


def read_table(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` with the schema of table ``name``. Timestamps without a time zone are read as UTC."""
    return (
        spark.read.schema(schemas.TABLE_SCHEMAS[name])
        .options(**TEXT_OPTIONS)
        .format(file_format)
        .load(path)
    )


def to_readings(df: DataFrame, kind: SensorKind, *extra_cols: str) -> DataFrame:
    """Convert one sensor kind's table to the common readings schema, keeping any ``extra_cols``."""
    missing_cols = (
        {"detected": "boolean"} if kind.numeric else {"value": schemas.VALUE_TYPE}
    )
    null_cols = {
        name: F.lit(None).cast(data_type) for name, data_type in missing_cols.items()
    }
    return df.withColumns({"sensor_type": F.lit(kind.name), **null_cols}).select(
        *schemas.READING_COLUMNS, *extra_cols
    )
