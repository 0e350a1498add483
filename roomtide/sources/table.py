"""Parquet tables with one directory per write.

Spark writes to a hidden staging directory, which is then committed to the table with a single rename::

    readings/load=monday.00000000/sensor_type=motion/month=2025-01/part-....parquet
    readings/load=rewrite@00000001/sensor_type=motion/month=2025-01/part-....parquet
    readings/load=rewrite@00000001/_rewrite.json

An append's directory is named after its micro-batch or batch load, which makes retries idempotent. Appends share no
state, so any number of jobs can append concurrently. A rewrite includes a manifest of the directories it supersedes.
Only directories in the snapshot that its job read are listed, so concurrent appends are preserved. Rewrites use
optimistic concurrency control: if two target the same version number, the second to commit fails.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.functions.columns import create_empty_df
from roomtide.sources.files import Folder

LOAD_COLUMN = "load"
# Number of previous versions retained for in-flight readers when a stream rewrites a table in every micro-batch.
SPARE_REWRITES = 100

_REWRITE_PREFIX = f"{LOAD_COLUMN}=rewrite@"
_REWRITE_MANIFEST = "_rewrite.json"
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"

# Partition column values, as strings.
Partition = tuple[str, ...]


class ConcurrentRewriteError(RuntimeError):
    """Raised when another job has rewritten a table since this job read it."""


class Load(NamedTuple):
    """Idempotency key for a writer's numbered load, such as a micro-batch. A table commits each load only once."""

    writer: str
    number: int = 0

    @property
    def folder(self) -> str:
        return f"{LOAD_COLUMN}={quote(self.writer, safe='').replace('%', '~')}.{self.number:08d}"


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table: its load directories and the manifest of its latest rewrite, if any."""

    folders: frozenset[str] = frozenset()
    number: int = -1
    schema: StructType | None = None
    superseded: frozenset[str] = frozenset()
    load: Load | None = None

    @property
    def appended(self) -> frozenset[str]:
        return frozenset(
            folder for folder in self.folders if not folder.startswith(_REWRITE_PREFIX)
        )


class Table:
    """A table stored as ``file_format`` files under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self.folder = Folder(spark, path)
        self._format = file_format
        self._schema: StructType | None = None
        self._written_here: set[str] = set()
        self._spare: deque[list[str]] = deque()

    def exists(self) -> bool:
        return self._schema is not None or self.snapshot().schema is not None

    def has(self, load: Load | None) -> bool:
        """Return whether ``load`` has already been appended."""
        return load is not None and self.folder.exists(load.folder)

    def snapshot(self) -> Snapshot:
        folders = frozenset(self.folder.glob(f"{LOAD_COLUMN}=*"))
        latest = max(
            (folder for folder in folders if folder.startswith(_REWRITE_PREFIX)),
            default=None,
        )
        if latest is None:
            return Snapshot()
        manifest = json.loads(self.folder.read_text(f"{latest}/{_REWRITE_MANIFEST}"))
        self._schema = StructType.fromJson(manifest["schema"])
        load = manifest["load"] and Load(*manifest["load"])
        return Snapshot(
            folders,
            int(latest.removeprefix(_REWRITE_PREFIX)),
            self._schema,
            frozenset(manifest["superseded"]),
            load,
        )

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        of: Snapshot | None = None,
        skip: Collection[str] = (),
    ) -> DataFrame:
        """Read the table or ``partitions`` at snapshot ``of`` (default: latest), omitting the ``skip`` directories."""
        of = of or self.snapshot()
        return self._scan(of, partitions, skip).select(*of.schema.names)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        string_cols = [F.col(name).cast("string") for name in self.partition_by]
        return {
            tuple(row)
            for row in df.select(*self.partition_by)
            .distinct()
            .select(*string_cols)
            .collect()
        }

    def partition_sizes(self, of: Snapshot | None = None) -> DataFrame:
        """Return the exact ``row_count``, ``size_bytes`` and ``file_count`` of each partition."""
        df = self._scan(of or self.snapshot())
        file_stats_df = df.groupBy(
            *self.partition_by, "_metadata.file_name", "_metadata.file_size"
        ).count()
        return file_stats_df.groupBy(*self.partition_by).agg(
            F.sum("count").alias("row_count"),
            F.sum("file_size").alias("size_bytes"),
            F.count("*").alias("file_count"),
        )

    def create(self, schema: StructType | str) -> "Table":
        """Create an empty table with ``schema`` if the table does not exist."""
        if not self.exists():
            with suppress(ConcurrentRewriteError):
                self._switch(
                    _new_staging_name(),
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                    Snapshot(),
                )
        return self

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append ``df`` to the table, unless ``load`` has already been committed."""
        if self.has(load):
            return
        if self.create(df.schema).exists() and dict(df.dtypes) != _column_types(
            self._schema
        ):
            raise ValueError(
                f"{df.schema.simpleString()} does not fit the table at {self.folder.path}"
            )
        with suppress(FileExistsError):
            self._commit(self._write(df), (load or Load(uuid.uuid4().hex)).folder)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        of: Snapshot | None = None,
        load: Load | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite ``partitions``, or the whole table, with ``df``, unless ``load`` was the last load to rewrite it.

        If ``df`` is derived from this table, pass the snapshot it was read from as ``of``. ``verify`` is called on the
        staged data before it becomes visible to readers, and can abort the commit by raising.
        """
        of = of or self.snapshot()
        if load is not None and load == of.load:
            return
        staging_dir = self._write(df)
        if verify:
            verify(
                self.spark.read.schema(df.schema).load(
                    self.folder / staging_dir, self._format
                )
            )
        superseded = of.folders
        if partitions is not None:
            leaf_dirs = (
                leaf
                for values in partitions
                for leaf in self.folder.glob(f"{LOAD_COLUMN}=*/{self._path_of(values)}")
            )
            superseded = {
                leaf for leaf in leaf_dirs if _get_load_dir(leaf) in of.folders
            }
        self._switch(staging_dir, df.schema, of, superseded - of.superseded, load)

    def update(
        self, transform: Callable[[DataFrame], DataFrame], load: Load | None = None
    ) -> None:
        """Apply ``transform`` to the table and overwrite it with the result, retrying on a concurrent rewrite."""
        while True:
            with suppress(ConcurrentRewriteError):
                snapshot = self.snapshot()
                return self.replace(
                    transform(self.read(of=snapshot)), of=snapshot, load=load
                )

    def vacuum(self, retained_rewrites: int = 0) -> None:
        """Delete directories that this instance wrote and later superseded. Those from other runs are never deleted."""
        while len(self._spare) > retained_rewrites:
            for folder in self._spare.popleft():
                self.folder.remove(folder)

    def unused_folders(self) -> list[str]:
        """List relative paths of superseded and orphaned staging directories. Delete only while the table is idle."""
        return [
            *filter(self.folder.exists, sorted(self.snapshot().superseded)),
            *self.folder.glob("_drafts/*"),
        ]

    def _scan(
        self,
        of: Snapshot,
        partitions: Collection[Partition] | None = None,
        skip: Collection[str] = (),
    ) -> DataFrame:
        if of.schema is None:
            raise FileNotFoundError(f"There is no table at {self.folder.path}")
        paths = [
            self.folder / name
            for name in sorted(of.folders.difference(of.superseded, skip))
        ]
        if not paths:
            return create_empty_df(self.spark, of.schema)
        reader = self.spark.read.schema(
            StructType([*of.schema]).add(LOAD_COLUMN, "string")
        )
        df = reader.option("basePath", self.folder.path).load(paths, self._format)
        if superseded_partitions := [
            folder for folder in of.superseded if "/" in folder
        ]:
            df = df.filter(~_build_partition_filter(superseded_partitions))
        return (
            df
            if partitions is None
            else df.filter(
                _build_partition_filter(
                    [self._path_of(values) for values in partitions]
                )
            )
        )

    def _path_of(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition, strict=True)
        )

    def _write(self, df: DataFrame) -> str:
        staging_dir = _new_staging_name()
        # Timestamps and IDs make up most of a table and compress poorly with Spark's default codec.
        codec = (
            self.spark.conf.get(_PARQUET_CODEC_KEY, "zstd")
            if self._format == "parquet"
            else "none"
        )
        df.write.partitionBy(*self.partition_by).save(
            self.folder / staging_dir, self._format, compression=codec
        )
        return staging_dir

    def _switch(
        self,
        staging_dir: str,
        schema: StructType,
        of: Snapshot,
        superseded: Collection[str] = (),
        load: Load | None = None,
    ) -> None:
        prev_superseded = [
            folder for folder in of.superseded if _get_load_dir(folder) in of.folders
        ]
        manifest = {
            "schema": schema.jsonValue(),
            "superseded": sorted([*prev_superseded, *superseded]),
            "load": load or of.load,
        }
        self.folder.write_text(
            f"{staging_dir}/{_REWRITE_MANIFEST}", json.dumps(manifest)
        )
        try:
            self._commit(staging_dir, f"{_REWRITE_PREFIX}{of.number + 1:08d}")
        except FileExistsError as error:
            raise ConcurrentRewriteError(
                f"Another job has rewritten {self.folder.path} since it was read"
            ) from error
        self._schema = schema
        self._spare.append(
            [
                folder
                for folder in superseded
                if _get_load_dir(folder) in self._written_here
            ]
        )
        self.vacuum(SPARE_REWRITES)

    def _commit(self, staging_dir: str, name: str) -> None:
        self.folder.publish(staging_dir, name)
        self._written_here.add(name)


def resolve_dataframe(source: DataFrame | Table) -> DataFrame:
    """Read the current snapshot of a table, or return a DataFrame unchanged."""
    return source.read() if isinstance(source, Table) else source


def _new_staging_name() -> str:
    """Return a unique staging path. The underscore prefix hides the directory from Spark even if it is moved."""
    return f"_drafts/_{uuid.uuid4().hex}"


def _get_load_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _build_partition_filter(folders: Sequence[str]) -> Column:
    """Build a partition filter matching ``column=value/...`` paths, which must all have the same columns."""
    if not folders:
        return F.lit(False)
    columns = [segment.partition("=")[0] for segment in folders[0].split("/")]
    path_expr = " || '/' || ".join(f"'{name}=' || string({name})" for name in columns)
    return F.expr(f"({path_expr}) IN ({', '.join(map(repr, folders))})")


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
