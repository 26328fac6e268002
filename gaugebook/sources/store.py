"""Versioned Parquet tables with atomic overwrites.

Each overwrite goes to a new numbered directory, which is then published with a marker file. The
current version is the latest directory with a marker: plain Parquet that any Spark job can read.
A failed job therefore leaves the table unchanged, and a job can read the table it overwrites. Each
table supports one writer at a time, and this module never deletes data.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from gaugebook.sources.files import HadoopFileSystem
from gaugebook.sources.inputs import input_path

log = logging.getLogger(__name__)

MARKER = "_PUBLISHED"

# Spark config for the maximum open files per write task, and the value used when the session sets no limit.
# Tables are partitioned by date, so the actual number of open files stays bounded.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 2**31 - 1


@dataclass(frozen=True)
class Partition:
    """A partition column and the SQL expression that derives it from the table's other columns."""

    name: str
    data_type: str
    expression: str

    def holding(self, df: DataFrame) -> Column:
        """Return a filter for the partitions that ``df`` maps to, plus the null partition.

        Partitions are date-based, so the distinct values are few enough to collect.
        """
        values = [
            value for (value,) in df.selectExpr(self.expression).distinct().collect()
        ]
        return col(self.name).isin(values) | col(self.name).isNull()


@dataclass(frozen=True)
class TableSpec:
    """A table definition. A null in a ``required`` column fails the write."""

    name: str
    schema: str
    required: Collection[str] = ()
    partition: Partition | None = None


@dataclass(frozen=True)
class Store:
    """A collection of tables under one root directory.

    Attributes:
        root: Directory the tables are written to.
        seed_dir: Directory of plain ``<name>.parquet`` seed tables. A table is read from its seed
            until its first write; the seed is never modified.
        database: Catalog database in which to register the tables so they can be queried by name.
    """

    spark: SparkSession
    root: str
    seed_dir: str | None = None
    database: str | None = None

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    @cached_property
    def files(self) -> HadoopFileSystem:
        """The store's file system."""
        return HadoopFileSystem(self.spark, self.root)


class Table:
    """A versioned table in a store. Write methods read back and return the updated table."""

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self._store, self._spec = store, spec
        self._fields = StructType.fromDDL(spec.schema)
        partition = spec.partition
        self._derived = (
            {partition.name: F.expr(partition.expression)} if partition else {}
        )
        self._stored = (
            f"{spec.schema}, {partition.name} {partition.data_type}"
            if partition
            else spec.schema
        )
        self.path = f"{store.root}/{spec.name}"

    def version(self) -> int:
        """Return the latest published version, or 0 if there is none."""
        return next(
            (
                n
                for n in self._numbers()
                if self._store.files.exists(f"{self._folder(n)}/{MARKER}")
            ),
            0,
        )

    def location(self) -> str | None:
        """Return the path of the latest published version, if any."""
        version = self.version()
        return self._folder(version) if version else None

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current rows with the declared columns. ``where`` may also reference the partition column."""
        df = self._scan()
        return (df if where is None else df.filter(where)).select(self._fields.names)

    def create_if_absent(self) -> DataFrame:
        """Create the table, empty or from its seed, if it does not exist."""
        if not self.version():
            return self.replace(self.read())
        self._point_catalog()
        return self.read()

    def replace(self, df: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``df``."""
        version_dir = self._folder(max(self._numbers(), default=0) + 1)
        self._write(df, version_dir, "errorifexists")
        self._store.files.touch(f"{version_dir}/{MARKER}")
        log.info("published %s", version_dir)
        self._point_catalog()
        return self.read()

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` to the current version. A crash during Spark's commit can leave a partial write."""
        location = self.location()
        if location is None:
            return self.replace(self.read().unionByName(df.select(self._fields.names)))
        self._write(df, location, "append")
        self._point_catalog()
        return self.read()

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:08d}"

    def _numbers(self) -> list[int]:
        return sorted(
            map(int, filter(str.isdecimal, self._store.files.names(self.path))),
            reverse=True,
        )

    def _scan(self) -> DataFrame:
        spark = self._store.spark
        seed_dir = self._store.seed_dir
        if location := self.location():
            return spark.read.schema(self._stored).parquet(location)
        if seed_dir and HadoopFileSystem(spark, seed_dir).exists(
            seed_path := input_path(seed_dir, self._spec.name)
        ):
            return (
                spark.read.schema(self._fields)
                .parquet(seed_path)
                .withColumns(self._derived)
            )
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._fields
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false").withColumns(
            self._derived
        )

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        typed_df = df.selectExpr(*map(self._conformed, self._fields)).withColumns(
            self._derived
        )
        # With the v1 commit algorithm, a failed job leaves no files in the output directory.
        writer = typed_df.write.option(
            "mapreduce.fileoutputcommitter.algorithm.version", "1"
        )
        with _concurrent_writer_scope.one_more(typed_df.sparkSession):
            writer.parquet(path, mode, partitionBy=list(self._derived))

    def _conformed(self, field: StructField) -> str:
        """Return SQL that casts a column to its declared type.

        Parquet does not enforce NOT NULL, so the expression raises on a null in a required column.
        """
        expr = field.name
        if field.name in self._spec.required:
            expr = f"coalesce({field.name}, raise_error('{self._spec.name}.{field.name} must not be null'))"
        return f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"

    def _point_catalog(self) -> None:
        spark = self._store.spark
        fs = self._store.files
        database = self._store.database
        if database is None:
            return
        database = "`" + database.replace("`", "``") + "`"
        name = f"{database}.{self._spec.name}"
        location = fs.absolute(self.location())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?",
            [fs.absolute(self._store.root)],
        )
        if not spark.catalog.tableExists(name):
            # Use partition discovery instead of metastore partitions, so one SET LOCATION switches all of them.
            ddl_session = spark.newSession()
            ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
            partition_by = "".join(
                f"PARTITIONED BY ({column})" for column in self._derived
            )
            ddl_session.sql(
                f"CREATE TABLE {name} ({self._stored}) USING parquet {partition_by} LOCATION ?",
                [location],
            )
        spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [location])
        spark.catalog.refreshTable(name)


class _ConcurrentWriterScope:
    """Enables concurrent output writers. With a single open file, tasks would first sort and spill all their input.

    Spark reads the config at both planning and execution time, and threads share a session. The scope
    is therefore reference-counted and unsets the config only after the last overlapping write finishes.
    """

    def __init__(self) -> None:
        self._lock, self._running = Lock(), 0
        self._changed: list[SparkSession] = []

    @contextmanager
    def one_more(self, spark: SparkSession) -> Iterator[None]:
        """Enable concurrent writers for one write, preserving any open-file limit already set on the session."""
        with self._lock:
            if not int(spark.conf.get(OPEN_FILES_SETTING)):
                spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
                self._changed.append(spark)
            self._running += 1
        try:
            yield
        finally:
            with self._lock:
                self._running -= 1
                while self._changed and not self._running:
                    self._changed.pop().conf.unset(OPEN_FILES_SETTING)


_concurrent_writer_scope = _ConcurrentWriterScope()
