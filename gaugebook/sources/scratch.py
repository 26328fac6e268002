"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gaugebook.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    path = f"{_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the scope. Consume their DataFrames first."""
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            HadoopFileSystem(spark, path).remove(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates lineage, freezes partition-dependent values, and gives Spark accurate
    size statistics for choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="gaugebook-")
