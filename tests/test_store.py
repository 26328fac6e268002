"""Tests for plain Parquet table storage, atomic writes and shared scratch space."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from gaugebook import ForecastSettings, Store, schemas
from gaugebook.jobs.forecast import read_training_rows
from gaugebook.sources.files import HadoopFileSystem
from gaugebook.sources.scratch import materialize, new_scratch_path, scratch_scope
from gaugebook.sources.tables import OBSERVATIONS
from tests.compare import assert_rows
from tests.rows import day, make_df, make_observation


@pytest.fixture
def two_years(spark):
    return make_df(
        spark,
        schemas.OBSERVATIONS,
        [make_observation("A", -100, 1.0), make_observation("A", 100, 2.0)],
    )


def assert_highs(df, *expected_highs):
    assert_rows(df.select("temp_max"), [(high,) for high in expected_highs])


def test_new_table_is_empty_with_expected_schema(store, two_years):
    created_df = store[OBSERVATIONS].create_if_absent()
    assert created_df.dtypes == two_years.dtypes
    assert created_df.isEmpty()


def test_create_if_absent_preserves_existing_rows(store, two_years):
    store[OBSERVATIONS].replace(two_years)
    assert_highs(store[OBSERVATIONS].create_if_absent(), 1.0, 2.0)
    assert store[OBSERVATIONS].version() == 1


def test_null_key_fails_write_and_leaves_table_unchanged(spark, store, two_years):
    table = store[OBSERVATIONS]
    table.replace(two_years)
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException, match="location_name must not be null"):
            write(
                make_df(
                    spark,
                    schemas.OBSERVATIONS,
                    [make_observation("B", 1, 3.0), make_observation(None, 1, 3.0)],
                )
            )
        assert_highs(table.read(), 1.0, 2.0)
    assert_highs(table.replace(table.read().filter("temp_max = 2")), 2.0)


def test_new_version_is_visible_only_after_commit(store, two_years, monkeypatch):
    table = store[OBSERVATIONS]
    original_touch = HadoopFileSystem.touch
    previous_snapshot_df = table.replace(two_years)

    def assert_unchanged_then_commit(fs, path):
        assert_highs(table.read(), 1.0, 2.0)
        original_touch(fs, path)

    monkeypatch.setattr(HadoopFileSystem, "touch", assert_unchanged_then_commit)
    assert_highs(table.replace(two_years.filter("temp_max = 2")), 2.0)
    assert_highs(previous_snapshot_df, 1.0, 2.0)


def test_lookback_prunes_earlier_year_partitions(store, two_years):
    store[OBSERVATIONS].replace(two_years)
    # Deliberately corrupt these files so the read fails unless their partition is pruned.
    for file in Path(store[OBSERVATIONS].location()).glob(
        "weather_year=2025/*.parquet"
    ):
        file.write_bytes(b"not Parquet")
    assert_highs(read_training_rows(store, day(120), ForecastSettings()), 2.0)


def test_seed_data_is_read_until_first_write_and_never_modified(
    spark, store, two_years, tmp_path
):
    seed_path = str(tmp_path / "raw_daily.parquet")
    two_years.write.parquet(seed_path)
    table = replace(store, seed_dir=str(tmp_path))[OBSERVATIONS]
    assert_highs(table.read(), 1.0, 2.0)
    assert_highs(table.append(two_years.filter("temp_max = 2")), 1.0, 2.0, 2.0)
    assert_highs(spark.read.parquet(seed_path), 1.0, 2.0)


def test_spark_reads_table_by_catalog_name_and_by_path(spark, tmp_path, two_years):
    table = Store(spark, str(tmp_path / "it's here"), database="named_tables")[
        OBSERVATIONS
    ]
    table.create_if_absent()
    assert spark.table("named_tables.raw_daily").dtypes == [
        *two_years.dtypes,
        ("weather_year", "int"),
    ]
    table.replace(two_years)
    table.replace(
        make_df(spark, schemas.OBSERVATIONS, [make_observation("A", 100, 5.0)])
    )
    table.append(
        make_df(spark, schemas.OBSERVATIONS, [make_observation("A", 900, 6.0)])
    )
    assert spark.catalog.getTable("named_tables.raw_daily").tableType == "EXTERNAL"
    for session in (spark, spark.newSession()):
        assert_highs(session.table("named_tables.raw_daily"), 5.0, 6.0)
    assert_highs(
        spark.read.parquet(table.location()).filter("weather_year = 2028"), 6.0
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (unscoped_file.exists(), scoped_file.exists()) == (True, False)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "numbers")
