"""Tests for the skew handling and query plan properties that keep jobs fast on large tables."""

import io
import random
from contextlib import redirect_stdout
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, spark_partition_id

from gaugebook.operators import skew
from gaugebook.operators.forecast import rolling_mean_forecast
from gaugebook.operators.mart import build_mart
from gaugebook.operators.payloads import explode_daily_rows, decode_responses
from gaugebook.operators.skew import (
    HOT_KEY_THRESHOLD_CONF,
    with_trailing_window_columns,
)
from gaugebook.operators.upsert import keep_latest_runs
from gaugebook.plans.catalogue import all_queries, load_sql
from gaugebook.plans.context import LOADED_DAY, read_staging
from gaugebook.sources.inputs import read_input, read_inputs
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.rows import make_df
from tests.work import settings


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def skew_split_settings(spark, num_partitions, heavy_rows):
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": num_partitions,
    }
    return settings(spark, {**shuffle_conf, HOT_KEY_THRESHOLD_CONF: heavy_rows})


def trailing(series, depth=6):
    return {
        "total": F.sum("value").over(series.rowsBetween(-depth, 0)),
        "previous": lag("value").over(series),
    }


@pytest.mark.parametrize("depth", [1, 6])
@pytest.mark.parametrize(
    ("series_rows", "heavy_rows"),
    [(1500, 500), (40, 8)],
    ids=["long blocks", "tiny blocks"],
)
def test_skew_split_window_matches_standard_window(
    spark, series_rows, heavy_rows, depth
):
    build_columns = partial(trailing, depth=depth)
    rng = random.Random(2)
    rows = [
        (name, rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, 5, 5, *range(20)]))
        for name, count in [("shared", series_rows), (None, series_rows), ("small", 8)]
        for _ in range(count)
    ]
    df = make_df(
        spark,
        "name string, day int, value int",
        [*rows, *[("copies", 1, 1)] * series_rows],
    )
    expected = collect_rows(
        df.withColumns(
            build_columns(Window.partitionBy("name").orderBy("day", "value"))
        )
    )
    with skew_split_settings(spark, 16, heavy_rows):
        assert_rows(
            with_trailing_window_columns(
                df, ["name"], ["day", "value"], depth, build_columns
            ),
            expected,
        )


def test_hot_key_with_identical_rows_is_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 32_000, 1, 32).selectExpr(
        "'shared' AS name", "1 AS day", "1 AS value"
    )
    with skew_split_settings(spark, 32, heavy_rows=1000):
        windowed_df = with_trailing_window_columns(
            duplicates_df, ["name"], ["day", "value"], 6, trailing
        )
        # Count a window column so the optimizer does not prune the Window operator.
        partition_counts_df = windowed_df.groupBy(spark_partition_id()).agg(
            F.count("total").alias("rows")
        )
        max_partition_rows = partition_counts_df.agg(F.max("rows")).first()[0]
    assert max_partition_rows <= 32_000 / 5


@pytest.mark.parametrize(
    "name",
    [
        "job_transform",
        "check_swings",
        "job_quality_gate",
        "mart_incremental_refresh",
        "revisions_by_age",
    ],
)
def test_queries_match_reference_sql_when_hot_keys_are_split(
    spark, awkward_dir, awkward_db, monkeypatch, name
):
    monkeypatch.setattr(
        skew, "_cut_into_blocks", split_spy := Mock(wraps=skew._cut_into_blocks)
    )
    with skew_split_settings(spark, 4, heavy_rows=50):
        assert_matches_sql(
            all_queries()[name](spark, awkward_dir), awkward_db, load_sql(name)
        )
    assert split_spy.call_count == 1 + (name == "mart_incremental_refresh")


def test_upsert_uses_aqe_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key",
        "IF(id % 99 = 0, id, NULL) AS run_ts",
        "sha1(string(id)) AS content",
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        upserted_df = keep_latest_runs(skewed_df, ["key"])
        upserted_df.toArrow()
    assert "skew=true" in get_query_plan(upserted_df)


def test_mart_plan_has_one_shuffle_and_one_sort(spark, sample_dir):
    plan = get_query_plan(build_mart(read_staging(spark, sample_dir)))
    assert [plan.count(f") {node}\n") for node in ("Exchange", "Sort", "Window")] == [
        1,
        1,
        1,
    ]
    assert "precip_mm" not in plan


def test_forecast_pushes_down_lookback_filter_and_limits_rows_before_shuffle(
    spark, sample_dir
):
    plan = get_query_plan(
        rolling_mean_forecast(
            *read_inputs(spark, sample_dir, "raw_daily", "locations"), LOADED_DAY
        )
    )
    assert plan.count("GreaterThanOrEqual(weather_date,2026-01-30)") == plan.count(
        "raw_daily.parquet"
    )
    assert "row_number(), 7, Partial" in plan
    assert "temp_min" not in plan
    assert "Python" not in plan


def test_each_payload_is_parsed_once(spark, sample_dir):
    plan = get_query_plan(
        explode_daily_rows(
            decode_responses(read_input(spark, sample_dir, "api_responses"))
        )
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan
