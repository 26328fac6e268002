"""Full-table jobs shuffle each row only a few times and keep task sizes bounded as the table grows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    substring,
    when,
)

from gaugebook import schemas
from gaugebook.analytics.dashboards import compute_period_summaries
from gaugebook.functions import geo
from gaugebook.jobs.daily import Stage, run_day
from gaugebook.jobs.ingest import load_responses, load_row_batches
from gaugebook.jobs.maintenance import repair_keys
from gaugebook.jobs.spellings import merge_spellings
from gaugebook.jobs.transform import take_snapshot
from gaugebook.learning.faults import compute_fault_signals
from gaugebook.learning.homogenize import homogenize
from gaugebook.operators.forecast import rolling_mean_forecasts_by_day
from gaugebook.operators.mart import build_final, build_mart, build_staging
from gaugebook.operators.neighbours import materialize_points, explode_nearby_cells
from gaugebook.operators.payloads import explode_daily_rows, decode_responses
from gaugebook.operators.proximity import cluster_by_distance
from gaugebook.operators.series import best_known_values, find_missing_ranges
from gaugebook.operators.skew import HOT_KEY_THRESHOLD_CONF
from gaugebook.operators.snapshot import add_versions, build_new_versions
from gaugebook.operators.spellings import resolve_spelling_conflicts
from gaugebook.operators.staging import get_valid_rows
from gaugebook.operators.upsert import keep_latest_daily_runs, upsert_observations
from gaugebook.settings import RunClock
from gaugebook.sources import tables
from gaugebook.sources.scratch import materialize
from gaugebook.sources.store import OPEN_FILES_SETTING, TableSpec
from gaugebook.streaming.responses import start_ingest
from tests.rows import (
    timestamp_at,
    day,
    make_forecast,
    make_df,
    locations,
    make_payload,
    make_response,
    make_series,
    make_staged_row,
)
from tests.test_scaling import get_query_plan
from tests.work import counted_work, settings

SITES = [f"site {number}" for number in range(120)]
DAYS = range(1, 41)
ROW_COUNT = len(SITES) * len(DAYS)


@pytest.fixture(scope="module")
def history(spark):
    return make_df(
        spark,
        schemas.OBSERVATIONS,
        [row for name in SITES for row in make_series(name, 1, DAYS)],
    )


@pytest.fixture(scope="module")
def answers(spark):
    rows = [
        make_response(response_id, 41, name, make_payload(1, list(DAYS)))
        for response_id, name in enumerate(SITES)
    ]
    return make_df(spark, schemas.RESPONSES, rows)


@pytest.fixture(scope="module")
def predictions(spark):
    return make_df(
        spark,
        schemas.FORECASTS,
        [make_forecast(name, day_num, 5.0, 1) for name in SITES for day_num in DAYS],
    )


@pytest.fixture
def filled(store, history):
    store[tables.OBSERVATIONS].replace(history)
    return store


@pytest.fixture
def overlapping_write(spark, filled, monkeypatch):
    """Start a concurrent write in another thread that finishes just before the observations are written."""
    other_table = filled[TableSpec("numbers", "id bigint")]
    original_parquet = DataFrameWriter.parquet
    started, released = Event(), Event()

    def synchronized_write(writer, path, *args, **options):
        if path.startswith(other_table.path):
            started.set()
            released.wait()
        elif path.startswith(filled[tables.OBSERVATIONS].path):
            released.set()
            future.result()
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", synchronized_write)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(other_table.replace, spark.range(1))
        started.wait(60)
        yield future
        released.set()


def test_streaming_ingest_shuffles_once_to_deduplicate_and_once_to_load(
    spark, store, answers, tmp_path
):
    answers.write.parquet(landing_dir := str(tmp_path / "landing"))
    with counted_work(spark, tmp_path) as metrics:
        start_ingest(store, landing_dir).awaitTermination()
    assert store[tables.OBSERVATIONS].read().count() == ROW_COUNT
    assert metrics["shuffled"] < 2.5 * ROW_COUNT
    assert metrics["sorts by location_name"] and not metrics["sorts by weather_year"]


@pytest.mark.parametrize("heavy_rows", [1, 3, 100])
def test_keeps_latest_runs_regardless_of_hot_key_threshold(spark, heavy_rows):
    expected = [("a", 1, 7, 1), ("a", 1, 7, 2), ("a", 2, None, 3), ("b", 1, 5, 4)]
    dropped = [("a", 1, 7, 1), ("a", 1, 6, 5), ("b", 1, None, 6)]
    df = make_df(spark, "name string, day int, run_ts int, id int", expected + dropped)
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: heavy_rows}):
        assert Counter(
            keep_latest_daily_runs(df, ["name", "day"], ["id"]).collect()
        ) == Counter(expected)


def test_fault_signals_shuffle_once_and_match_hot_key_path(spark, history, tmp_path):
    site_id = substring("location_name", 6, 3).cast("int")
    hash_bucket = pmod(F.hash("location_name", "weather_date"), 7)
    located_df = history.withColumns(
        {
            "latitude": when(site_id > 2, sqrt(site_id)),
            "longitude": lit(8.0),
            "temp_max": hash_bucket % 3 + 20.0,
        }
    )
    duplicates_df = located_df.filter(hash_bucket == 1).withColumn(
        "temp_max", lit(22.0)
    )
    df = located_df.filter(hash_bucket > 0).unionByName(duplicates_df)
    with counted_work(spark, tmp_path) as metrics:
        signals = Counter(compute_fault_signals(df).collect())
    assert metrics["shuffled"] < 1.2 * signals.total()
    assert any(row.neighbours and row.stuck for row in signals)
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 300}):
        assert Counter(compute_fault_signals(df).collect()) == signals


@pytest.mark.parametrize("heavy_rows", [50, 1000])
def test_repair_keys_shuffles_days_between_duplicate_keys_once(
    spark, store, history, tmp_path, heavy_rows
):
    duplicates_df = history.filter(
        col("weather_date").isin(day(1), day(40)) | (col("location_name") == SITES[0])
    )
    store[tables.OBSERVATIONS].replace(history.unionByName(duplicates_df))
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: heavy_rows}), counted_work(
        spark, tmp_path
    ) as metrics:
        repaired_df = repair_keys(store)
    assert metrics["shuffled"] < 1.8 * ROW_COUNT
    assert repaired_df.agg(count("*"), F.sum("rows_removed")).first() == (
        ROW_COUNT,
        duplicates_df.count(),
    )
    assert store[tables.REMOVED_OBSERVATIONS].read().count() == duplicates_df.count()


def test_isolated_site_is_not_replicated_to_every_empty_neighbouring_cell(
    spark, tmp_path
):
    sites_df = spark.range(400).selectExpr(
        "id", "double(id div 20) AS latitude", "double(id % 20) AS longitude"
    )
    with counted_work(spark, tmp_path) as metrics:
        clusters = cluster_by_distance(
            materialize_points(sites_df, "id"), 10.0
        ).collect()
    assert [cluster.group_size for cluster in clusters] == [1] * 400
    assert metrics["shuffled"] < 20 * 400


def test_exploded_nearby_cells_are_not_broadcast(spark):
    points_df = materialize_points(
        spark.range(9).selectExpr("id", "double(id) AS latitude", "0D AS longitude"),
        "id",
    )
    exploded_df = explode_nearby_cells(
        points_df, geo.point_box(col("position")), 10.0, 5.0
    )
    cells_df = points_df.select(geo.to_grid_cell(col("position"), 5.0).alias("cell"))
    assert "BroadcastExchange" not in get_query_plan(exploded_df.join(cells_df, "cell"))


def test_forecast_backfill_shuffles_lookback_window_once(
    spark, history, answers, tmp_path
):
    incoming_df = explode_daily_rows(decode_responses(answers))
    locations_df = locations(spark, *SITES)
    with counted_work(spark, tmp_path) as metrics:
        forecasts = Counter(
            rolling_mean_forecasts_by_day(
                history, incoming_df, locations_df, [day(41)]
            ).collect()
        )
    assert metrics["shuffled"] < 1.3 * (ROW_COUNT + incoming_df.count())
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 50}):
        assert (
            Counter(
                rolling_mean_forecasts_by_day(
                    history, incoming_df, locations_df, [day(41)]
                ).collect()
            )
            == forecasts
        )


def test_gap_detection_shuffles_once_with_bounded_task_size(spark, history, tmp_path):
    incomplete_df = history.filter(col("weather_date") != day(9))
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 100}), counted_work(
        spark, tmp_path
    ) as metrics:
        gaps = find_missing_ranges(
            incomplete_df, locations(spark, *SITES), day(40)
        ).collect()
    assert [(gap.gap_start, gap.gap_end) for gap in gaps] == [(day(9), day(9))] * len(
        SITES
    )
    assert metrics["shuffled"] < 1.2 * ROW_COUNT
    assert metrics["busiest"] < ROW_COUNT / 5


def test_best_known_values_has_bounded_task_size(spark, history, tmp_path):
    forecasts_df = make_df(spark, schemas.FORECASTS, [])
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 100}), counted_work(
        spark, tmp_path
    ) as metrics:
        assert len(best_known_values(history, forecasts_df).collect()) == ROW_COUNT
    assert metrics["busiest"] < ROW_COUNT / 5


def test_homogenize_shuffles_daily_rows_once(spark, store, history, tmp_path):
    with counted_work(spark, tmp_path) as metrics:
        adjusted_df = homogenize(store, history)
    assert adjusted_df.count() == ROW_COUNT
    assert metrics["shuffled"] < 1.6 * ROW_COUNT


def test_period_summaries_shuffle_once_with_bounded_task_size(spark, history, tmp_path):
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 100}), counted_work(
        spark, tmp_path
    ) as metrics:
        assert (
            sum(
                period.day_count
                for period in compute_period_summaries(history).collect()
            )
            == 3 * ROW_COUNT
        )
    assert metrics["shuffled"] < 1.2 * ROW_COUNT
    assert metrics["busiest"] < ROW_COUNT / 5


def test_merge_spellings_rewrites_table_without_sorting(spark, filled, tmp_path):
    with counted_work(spark, tmp_path) as metrics:
        merged_df = merge_spellings(filled, locations(spark, "Site 7"))
    assert merged_df.filter(col("location_name") == "Site 7").count() == len(DAYS)
    assert not metrics["sorts by weather_year"]


def test_resumed_daily_run_writes_tables_without_sorting(
    spark, filled, answers, tmp_path
):
    inputs = filled, locations(spark, *SITES), answers, RunClock.for_day(day(41))
    with counted_work(spark, tmp_path) as metrics:
        run_day(*inputs, stop_after=Stage.FORECAST)
        run_day(*inputs, stop_after=Stage.MART)
    assert filled[tables.MART].read().filter(~col("is_forecast")).count() == ROW_COUNT
    assert (
        not metrics["sorts by weather_year"]
        and not metrics["sorts by observation_year"]
    )


def test_load_row_batches_avoids_table_sort(spark, filled, tmp_path):
    with counted_work(spark, tmp_path) as metrics:
        loaded_df = load_row_batches(
            filled,
            make_df(
                spark, schemas.ROW_BATCHES, [make_staged_row(60, SITES[7], 41, 9.0)]
            ),
        )
    assert loaded_df.count() == ROW_COUNT + 1
    assert not metrics["sorts by weather_year"]
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_load_responses_has_bounded_task_size_and_avoids_table_sort(
    spark, filled, answers, tmp_path
):
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 200}), counted_work(
        spark, tmp_path
    ) as metrics:
        loaded_df = load_responses(filled, answers)
    assert loaded_df.count() == ROW_COUNT
    assert metrics["busiest"] < 2 * ROW_COUNT / 5
    assert not metrics["sorts by weather_year"]


def test_merge_spellings_avoids_table_sort_when_concurrent_write_finishes(
    spark, filled, overlapping_write, tmp_path
):
    with counted_work(spark, tmp_path) as metrics:
        merged_df = merge_spellings(filled, locations(spark, "Site 7"))
    assert overlapping_write.done() and merged_df.count() == ROW_COUNT
    assert not metrics["sorts by weather_year"]
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_resolve_spelling_conflicts_avoids_sort_aggregate(spark, history):
    spelling_map_df = make_df(
        spark,
        tables.SPELLING_MAP.schema,
        [(SITES[1], SITES[2], 0, 40, 2), (SITES[2], SITES[2], 1, 40, 2)],
    )
    resolved_df = resolve_spelling_conflicts(history, spelling_map_df, "weather_date")
    outcome_counts = Counter(resolved_df.select("location_name", "is_kept").collect())
    assert outcome_counts == {(SITES[1], False): len(DAYS), (SITES[2], True): len(DAYS)}
    assert "SortAggregate" not in get_query_plan(resolved_df)


@pytest.mark.parametrize(
    "shared_days", [0, 150], ids=["ordinary names", "a heavy name"]
)
def test_build_mart_sorts_series_with_bounded_task_size(
    spark, history, tmp_path, shared_days
):
    observations_df = history.unionByName(
        make_df(
            spark, schemas.OBSERVATIONS, make_series("shared", 1, range(shared_days))
        )
    )
    staging_df = build_staging(
        build_final(observations_df, make_df(spark, schemas.FORECASTS, []))
    )
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 100}), counted_work(
        spark, tmp_path
    ) as metrics:
        assert len(build_mart(staging_df).collect()) == ROW_COUNT + shared_days
    assert metrics["busiest"] < ROW_COUNT / 5


def test_build_new_versions_has_bounded_task_size(spark, predictions, tmp_path):
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 100}), counted_work(
        spark, tmp_path
    ) as metrics:
        assert (
            len(
                build_new_versions(
                    make_df(spark, schemas.SNAPSHOT, []), predictions
                ).collect()
            )
            == ROW_COUNT
        )
    assert metrics["busiest"] < ROW_COUNT / 5


def test_add_versions_does_not_shuffle_open_versions_of_unchanged_keys(
    spark, store, predictions, tmp_path
):
    snapshot_df = take_snapshot(store, predictions)
    revised_df = make_df(spark, schemas.FORECASTS, [make_forecast(SITES[7], 9, 6.0, 2)])
    versions_df = materialize(build_new_versions(snapshot_df, revised_df), "versions")
    with counted_work(spark, tmp_path) as metrics:
        rows = add_versions(snapshot_df, versions_df).collect()
    closed_versions = [
        (row.location_name, row.forecast_date, row.valid_to)
        for row in rows
        if row.valid_to
    ]
    assert (len(rows), closed_versions) == (
        ROW_COUNT + 1,
        [(SITES[7], day(9), timestamp_at(2))],
    )
    assert metrics["shuffled"] < len(SITES)


def test_load_row_batches_avoids_table_sort_when_concurrent_write_finishes(
    spark, filled, overlapping_write, tmp_path
):
    with counted_work(spark, tmp_path) as metrics:
        loaded_df = load_row_batches(
            filled,
            make_df(
                spark, schemas.ROW_BATCHES, [make_staged_row(60, SITES[7], 41, 9.0)]
            ),
        )
    assert overlapping_write.done() and loaded_df.count() == ROW_COUNT + 1
    assert not metrics["sorts by weather_year"]


def test_load_responses_avoids_table_sort_when_concurrent_write_finishes(
    spark, filled, answers, overlapping_write, tmp_path
):
    with counted_work(spark, tmp_path) as metrics:
        loaded_df = load_responses(filled, answers)
    assert overlapping_write.done() and loaded_df.count() == ROW_COUNT
    assert not metrics["sorts by weather_year"]


def test_load_does_not_shuffle_existing_hot_key_rows(spark, store, history, tmp_path):
    store[tables.OBSERVATIONS].replace(
        history.withColumn("location_name", lit("shared"))
    )
    staged_rows = [
        make_staged_row(run, "shared", day_num, run * 10.0)
        for run in (60, 61, 61)
        for day_num in (1, 40)
    ]
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 100}), counted_work(
        spark, tmp_path
    ) as metrics:
        loaded_df = load_row_batches(
            store, make_df(spark, schemas.ROW_BATCHES, staged_rows)
        )
    assert Counter(row.temp_max for row in loaded_df.collect()) == {
        610: 4,
        **dict.fromkeys(DAYS[1:-1], len(SITES)),
    }
    assert metrics["shuffled"] < len(SITES)


def test_hot_key_upsert_uses_shuffled_hash_join_when_too_large_to_broadcast(
    spark, history
):
    existing_df = history.withColumn("location_name", lit("shared"))
    staged_df = make_df(
        spark,
        schemas.ROW_BATCHES,
        [make_staged_row(60, "shared", day_num, 600.0) for day_num in DAYS[1:]],
    )
    with settings(
        spark,
        {HOT_KEY_THRESHOLD_CONF: 10, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        upserted_df = upsert_observations(existing_df, get_valid_rows(staged_df))
        assert Counter(row.temp_max for row in upserted_df.collect()) == {
            1: len(SITES),
            600: len(DAYS) - 1,
        }
    assert "ShuffledHashJoin" in get_query_plan(
        upserted_df
    ) and "SortMergeJoin" not in get_query_plan(upserted_df)


@pytest.mark.parametrize(
    "copies", [1, 500], ids=["ordinary responses", "a flood of one response"]
)
def test_large_payloads_are_deduplicated_with_bounded_task_size(
    spark, tmp_path, copies
):
    unique_rows = [
        make_response(response_id, 41, name, make_payload(1, list(range(200))))
        for response_id, name in enumerate(SITES)
    ]
    unique_rows.append(make_response(-1, 41, SITES[0], None, http_status=None))
    responses_df = make_df(
        spark, schemas.RESPONSES, unique_rows * 2 + unique_rows[:1] * copies
    )
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 100}):
        decoded_df = decode_responses(responses_df)
    with counted_work(spark, tmp_path) as metrics:
        rows = decoded_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        (-1, "timeout", 0),
        *((response_id, None, 200) for response_id in range(len(SITES))),
    ]
    assert (
        sorted((row.response_id, row.reason, len(row.days or [])) for row in rows)
        == expected
    )
    assert max(Counter(row.task for row in rows).values()) < len(SITES) / 8
    assert metrics["busiest"] < 3 * len(SITES)


def test_payloads_are_sorted_only_after_shuffle(spark, answers):
    with settings(spark, {HOT_KEY_THRESHOLD_CONF: 100}):
        plan = get_query_plan(decode_responses(answers))
    assert plan.count(") Sort\n") == 1
    assert plan.index(") Exchange\n") < plan.index(") Sort\n")
