"""Generate edge-case test tables by injecting synthetic data quality issues into the sample data."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from gaugebook.sources.inputs import INPUT_SCHEMAS, input_path

NON_NULL_COLUMNS = {
    "locations": {"location_id"},
    "location_lists": {"list_id"},
    "api_responses": {"response_id", "location_id", "run_ts", "fetched_at"},
    "raw_daily": {"location_name", "weather_date", "ingested_at"},
    "raw_batches": {"run_ts"},
    "forecast_daily": {"location_name", "forecast_date", "created_at"},
    "forecast_batches": {"run_ts"},
    "forecast_snapshot": {
        "scd_id",
        "location_name",
        "forecast_date",
        "created_at",
        "updated_at",
        "valid_from",
    },
    "service_archive": {"location_id", "weather_date"},
    "archive_outages": {"location_id"},
}
TABLES_WITH_UNIQUE_IDS = {"locations", "location_lists", "archive_outages"}
KEY_COLUMNS = {"location_name", "forecast_date", "date_text", "http_status", "payload"}

# This local time does not exist in the test session's time zone because of daylight saving time.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 70)


def write_edge_case_tables(source_dir, target_dir):
    """Copy the input tables, injecting nulls, NaNs, zeros, duplicates, conflicting rows and an empty location name."""
    rng = random.Random(7)
    name_to_blank = min(
        pq.read_table(input_path(source_dir, "raw_batches"))["location_name"]
        .drop_null()
        .to_pylist()
    )
    for table_name in INPUT_SCHEMAS:
        table = pq.read_table(input_path(source_dir, table_name))
        rows = [
            row | {"location_name": ""} if name_to_blank in row.values() else row
            for row in table.to_pylist()
        ]
        edge_case_table = pa.Table.from_pylist(
            list(_generate_edge_case_rows(table_name, rows, rng)), table.schema
        )
        pq.write_table(
            edge_case_table, input_path(target_dir, table_name), row_group_size=20_000
        )


def _generate_edge_case_rows(table_name, rows, rng):
    # Corrupt key columns in only one run so the other runs can still be loaded.
    corrupted_run_ts = max(row.get("run_ts", 0) for row in rows)
    for row in rows:
        can_corrupt_keys = row.get("run_ts", 0) == corrupted_run_ts
        # Redeliveries of a response are exact duplicates, so seed by response ID to corrupt them identically.
        row_rng = random.Random(row["response_id"]) if "response_id" in row else rng
        corrupted = _corrupt_row(
            row,
            NON_NULL_COLUMNS[table_name] | (set() if can_corrupt_keys else KEY_COLUMNS),
            row_rng,
        )
        yield corrupted
        if table_name in TABLES_WITH_UNIQUE_IDS or (
            table_name == "forecast_batches" and not can_corrupt_keys
        ):
            continue
        if rng.random() < 0.03:
            yield from [corrupted] * rng.choice([1, 1, 9])
        if rng.random() < 0.03 and table_name != "api_responses":
            yield _make_conflicting_row(row, rng)


def _corrupt_row(row, protected_columns, rng):
    return {
        name: (
            value
            if name in protected_columns or rng.random() > 0.02
            else rng.choice(
                [None, math.nan, 0.0, -0.0] if isinstance(value, float) else [None]
            )
        )
        for name, value in row.items()
    }


def _make_conflicting_row(row, rng):
    """Return a row with the same key and randomly altered values, timestamps or (possibly inverted) validity range."""
    conflicting_row = dict(row)
    for name in ("temp_max", "temp_min", "predicted_temp_max"):
        if row.get(name) is not None and rng.random() < 0.5:
            conflicting_row[name] += 1.5
    for name in ("ingested_at", "created_at"):
        if name in row and "valid_from" not in row and rng.random() < 0.5:
            conflicting_row[name] = DST_GAP_TIMESTAMP
    if "valid_from" in row:
        conflicting_row["valid_to"] = row["valid_from"] + timedelta(
            days=rng.choice([-1, 0, 3])
        )
    return conflicting_row
