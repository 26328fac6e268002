"""Explicit schemas and keys for the inputs and main tables. Schemas are never inferred."""

METRICS = ("temp_max", "temp_min", "temp_mean", "precip_mm")

# Maps each metric to its weather API field name, in request order.
SERVICE_FIELDS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "temp_mean": "temperature_2m_mean",
    "precip_mm": "precipitation_sum",
}

OBSERVATION_KEY = ["location_name", "weather_date"]
FORECAST_KEY = ["location_name", "forecast_date"]
FORECAST_VALUES = [
    "predicted_temp_max",
    "model_name",
    "train_start_date",
    "train_end_date",
]

_LOCATION_COLUMNS = "location_name string, latitude double, longitude double"
_METRIC_COLUMNS = ", ".join(f"{metric} double" for metric in METRICS)

READING = f"{_LOCATION_COLUMNS}, weather_date date, {_METRIC_COLUMNS}"
PREDICTION = (
    "location_name string, forecast_date date, predicted_temp_max double, model_name string, "
    "train_start_date date, train_end_date date"
)
VALIDITY = "valid_from timestamp_ntz, valid_to timestamp_ntz"

LOCATIONS = "location_id bigint, location_name string, lat string, lon string"
LOCATION_LISTS = "list_id bigint, locations_json string"
RESPONSES = (
    f"response_id bigint, location_id bigint, {_LOCATION_COLUMNS}, run_ts timestamp_ntz, "
    "fetched_at timestamp_ntz, http_status int, payload string"
)
FETCH_RESULTS = f"{RESPONSES}, start_date date, attempts int, succeeded boolean"
SERVICE_ARCHIVE = f"location_id bigint, weather_date date, {_METRIC_COLUMNS}"
ARCHIVE_OUTAGES = "location_id bigint, failed_calls int, http_status int"
ROW_BATCHES = (
    f"run_ts timestamp_ntz, {_LOCATION_COLUMNS}, date_text string, {_METRIC_COLUMNS}"
)
FORECAST_BATCHES = f"run_ts timestamp_ntz, {PREDICTION}"
FETCHED_DAYS = f"response_id bigint, day_no int, run_ts timestamp_ntz, {READING}"

OBSERVATIONS = f"{READING}, ingested_at timestamp_ntz"
FORECASTS = f"{PREDICTION}, created_at timestamp_ntz"
SNAPSHOT = f"scd_id string, {FORECASTS}, updated_at timestamp_ntz, {VALIDITY}"

_STAGING_VALUE_COLUMNS = "temp_max double, temp_min double, temp_mean double, is_forecast boolean, model_name string"

FINAL = f"location_name string, weather_date date, {_STAGING_VALUE_COLUMNS}"
STAGING = f"location_name string, observation_date date, {_STAGING_VALUE_COLUMNS}"
MART = (
    f"{STAGING}, temp_max_7d_moving_avg double, temp_max_pct_change_vs_prior_day double"
)
