"""Typed readers for a directory of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col

from gaugebook import schemas
from gaugebook.operators.locations import parse_location_lists

INPUT_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "location_lists": schemas.LOCATION_LISTS,
    "api_responses": schemas.RESPONSES,
    "raw_daily": schemas.OBSERVATIONS,
    "raw_batches": schemas.ROW_BATCHES,
    "forecast_daily": schemas.FORECASTS,
    "forecast_batches": schemas.FORECAST_BATCHES,
    "forecast_snapshot": schemas.SNAPSHOT,
    "service_archive": schemas.SERVICE_ARCHIVE,
    "archive_outages": schemas.ARCHIVE_OUTAGES,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read the configured locations from Parquet or a ``.json`` list of ``name``, ``lat`` and ``lon`` records."""
    if not path.endswith(".json"):
        return spark.read.schema(schemas.LOCATIONS).parquet(path)
    location_lists = spark.read.text(path, wholetext=True).selectExpr(
        "0 AS list_id", "value AS locations_json"
    )
    is_valid_list = assert_true(
        ~col("problem").eqNullSafe("bad_list"), f"{path} is no JSON list of objects"
    ).isNull()
    return (
        parse_location_lists(location_lists)
        .filter(is_valid_list)
        .select(
            col("entry_no").cast("bigint").alias("location_id"),
            "location_name",
            col("latitude").cast("string").alias("lat"),
            col("longitude").cast("string").alias("lon"),
        )
    )
