"""Default parameters and shared helpers for the built-in queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators.mart import build_final, build_staging
from gaugebook.sources.inputs import read_inputs
from gaugebook.sources.scratch import new_scratch_path
from gaugebook.sources.store import Store

# The latest date in the stored observations, and the latest date with fetched responses.
LOADED_DAY = date(2026, 3, 31)
FETCHED_DAY = date(2026, 4, 3)

SNAPSHOT_AS_OF = datetime(2026, 3, 24, 12)
HOLDOUT_START = date(2026, 1, 1)
SERVICE_URL = "https://service.example/"


def create_scratch_store(spark: SparkSession, data_dir: str | None = None) -> Store:
    """Create a store in the shared scratch directory, seeded from ``data_dir`` if given and otherwise empty."""
    return Store(spark, new_scratch_path(spark, "store"), seed_dir=data_dir)


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view directly from the observations and forecasts in ``data_dir``."""
    return build_staging(
        build_final(*read_inputs(spark, data_dir, "raw_daily", "forecast_daily"))
    )
