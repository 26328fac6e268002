"""Publish the mart, run its data tests, and snapshot the forecasts subject to the quality gate."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugebook.jobs.forecast import refresh_final
from gaugebook.operators.mart import build_mart, build_staging
from gaugebook.operators.quality import failures_by_location, quality_report
from gaugebook.operators.snapshot import add_versions, build_new_versions
from gaugebook.sources import tables
from gaugebook.sources.scratch import materialize
from gaugebook.sources.store import Store

STAGING_VIEW = "staging_daily"


class GatePolicy(StrEnum):
    """How a failed data test affects the forecast snapshot."""

    ENFORCE = "enforce"
    PER_LOCATION = "per-location"
    REPORT_ONLY = "report-only"


class QualityGateError(Exception):
    """Raised when the mart fails a data test. ``failures`` maps each failed test to its failing row count."""

    def __init__(self, failures: dict[str, int]) -> None:
        super().__init__(
            "data tests failed: "
            + ", ".join(f"{name} ({n} rows)" for name, n in failures.items())
        )
        self.failures = failures


def run_transform(store: Store, policy: GatePolicy = GatePolicy.ENFORCE) -> DataFrame:
    """Publish the mart, test it, snapshot the forecasts if the quality gate allows, and return the mart.

    The final table is rebuilt first, and the snapshot uses the same forecasts as that rebuild.

    Raises:
        QualityGateError: A test failed under ``GatePolicy.ENFORCE``. The mart and the test report stay
            published, and the snapshot is unchanged.
    """
    forecasts = store[tables.FORECASTS].read()
    mart = publish_mart(store, create_staging_view(refresh_final(store, forecasts)))
    run_data_tests(store, mart, report_only=True)
    snapshot_with_quality_gate(store, forecasts, policy)
    return mart


def create_staging_view(final: DataFrame) -> DataFrame:
    """Register and return ``staging_daily``, the typed view of the final table."""
    staging = build_staging(final)
    staging.createOrReplaceTempView(STAGING_VIEW)
    return staging


def publish_mart(store: Store, staging: DataFrame) -> DataFrame:
    """Rebuild the mart from the staging view and return it."""
    return store[tables.MART].replace(build_mart(staging))


def run_data_tests(
    store: Store, mart: DataFrame, report_only: bool = False
) -> DataFrame:
    """Run all data tests, write ``test_report`` and return it.

    Raises:
        QualityGateError: A test failed and ``report_only`` isn't set.
    """
    report = store[tables.TEST_REPORT].replace(quality_report(mart))
    if not report_only:
        _raise_on_failure(report)
    return report


def snapshot_with_quality_gate(
    store: Store, forecasts: DataFrame, policy: GatePolicy
) -> DataFrame:
    """Snapshot the forecasts that the policy allows, given the published mart's test results."""
    if policy == GatePolicy.PER_LOCATION:
        return snapshot_passing_locations(store, forecasts, store[tables.MART].read())
    if policy == GatePolicy.ENFORCE:
        _raise_on_failure(store[tables.TEST_REPORT].read())
    return take_snapshot(store, forecasts)


def snapshot_passing_locations(
    store: Store, forecasts: DataFrame, mart: DataFrame
) -> DataFrame:
    """Snapshot only the locations that pass every test, and report the others in ``blocked_locations``."""
    blocked = store[tables.BLOCKED_LOCATIONS].replace(failures_by_location(mart))
    return take_snapshot(store, forecasts.join(blocked, "location_name", "left_anti"))


def take_snapshot(store: Store, forecasts: DataFrame) -> DataFrame:
    """Update the version history with the given forecasts, creating it if needed, and return it."""
    return append_versions(
        store, build_new_versions(store[tables.SNAPSHOT].read(), forecasts)
    )


def append_versions(store: Store, versions: DataFrame) -> DataFrame:
    """Add new versions to the history and return it."""
    history = store[tables.SNAPSHOT]
    return history.replace(
        add_versions(history.read(), materialize(versions, "new-versions"))
    )


def _raise_on_failure(report: DataFrame) -> None:
    failures = {
        row.check_name: row.failures for row in report.filter(~col("passed")).collect()
    }
    if failures:
        raise QualityGateError(failures)
