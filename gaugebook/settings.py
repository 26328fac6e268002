"""Run configuration: the run clock and forecast settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from gaugebook.schemas import METRICS

LOOKBACK_DAYS = 60


@dataclass(frozen=True)
class RunClock:
    """A run's logical date and the timestamp it writes to new rows, both in UTC."""

    as_of: date
    stamp: datetime

    @classmethod
    def for_day(cls, as_of: date) -> RunClock:
        """Create a clock fixed at noon on ``as_of``, so that reruns write identical rows."""
        return cls(as_of, datetime.combine(as_of, time(12)))

    @classmethod
    def now(cls) -> RunClock:
        """Create a clock from the current UTC time."""
        timestamp = datetime.now(UTC).replace(tzinfo=None)
        return cls(timestamp.date(), timestamp)


@dataclass(frozen=True)
class ForecastSettings:
    """Configuration for the rolling-mean forecast.

    Attributes:
        lookback_days: History older than this many days is ignored.
        horizon_days: Number of days to predict.
        window: Number of most recent values to average.
        target: The metric to predict. Its forecast is always stored as ``predicted_temp_max``.
        fallback: The prediction for a location with no valid values.
    """

    lookback_days: int = LOOKBACK_DAYS
    horizon_days: int = 7
    window: int = 7
    target: str = "temp_max"
    fallback: float = 0.0

    def __post_init__(self) -> None:
        if self.target not in METRICS:
            raise ValueError(
                f"unknown target metric {self.target!r}; choose one of {', '.join(METRICS)}"
            )
        if self.window < 1:
            raise ValueError("window must be at least 1")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")

    @property
    def model_name(self) -> str:
        """The model name stored with every forecast row."""
        return f"rolling_mean_{self.window}"

    def first_day(self, as_of: date) -> date:
        """Return the inclusive start date of the lookback window for a forecast made on ``as_of``."""
        return as_of - timedelta(days=self.lookback_days)


DEFAULT_FORECAST = ForecastSettings()
