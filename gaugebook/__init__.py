"""Load, forecast, test and analyze daily weather series on Apache Spark."""

from gaugebook.session import build_session
from gaugebook.settings import ForecastSettings, RunClock
from gaugebook.sources.store import Store

__all__ = ["ForecastSettings", "RunClock", "Store", "build_session"]
