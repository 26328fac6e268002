"""Look up the built-in queries and their SQL equivalents."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gaugebook.plans import (
    checks,
    forecasting,
    loading,
    models,
    publishing,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (loading, forecasting, publishing, checks, reports, models, streams)
_SQL_FOLDER = resources.files("gaugebook.plans") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a query's DuckDB SQL, which reads views of the input tables, and expand ``${file}`` includes."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{([\w/]+)\}", lambda match: "\n" + load_sql(match[1]), sql)
