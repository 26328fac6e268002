"""Weather API clients that run on the executors."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugebook import schemas
from gaugebook.functions.numbers import finite_or_null
from gaugebook.operators.payloads import MIN_HTTP_ERROR_STATUS
from gaugebook.operators.skew import top_n_per_key

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits the number of requests repeated when a task fails.
REQUESTS_PER_TASK = 2000

Request = Mapping[str, Any]


@dataclass(frozen=True)
class ApiResponse:
    """The result of a single API call. All fields are ``None`` after a timeout."""

    http_status: int | None = None
    payload: str | None = None
    response_id: int | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the service returned a non-error HTTP status. The payload is validated at load time."""
        return self.http_status is not None and self.http_status < MIN_HTTP_ERROR_STATUS


@dataclass(frozen=True)
class RequestPolicy:
    """Retry, timeout and concurrency settings for API requests.

    Attributes:
        attempts: Maximum attempts per request, including the first.
        timeout_seconds: Timeout for each attempt.
        pause_seconds: Initial backoff delay, doubled for each subsequent retry.
        tasks: Number of Spark tasks making calls. Defaults to enough to keep tasks short and use every core.
        calls_per_task: Maximum concurrent calls per task.
    """

    attempts: int = 3
    timeout_seconds: float = 30.0
    pause_seconds: float = 1.0
    tasks: int | None = None
    calls_per_task: int = 4

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("attempts must be at least 1")


DEFAULT_POLICY = RequestPolicy()

Call = Callable[[Request, int, float], ApiResponse]


@dataclass(frozen=True)
class WeatherService:
    """A weather service client.

    Attributes:
        call: Makes one API call on an executor, given the request, 1-based attempt number and timeout
            in seconds. Raises ``OSError``, such as ``TimeoutError``, if no response is received.
        prepare: Adds any columns that ``call`` needs to the requests DataFrame.
    """

    call: Call
    prepare: Callable[[DataFrame, RequestPolicy], DataFrame] | None = None


def http_service(
    open_url: Callable[..., Any] = urllib.request.urlopen,
) -> WeatherService:
    """Create a live client that sends an HTTP GET to each request's ``url``."""

    def call(request: Request, _attempt: int, timeout_seconds: float) -> ApiResponse:
        try:
            response = open_url(request["url"], timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return ApiResponse(
                response.status, response.read().decode("utf-8", errors="replace")
            )

    return WeatherService(call)


def recorded_service(responses: DataFrame) -> WeatherService:
    """Create a client that replays each location's recorded responses in order, then times out."""

    def prepare(requests: DataFrame, policy: RequestPolicy) -> DataFrame:
        order_cols = ["run_ts", "response_id"]
        responses_by_location = (
            top_n_per_key(
                responses.dropDuplicates(["response_id"]),
                ["location_id"],
                order_cols,
                policy.attempts,
            )
            .groupBy("location_id")
            .agg(
                sort_array(
                    collect_list(struct(*order_cols, "http_status", "payload"))
                ).alias("recorded")
            )
        )
        return requests.join(responses_by_location, "location_id", "left")

    def call(request: Request, attempt: int, timeout_seconds: float) -> ApiResponse:
        recorded = request["recorded"] or []
        if attempt > len(recorded):
            raise TimeoutError(f"no answer within {timeout_seconds} seconds")
        response = recorded[attempt - 1]
        return ApiResponse(
            response["http_status"], response["payload"], response["response_id"]
        )

    return WeatherService(call, prepare)


def archived_service(archive: DataFrame, outages: DataFrame) -> WeatherService:
    """Create a client that serves historical date ranges from an archive of daily rows by ``location_id``.

    For locations in ``outages``, the first ``failed_calls`` attempts of every request fail.
    """

    def prepare(requests: DataFrame, _policy: RequestPolicy) -> DataFrame:
        request_key = ["location_id", "start_date", "end_date"]
        fields = {"time": col("weather_date").cast("string")}
        fields |= {
            field: finite_or_null(metric)
            for metric, field in schemas.SERVICE_FIELDS.items()
        }
        day_struct = struct(*(value.alias(name) for name, value in fields.items()))
        daily_arrays = struct(*(col("days")[name].alias(name) for name in fields))
        payloads = (
            archive.join(requests.select(request_key), "location_id")
            .filter(col("weather_date").between(col("start_date"), col("end_date")))
            .groupBy(request_key)
            .agg(sort_array(collect_list(day_struct)).alias("days"))
            .select(
                *request_key,
                to_json(struct(daily_arrays.alias("daily"))).alias("archived"),
            )
        )
        return requests.join(payloads, request_key, "left").join(
            outages, "location_id", "left"
        )

    def call(request: Request, attempt: int, timeout_seconds: float) -> ApiResponse:
        if attempt > (request["failed_calls"] or 0):
            return ApiResponse(200, request["archived"] or "{}")
        if (request["http_status"] or 0) < MIN_HTTP_ERROR_STATUS:
            raise TimeoutError(f"no answer within {timeout_seconds} seconds")
        return ApiResponse(request["http_status"])

    return WeatherService(call, prepare)


def fetch(
    requests: DataFrame, service: WeatherService, policy: RequestPolicy
) -> DataFrame:
    """Return one row per request with its final response and attempt count.

    Every action on the result calls the service again, so write it once and read it back.
    """
    schema = StructType.fromDDL(schemas.FETCH_RESULTS)
    arrow_schema = to_arrow_schema(schema)
    call = service.call

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.calls_per_task) as pool:
            for batch in batches:
                rows = pool.map(
                    lambda request: _call_with_retries(request, call, policy),
                    batch.to_pylist(),
                )
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    num_cores = requests.sparkSession.sparkContext.defaultParallelism
    num_partitions = policy.tasks or max(
        num_cores, -(-requests.count() // REQUESTS_PER_TASK)
    )
    prepared = service.prepare(requests, policy) if service.prepare else requests
    return prepared.repartition(num_partitions, "location_id").mapInArrow(
        fetch_partition, schema
    )


def _call_with_retries(
    request: Request, call: Call, policy: RequestPolicy
) -> dict[str, Any]:
    for attempt in range(1, policy.attempts + 1):
        try:
            response = call(request, attempt, policy.timeout_seconds)
        except (OSError, HTTPException):
            response = ApiResponse()
        if response.succeeded or attempt == policy.attempts:
            break
        time.sleep(policy.pause_seconds * 2 ** (attempt - 1))
    fetched_at = datetime.now(UTC).replace(tzinfo=None)
    return {
        **request,
        **vars(response),
        "fetched_at": fetched_at,
        "attempts": attempt,
        "succeeded": response.succeeded,
    }
