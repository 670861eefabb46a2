"""Fetch extracts from URLs on the executors."""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import create_local_dataframe, ship_library
from ordermill.sources.downloads import read_extract_files

try:
    import requests
except ImportError:
    requests = None

type Timeouts = tuple[float, float]
type Response = tuple[int | None, bytes | None]

# Connect and read timeouts, in seconds.
TIMEOUTS = (10, 60)
# Use enough tasks that a slow host delays only a small share of the files.
TASKS_PER_CORE = 16


def is_url(location: str) -> bool:
    """Return whether a location is a URL for :func:`fetch_urls` rather than a path for Spark."""
    return location.startswith(("http://", "https://", "file://"))


def get_url(url: str, timeouts: Timeouts) -> Response:
    """Return a URL's status code and content. The body of an error response is never downloaded."""
    if url.startswith("file:"):
        with urlopen(url) as file:
            return 200, file.read()
    if requests is None:
        raise RuntimeError(
            "fetching over HTTP needs the package 'requests' on the executors"
        )
    with requests.get(url, timeout=timeouts, stream=True) as response:
        return response.status_code, (
            response.content if response.status_code < 400 else None
        )


def fetch_urls(
    spark: SparkSession,
    urls: Sequence[str],
    run_at: datetime,
    timeouts: Timeouts = TIMEOUTS,
    get: Callable[[str, Timeouts], Response] = get_url,
) -> DataFrame:
    """Return one download row per ``http``, ``https`` or ``file`` URL, numbered in input order.

    The status is null if there was no response or the body is not UTF-8. ``get`` overrides the
    transport, e.g. to add credentials. Every action on the result fetches the URLs again, so
    checkpoint it before reusing it.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                try:
                    status, content = get(url, timeouts)
                    body = None if content is None else content.decode("utf-8-sig")
                except (OSError, UnicodeDecodeError):
                    status, body = None, None
                yield (
                    batch.slice(index, 1)
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )

    ship_library(spark)
    input_schema = "download_id bigint, url string"
    num_tasks = min(len(urls), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return (
        create_local_dataframe(spark, enumerate(urls), input_schema)
        .repartitionByRange(max(num_tasks, 1), "download_id")
        .mapInArrow(fetch_partition, f"{input_schema}, http_status int, body string")
        .select(
            "download_id", F.lit(run_at).alias("run_at"), "url", "http_status", "body"
        )
    )


def read_extract_urls(
    spark: SparkSession, urls: Sequence[str], timeouts: Timeouts = TIMEOUTS
) -> DataFrame:
    """Fetch ``urls`` and return the records of the valid extracts, with values as strings."""
    return read_extract_files(fetch_urls(spark, urls, datetime.now(UTC), timeouts))
