"""Fetch URLs in parallel on the executors."""

import http.client
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

Transport = Callable[[str], tuple[int, bytes | None]]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(address: str, timeout: float = 30.0) -> tuple[int, bytes | None]:
    """Send a GET request and return the response status and body.

    Only HTTP and HTTPS are allowed, so a URL cannot be used to read an executor's local files.
    """
    if urllib.parse.urlsplit(address).scheme not in ("http", "https"):
        raise ValueError(f"Not an HTTP or HTTPS address: {address}")
    try:
        with urllib.request.urlopen(address, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        with error:
            return error.code, error.read()


def fetch(
    requests: DataFrame,
    address: str = "url",
    transport: Transport = http_get,
    connections: int = 8,
) -> DataFrame:
    """Fetch the URL in each row's ``address`` column once, adding ``http_status`` and ``body``.

    Both are null if a request gets no response; other requests continue. Each task makes up to
    ``connections`` concurrent requests. Every action on the result repeats the requests, so write
    it to storage before reusing it.
    """

    def fetch_url(url: str | None) -> tuple[int | None, bytes | None]:
        try:
            return transport(url) if url else (None, None)
        except (OSError, ValueError, http.client.HTTPException):
            return None, None

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Response bodies are much larger than URLs, so yield small chunks to limit memory use.
        chunk_size = 16 * connections
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    statuses, bodies = zip(
                        *pool.map(fetch_url, chunk.column(address).to_pylist())
                    )
                    chunk = chunk.append_column(
                        "http_status", pa.array(statuses, pa.int32())
                    )
                    yield chunk.append_column("body", pa.array(bodies, pa.binary()))

    response_fields = [
        StructField("http_status", IntegerType()),
        StructField("body", BinaryType()),
    ]
    responses = requests.mapInArrow(
        fetch_batches, StructType([*requests.schema, *response_fields])
    )
    return responses.withColumn("body", F.col("body").cast("string"))
