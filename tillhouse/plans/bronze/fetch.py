"""Fetch cart pages from the API and write them to the landing table."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.sources.feeds import CARTS
from tillhouse.sources.folders import DEFAULT_RUN
from tillhouse.sources.http import Transport, fetch, http_get
from tillhouse.sources.json_documents import PARSER_LIMIT
from tillhouse.sources.tables import ensure_parallelism
from tillhouse.storage.warehouse import Warehouse


def build_cart_requests(
    spark: SparkSession, urls: Sequence[str], run_id: int = DEFAULT_RUN
) -> DataFrame:
    """Build one request per URL for the given run, each with a new unique ``response_id``."""
    indexes = pa.array(range(len(urls)), pa.int64())
    url_table = pa.table({"number": indexes, "url": pa.array(urls, pa.string())})
    return spark.createDataFrame(url_table).select(
        F.xxhash64(F.lit(uuid.uuid4().hex), "number").alias("response_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        "url",
    )


def land_cart_pages(
    warehouse: Warehouse,
    requests: DataFrame,
    url_col: str = "url",
    transport: Transport = http_get,
    connections: int = 8,
) -> DataFrame:
    """Send each request once, append the responses to the landing table, and return the new rows.

    ``requests`` has ``response_id``, ``run_id`` and ``url``; ``url_col`` can name another column to
    fetch from, such as a mirror URL. Each response is stored with its ``outcome`` (``no_answer``,
    ``http_error``, ``not_json`` or ``ok``), ``body_bytes`` and ``cart_count``.

    The body is stored unchanged if it is ``ok`` or exceeds the parser's limits (outcome
    ``parser_limit``). Any other response is stored with a null body, so that the load fails the
    run instead of committing it with a missing page.
    """
    responses = fetch(
        ensure_parallelism(requests, CARTS.id_column), url_col, transport, connections
    )
    outcome = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(F.col("rejection") != "no_array", F.col("rejection"))
        .otherwise("ok")
    )
    validated = CARTS.format.documents(responses).withColumns(
        {
            "received_at": utc_now(),
            "body": F.when(outcome.isin("ok", PARSER_LIMIT), F.col("body")),
        }
    )
    pages = validated.select(
        *CARTS.landing_schema.names,
        outcome.alias("outcome"),
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.array_size("elements").cast("long").alias("cart_count"),
    )
    with warehouse.commit() as commit:
        return commit.append(CARTS.landing_table, pages)
