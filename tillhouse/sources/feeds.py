"""The warehouse's three source feeds, their formats and their target bronze tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.nested import explode_child, flatten
from tillhouse.sources.csv_files import CsvLayout
from tillhouse.sources.folders import (
    RECORD_OFFSET_COLUMN,
    files_to_deliveries,
    list_empty_files,
    list_files,
)
from tillhouse.sources.json_documents import JsonEnvelope
from tillhouse.sources.large_csv import read_in_parts
from tillhouse.sources.tables import read_table, ensure_parallelism
from tillhouse.storage import files

DELIVERY_COLUMNS = ["delivery_id", "delivery_name", "run_id", "received_at"]
# Sort key that orders records from earliest to latest arrival.
ARRIVAL_ORDER = ["received_at", "delivery_id", "record_no"]


@dataclass(frozen=True)
class BronzeTable:
    """A flat table extracted from a feed's records.

    Each of ``fields`` is read from the record field of the same name, unless ``paths`` maps it to
    another path. ``per_element`` names an array to explode into one row per element.
    ``monthly_by`` names a timestamp column to partition by month; nulls get their own partition.
    """

    name: str
    fields: StructType
    paths: Mapping[str, str] = field(default_factory=dict)
    per_element: str | None = None
    monthly_by: str | None = None

    @property
    def stored_name(self) -> str:
        """The table's name in a warehouse or data directory."""
        return f"bronze_{self.name}"

    def extract(self, records: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Flatten ``records`` into the table's bronze columns, followed by ``keep_cols``."""
        rows = explode_child(records, self.per_element) if self.per_element else records
        paths = {name.lower(): self.paths.get(name, name) for name in self.fields.names}
        return flatten(rows, paths, keep_cols)

    def as_delivered(self, rows: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
        """Select the ``lead`` columns, then the bronze columns aliased to their source names."""
        return rows.select(
            *lead, *(F.col(name.lower()).alias(name) for name in self.fields.names)
        )


@dataclass(frozen=True)
class Feed:
    """A source system: its landing table, its files, their format and its bronze tables.

    Files over ``largest_whole`` bytes are parsed in parallel, in chunks of ``lines_per_part``
    lines. Only CSV supports chunking.
    """

    name: str
    landing_table: str
    id_column: str
    name_column: str
    file_suffix: str
    format: JsonEnvelope | CsvLayout
    tables: tuple[BronzeTable, ...]
    largest_whole: int | None = None
    lines_per_part: int = 20_000

    @property
    def file_pattern(self) -> str:
        """A glob pattern that matches the feed's file extension case-insensitively."""
        return "*." + "".join(
            f"[{letter}{letter.upper()}]" for letter in self.file_suffix
        )

    @property
    def landing_schema(self) -> StructType:
        """The schema of the feed's landing table."""
        return schemas.TABLES[self.landing_table]

    def is_large(self) -> Column:
        """Return a predicate for files whose ``length`` exceeds the chunking threshold."""
        return (
            F.lit(False)
            if self.largest_whole is None
            else F.col("length") > self.largest_whole
        )

    def read_parts(self, spark: SparkSession, path: str, wanted: Column) -> DataFrame:
        """Read the files at ``path`` that match ``wanted`` in chunks; see ``read_in_parts``."""
        return read_in_parts(
            spark, path, self.file_pattern, wanted, self.lines_per_part
        )

    def read_files(
        self, spark: SparkSession, path: str, whole: bool = False
    ) -> DataFrame:
        """Read deliveries from a file or directory.

        Unless ``whole`` is set, a large file produces one row per chunk, all with the file's id.
        """
        source_files = list_files(spark, path, self.file_pattern)
        is_chunked = F.lit(False) if whole else self.is_large()
        contents = (
            source_files.filter(~is_chunked)
            .drop("length")
            .unionByName(list_empty_files(source_files))
        )
        if not source_files.filter(is_chunked).isEmpty():
            chunks = self.read_parts(spark, path, is_chunked)
            contents = contents.unionByName(chunks, allowMissingColumns=True)
        return files_to_deliveries(contents, self.landing_schema)

    def read(
        self, spark: SparkSession, data_dir: str, whole: bool = False
    ) -> DataFrame:
        """Read deliveries from the feed's directory if it exists, else from its landing table."""
        feed_dir = f"{data_dir}/{self.name}"
        if files.exists(spark, feed_dir):
            return self.read_files(spark, feed_dir, whole)
        return read_table(spark, data_dir, self.landing_table)

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        """Distribute deliveries across cores and add ``delivery_id`` and ``delivery_name``."""
        offset_cols = {RECORD_OFFSET_COLUMN}.intersection(deliveries.columns)
        return ensure_parallelism(deliveries, self.id_column, *offset_cols).selectExpr(
            "*",
            f"{self.id_column} AS delivery_id",
            f"{self.name_column} AS delivery_name",
        )

    def records(
        self, deliveries: DataFrame, only_runs: DataFrame | None = None
    ) -> DataFrame:
        """Parse and validate deliveries, returning one typed row per record.

        The output has the ``DELIVERY_COLUMNS``, ``record_no``, the ``sound`` validity flag, the
        ``reason`` and raw ``content`` of invalid records, and the parsed values. An empty or wholly
        unusable delivery produces a single row with ``record_no`` 0. If ``only_runs`` is given,
        deliveries from other runs are treated as empty files instead of being parsed.
        """
        prepared = self.prepare(deliveries)
        if only_runs is not None:
            selected_runs = only_runs.select("run_id", F.lit(True).alias("wanted"))
            body = F.expr("if(wanted, body, left(body, 0))")
            prepared = lookup_join(
                prepared, selected_runs, ["run_id"], "left"
            ).withColumn("body", body)
        return self.format.records(prepared, DELIVERY_COLUMNS)

    def faults(self, deliveries: DataFrame) -> DataFrame:
        """Return one row per validation fault, with its delivery id and run id."""
        return self.format.faults(self.prepare(deliveries), [self.id_column, "run_id"])


def filter_valid_deliveries(records: DataFrame) -> DataFrame:
    """Return records from fully valid deliveries. ``records`` is read twice, so stage it first."""
    invalid_ids = records.filter("NOT sound").select("delivery_id").distinct()
    return lookup_join(
        records.filter("record_no > 0"), invalid_ids, ["delivery_id"], "left_anti"
    )


CARTS_TABLE = BronzeTable("carts", schemas.CART_FIELDS)
CART_PRODUCTS_TABLE = BronzeTable(
    "cart_products",
    schemas.CART_PRODUCT_FIELDS,
    per_element="products",
    paths={
        **{name: f"products.{name}" for name in schemas.PRODUCT_RECORD.names},
        "cart_id": "id",
        "product_id": "products.id",
    },
)
USERS_TABLE = BronzeTable("users", schemas.USER_FIELDS)
USER_ADDRESS_TABLE = BronzeTable(
    "user_address",
    schemas.USER_ADDRESS_FIELDS,
    paths={
        **{name: f"address.{name}" for name in schemas.ADDRESS_RECORD.names},
        "user_id": "id",
        "latitude": "address.coordinates.lat",
        "longitude": "address.coordinates.lng",
    },
)
RETAIL_TABLE = BronzeTable(
    "online_retail", schemas.RETAIL_FIELDS, monthly_by="invoicedate"
)

CARTS = Feed(
    name="carts",
    landing_table="cart_responses",
    id_column="response_id",
    name_column="url",
    file_suffix="json",
    format=JsonEnvelope("carts", schemas.CART_RECORD),
    tables=(CARTS_TABLE, CART_PRODUCTS_TABLE),
)
USERS = Feed(
    name="users",
    landing_table="user_documents",
    id_column="document_id",
    name_column="file_name",
    file_suffix="json",
    format=JsonEnvelope("users", schemas.USER_RECORD),
    tables=(USERS_TABLE, USER_ADDRESS_TABLE),
)
RETAIL = Feed(
    name="retail",
    landing_table="retail_files",
    id_column="file_id",
    name_column="file_name",
    file_suffix="csv",
    format=CsvLayout(
        schemas.RETAIL_FIELDS, required=("Quantity",), encoding="ISO-8859-1"
    ),
    tables=(RETAIL_TABLE,),
    largest_whole=8 << 20,
)

# Listed in load order.
FEEDS = (CARTS, USERS, RETAIL)
BRONZE_TABLES = tuple(table for feed in FEEDS for table in feed.tables)
