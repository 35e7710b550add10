"""Read source files from a directory as landing table rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Run id for deliveries that do not specify one.
DEFAULT_RUN = 0
# For a file chunk, the number of data records in the preceding chunks.
RECORD_OFFSET_COLUMN = "records_before"
_RUN_FOLDER_PATTERN = r".*/run_id=(-?\d+)/"


def file_options(pattern: str) -> dict[str, str]:
    """Return reader options that recursively select files whose names match a glob pattern."""
    return {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Load the matching files at or below ``path`` with Spark's ``binaryFile`` source."""
    return spark.read.format("binaryFile").options(**file_options(pattern)).load(path)


def decode_file_uri(uri: Column) -> Column:
    """Decode a percent-encoded file URI to the path format used by the ``binaryFile`` source."""
    without_empty_host = F.regexp_replace(uri, "^([^:/]+):///", "$1:/")
    return F.url_decode(F.replace(without_empty_host, F.lit("+"), F.lit("%2B")))


def list_empty_files(files: DataFrame) -> DataFrame:
    """Return the zero-byte input files. Spark emits no rows for them, but they must fail a run.

    They appear only in Spark's file index, which is converted to a DataFrame within the JVM.
    """
    spark = files.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(files._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    file_index = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    all_paths = file_index.select(decode_file_uri(F.col("value")).alias("path"))
    empty_files = all_paths.join(files.select("path"), "path", "left_anti")
    return empty_files.selectExpr(
        "path", "now() AS modificationTime", "binary('') AS content"
    )


def files_to_deliveries(files: DataFrame, landing_schema: StructType) -> DataFrame:
    """Convert file rows to a landing table's schema.

    A file under a ``run_id=<number>`` directory belongs to that run. Its id is a hash of its
    path and ``received_at`` is its modification time in UTC. Saved API responses are assigned
    HTTP status 200.
    """
    run_id = F.regexp_extract("path", _RUN_FOLDER_PATTERN, 1).try_cast("long")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    columns = {
        landing_schema.names[0]: F.xxhash64("path"),
        "run_id": F.coalesce(run_id, F.lit(DEFAULT_RUN)),
        "received_at": F.timestamp_add(
            "SECOND", F.unix_seconds("modificationTime"), epoch
        ),
        "url": F.col("path"),
        "file_name": F.col("path"),
        "http_status": F.lit(200),
        "body": F.col("content"),
    }
    landing_cols = [
        columns[field.name].cast(field.dataType).alias(field.name)
        for field in landing_schema
    ]
    return files.select(
        *landing_cols, *{RECORD_OFFSET_COLUMN}.intersection(files.columns)
    )
