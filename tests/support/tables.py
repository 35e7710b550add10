"""Helpers for writing and reading test tables and comparing results."""

import inspect
import io
import math
import uuid
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import TABLES


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(data_dir, **tables) -> str:
    """Append rows (dicts or tuples) to each named table as a Parquet file; missing values are null."""
    for name, rows in tables.items():
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(TABLES[name], rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def write_files(output_dir, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        path = Path(output_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in (Path(data_dir) / f"{table}.parquet" for table in TABLES):
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'"
                )
        return pa.table(connection.sql(sql))


def read_reference_sql(job) -> str:
    """Read the SQL file, stored next to the job's module, that defines its expected result."""
    return (
        Path(inspect.getfile(job))
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert the rows are equal as multisets. Doubles may differ by the relative ``tolerance``."""

    def sort_key(row):
        return [(value is not None, value) for value in row]

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=tolerance) if both_floats else a == b

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(actual_df: DataFrame, job, data_dir: str) -> None:
    expected = query_duckdb(data_dir, read_reference_sql(job))
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected, tolerance=1e-12)
