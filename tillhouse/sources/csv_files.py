"""Parsing and validation of CSV files with per-file headers."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import convert
from tillhouse.functions.csv_text import has_unclosed_quote, split_fields, split_records
from tillhouse.operators.nested import evaluate_once, explode_numbered_records
from tillhouse.schemas import TIMESTAMP_NTZ, DOUBLE, LONG, TEXT
from tillhouse.sources.folders import RECORD_OFFSET_COLUMN

# The string converter for each declared type, and the fault code reported when parsing fails.
_CONVERSIONS = {
    TEXT: convert.null_if_missing,
    LONG: convert.to_long,
    DOUBLE: convert.to_double,
    TIMESTAMP_NTZ: convert.to_day_first_time,
}
_PARSE_FAULTS = {LONG: "bad_number", DOUBLE: "bad_number", TIMESTAMP_NTZ: "bad_date"}
_REJECTED_CONDITION = "size(absent) > 0"


def _build_fault_sql(column_name: str, fault: str, raw_value: str = "NULL") -> str:
    """Build the SQL for a fault struct. ``column_name`` and ``raw_value`` are SQL expressions."""
    fields_sql = f"{column_name} AS column_name, '{fault}' AS fault, string({raw_value}) AS raw_value"
    return f"struct({fields_sql})"


def _record_offset(files: DataFrame) -> Column:
    return (
        F.coalesce(RECORD_OFFSET_COLUMN, F.lit(0))
        if RECORD_OFFSET_COLUMN in files.columns
        else F.lit(0)
    )


@dataclass(frozen=True)
class CsvLayout:
    """A CSV format, read from a binary ``body`` column.

    ``columns`` are matched by exact header name, in any order. ``required`` columns need a value.
    A row with ``records_before`` is a file chunk, whose records keep their file-level numbering.
    """

    columns: StructType
    required: tuple[str, ...]
    encoding: str

    def files(self, deliveries: DataFrame) -> DataFrame:
        """Split each delivery once into its ``header`` names and its data ``records``."""
        with_lines = evaluate_once(
            deliveries, lines=split_records(F.decode("body", self.encoding))
        )
        header = F.coalesce(split_fields(F.get("lines", 0)), F.array())
        return evaluate_once(
            with_lines, header=header, records=F.slice("lines", 2, F.size("lines"))
        )

    def split(self, files: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Explode ``files`` into one row per record: ``record_no``, ``record`` text and ``fields``.

        ``ragged`` flags an unclosed quote or a field count that differs from the header's, and
        ``raw`` holds the unparsed text of each declared column present in the record.
        """
        positions_sql = ", ".join(
            f"int(array_position(header, '{name}'))" for name in self.columns.names
        )
        layout_cols = {
            "width": F.size("header"),
            "places": F.expr(f"array({positions_sql})"),
            "last_no": F.size("records"),
            "skipped": _record_offset(files),
        }
        df = explode_numbered_records(
            evaluate_once(files, **layout_cols),
            F.col("records"),
            [*keep_cols, *layout_cols],
        )

        record = F.col("record")
        # An unclosed quote runs to the end of the file, so only the last record can have one.
        is_truncated = F.expr("record_no = last_no") & has_unclosed_quote(record)
        is_malformed = record.isNotNull() & (
            F.expr("size(fields) != width") | is_truncated
        )
        raw_fields_sql = ", ".join(
            f"get(fields, places[{index}] - 1) AS {name}"
            for index, name in enumerate(self.columns.names)
        )
        df = evaluate_once(
            df.withColumn("fields", split_fields(record)), ragged=is_malformed
        )
        file_record_no = F.col("skipped") + F.col("record_no")
        return df.withColumns(
            {"record_no": file_record_no, "raw": F.expr(f"struct({raw_fields_sql})")}
        )

    def records(self, deliveries: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return validated, typed records in the format described by ``Feed.records``."""
        reasons_sql = (
            "transform(faults, found -> found.fault || ' at ' || found.column_name)"
        )
        return self._judged(self.files(deliveries), keep_cols).selectExpr(
            *keep_cols,
            "record_no",
            "sound",
            f"if(sound, NULL, array_join({reasons_sql}, '; ')) AS reason",
            "if(sound, NULL, coalesce(rejected_body, record)) AS content",
            *self.columns.names,
        )

    def faults(self, deliveries: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return one row per fault, with ``record_no`` (0 for the header) and ``column_name``."""
        invalid_records = self._judged(self.files(deliveries), keep_cols).filter(
            "NOT sound"
        )
        return invalid_records.select(*keep_cols, "record_no", F.inline("faults"))

    def unloaded_fields(self, deliveries: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return one row per valid file and undeclared header name, reported as ``path``.

        ``keep_cols`` must uniquely identify a file. Only files with extra columns are validated.
        """
        extra_cols = F.array_except("header", F.lit(self.columns.names))
        files = (
            self.files(deliveries)
            .withColumn("extras", extra_cols)
            .filter("size(extras) > 0")
        )
        return (
            self._judged(files, [*keep_cols, "extras"])
            .groupBy(*keep_cols, "extras")
            .agg(F.bool_and("sound").alias("sound"))
            .filter("sound")
            .select(*keep_cols, F.explode("extras").alias("path"))
        )

    def _judged(self, files: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Parse and validate records, adding typed columns, the ``sound`` flag and ``faults``.

        ``faults`` is expensive to compute, so use it only for invalid records.
        """
        parsed = self.split(
            self._screened(files), [*keep_cols, "absent", "rejected_body"]
        ).withColumns(
            {
                c.name: _CONVERSIONS[c.dataType](F.col(f"raw.{c.name}"))
                for c in self.columns
            }
        )
        checks = list(self._field_checks())
        is_rejected = F.expr(_REJECTED_CONDITION)
        is_malformed = F.col("ragged")
        has_fault = reduce(
            or_, [is_rejected, is_malformed, *(failed for failed, _ in checks)]
        )
        field_faults = F.array(
            *(F.when(failed, F.expr(fault_sql)) for failed, fault_sql in checks)
        )
        header_faults_sql = (
            f"transform(absent, name -> {_build_fault_sql('name', 'missing_column')})"
        )
        faults = (
            F.when(is_rejected, F.expr(header_faults_sql))
            .when(is_malformed, F.array(F.expr(_build_fault_sql("'*'", "field_count"))))
            .otherwise(F.array_compact(field_faults))
        )
        return evaluate_once(parsed, sound=~has_fault.eqNullSafe(True)).withColumn(
            "faults", faults
        )

    def _screened(self, files: DataFrame) -> DataFrame:
        """Reject files with missing (``absent``) columns: set ``rejected_body`` and clear records.

        Only the first chunk of a rejected file is kept, to represent the whole file.
        """
        is_rejected = F.expr(_REJECTED_CONDITION)
        checked = evaluate_once(
            files, absent=F.array_except(F.lit(self.columns.names), "header")
        )
        checked = checked.filter((_record_offset(files) == 0) | ~is_rejected)
        return evaluate_once(
            checked.withColumn("records", F.when(~is_rejected, F.col("records"))),
            rejected_body=F.when(is_rejected, F.decode("body", self.encoding)),
        )

    def _field_checks(self) -> Iterator[tuple[Column, str]]:
        """Yield a (failure condition, fault SQL) pair for each field-level validation check."""
        for column in self.columns:
            name_sql = f"'{column.name}'"
            raw_col = f"raw.{column.name}"
            if column.name in self.required:
                yield convert.is_missing(F.col(raw_col)), _build_fault_sql(
                    name_sql, "missing_value"
                )
            if fault := _PARSE_FAULTS.get(column.dataType):
                parse_failed = F.isnull(column.name) & ~convert.is_missing(
                    F.col(raw_col)
                )
                yield parse_failed, _build_fault_sql(name_sql, fault, raw_col)
