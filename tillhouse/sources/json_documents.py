"""Parse JSON documents that store their records in an array under a top-level key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import json_shape, json_text
from tillhouse.operators.nested import evaluate_once, explode_numbered_records

PARSER_LIMIT = "parser_limit"
_REQUEST_FAILED = "http_status IS NULL OR http_status BETWEEN 400 AND 599"


def parse_strictly(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into a VARIANT column named ``document``.

    The result is null unless the text is exactly one standard JSON value that fits in a VARIANT.
    Spark's parser ignores content after the first value, so ``[text, sentinel]`` is parsed to
    detect it. The sentinel is a hash of the text, which prevents the input from spoofing it.
    """
    # JSON allows duplicate keys (last value wins). Spark only supports this via a session config.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), F.try_validate_utf8(text), F.lit(","), sentinel, F.lit("]")
    )
    is_single_value = F.try_variant_get("sealed", "$[1]", "long") == sentinel
    return evaluate_once(
        evaluate_once(df, sealed=F.try_parse_json(wrapped)),
        document=F.when(is_single_value, F.variant_get("sealed", "$[0]", "variant")),
    )


def _limit_error() -> Column:
    message = f"%s (id %d) exceeds a limit of the JSON parser: {json_text.LIMITS_DESCRIPTION}."
    return F.raise_error(F.format_string(message, "delivery_name", "delivery_id"))


@dataclass(frozen=True)
class JsonEnvelope:
    """Parser for ``{key: [record, ...]}`` payloads in a ``body`` column.

    If the deliveries have an ``http_status`` column, failed requests are rejected without parsing.
    """

    key: str
    record: StructType

    def documents(self, deliveries: DataFrame) -> DataFrame:
        """Parse each delivery once.

        Adds ``document`` (a VARIANT), ``elements`` (the record array, or null) and ``rejection``
        (``http_error``, ``not_json`` or ``no_array`` if the entire delivery is unusable).

        Valid JSON that does not fit in one VARIANT has a null ``document``, and its elements are
        read with a streaming parser instead. If that also fails, the rejection is ``parser_limit``.
        """
        http_failed = F.expr(
            _REQUEST_FAILED if "http_status" in deliveries.columns else "false"
        )
        body = F.col("body")
        needs_fallback = ~http_failed & F.isnull("document")
        fallback = json_text.parse_json_fields(body, f"{self.key} array<variant>")
        parsed_df = evaluate_once(
            parse_strictly(deliveries, F.when(~http_failed, body)),
            of_document=F.try_variant_get(
                "document", f"$.{self.key}", "array<variant>"
            ),
            streamed=F.when(
                needs_fallback & json_text.is_single_json_value(body), fallback
            ),
            overlong=F.when(needs_fallback, json_text.has_overlong_key(body)),
        )
        is_corrupt = F.col("streamed")[json_text.CORRUPT_RECORD_COLUMN].isNotNull()
        elements = F.coalesce(
            "of_document", F.when(~is_corrupt, F.col("streamed")[self.key])
        )
        rejection = (
            F.when(http_failed, "http_error")
            .when(is_corrupt | F.col("overlong"), PARSER_LIMIT)
            .when(F.isnull("document") & F.isnull("streamed"), "not_json")
            .when(elements.isNull(), "no_array")
        )
        return parsed_df.withColumns({"elements": elements, "rejection": rejection})

    def member(self, key: str) -> Column:
        """Extract another top-level field from the output of ``documents`` as a VARIANT."""
        fallback = json_text.parse_json_fields(F.col("body"), f"{key} variant")[key]
        document_value = F.variant_get("document", f"$.{key}", "variant")
        return F.when(F.isnull("document"), fallback).otherwise(document_value)

    def judged(self, deliveries: DataFrame) -> DataFrame:
        """Parse the deliveries and validate their elements against the record schema.

        Adds ``verdicts`` (one result per element) and ``sound`` (whether all are valid) to the
        output of ``documents``. A document that exceeds the parser limits cannot be validated and
        raises an error identifying the delivery.
        """
        validation_results = F.when(
            F.col("rejection") == PARSER_LIMIT, _limit_error()
        ).otherwise(json_shape.elements_match_schema("elements", self.record))
        is_valid = F.expr("array_contains(verdicts, false) IS FALSE")
        validated_df = evaluate_once(
            self.documents(deliveries), verdicts=validation_results
        )
        return validated_df.withColumn("sound", is_valid)

    def records(self, deliveries: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return typed records with their validation results, as described in ``Feed.records``."""
        is_valid = F.col("sound")
        typed_record = F.when(is_valid, F.col("value").try_cast(self.record))
        messages = F.transform(
            self._faults(), lambda e: F.concat_ws(" at ", e.fault, e.path)
        )
        reason = F.when(~is_valid, F.array_join(messages, "; ")).alias("reason")
        records = evaluate_once(
            self._elements(self.judged(deliveries), keep_cols), typed=typed_record
        )
        return records.select(
            *keep_cols, "record_no", is_valid, reason, "content", "typed.*"
        )

    def faults(self, deliveries: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return one row per validation error with its ``path`` (``$`` for the document root)."""
        invalid_documents = self.judged(deliveries).filter("NOT sound")
        invalid_records = self._elements(invalid_documents, keep_cols).filter(
            "NOT sound"
        )
        return invalid_records.select(*keep_cols, F.inline(self._faults()))

    def unloaded_fields(self, deliveries: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return one row per valid document and ``path`` of a key that is not loaded."""
        document_keys = F.map_keys(F.col("document").try_cast("map<string, variant>"))
        keys = F.coalesce(document_keys, json_text.keys(F.col("body")), _limit_error())
        nested_paths = json_shape.find_undeclared_keys(
            "elements", self.record, self.key
        )
        paths = F.array_union(F.array_remove(keys, self.key), nested_paths)
        return (
            self.judged(deliveries)
            .filter("sound")
            .select(*keep_cols, F.explode(paths).alias("path"))
        )

    def _elements(self, validated_df: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Explode to one row per element with its ``value`` and, if invalid, raw ``content``."""
        # Read invalid records from the raw text: a VARIANT would sort keys and print 5.0 as 5.
        raw_records = json_text.parse_json_fields(
            F.col("body"), f"{self.key} array<string>"
        )[self.key]
        elements = F.arrays_zip(
            F.col("verdicts").alias("sound"),
            F.col("elements").alias("value"),
            F.coalesce(F.when(~F.col("sound"), raw_records), F.array()).alias("text"),
        )
        documents = validated_df.withColumn(
            "rejected_body", F.expr("if(rejection IS NULL, NULL, body)")
        )
        exploded_df = explode_numbered_records(
            documents, elements, [*keep_cols, "rejection", "rejected_body"]
        )
        return exploded_df.selectExpr(
            *keep_cols,
            "record_no",
            "rejection",
            "record.value",
            "coalesce(record.sound, rejection IS NULL) AS sound",
            "if(NOT record.sound, coalesce(record.text, 'null'), rejected_body) AS content",
        )

    def _faults(self) -> Column:
        """Return an ``_elements`` row's validation errors, with paths from the document root."""
        record_path = F.format_string(f"{self.key}[%d]", F.col("record_no") - 1)
        record_errors = F.transform(
            json_shape.faults("value", self.record),
            lambda error: error.withField("path", F.concat(record_path, error.path)),
        )
        document_errors = F.expr("array(struct('$' AS path, rejection AS fault))")
        return F.when(F.isnull("rejection"), record_errors).otherwise(document_errors)
