"""Parse JSON text that exceeds the VARIANT limits on size, nesting depth or string length.

``from_json`` streams through a document, skips unrequested fields, and has configurable limits. It
is lenient by default, so the options below enforce standard JSON.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD_COLUMN = "_failure"
# VARIANT construction is recursive, so limit the depth to avoid a stack overflow.
MAX_NESTING_DEPTH = 2_500
# Hard-coded in the parser.
MAX_KEY_LENGTH = 50_000
LIMITS_DESCRIPTION = f"128 MiB a record, {MAX_NESTING_DEPTH} levels of nesting, {MAX_KEY_LENGTH} characters a key"

_UNLIMITED = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "maxNestingDepth": str(MAX_NESTING_DEPTH),
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
_OVERLONG_KEY_PATTERN = rf'"(?:[^"\\]|\\.){{{MAX_KEY_LENGTH + 1},}}+"\s*+:'
_OVERLONG_KEY_SCAN_PATTERN = rf'\A(?:[^"]++|(?!{_OVERLONG_KEY_PATTERN})"(?:[^"\\]++|\\.)*+")*+{_OVERLONG_KEY_PATTERN}'


def parse_json_fields(text: Column, fields: str) -> Column:
    """Parse top-level ``fields`` into a struct with ``CORRUPT_RECORD_COLUMN`` (null on success)."""
    return F.from_json(
        text, f"{fields}, {CORRUPT_RECORD_COLUMN} string", _PARSER_OPTIONS
    )


def keys(text: Column) -> Column:
    """Return the top-level keys of an object that is either very large or exceeds another limit."""
    as_map = F.from_json(text, "map<string, variant>", _PARSER_OPTIONS)
    return F.coalesce(F.json_object_keys(text), F.map_keys(as_map))


def is_single_json_value(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value, of any size and depth.

    The parser ignores trailing content after the first value, so the text is wrapped and followed
    by a sentinel that the input cannot forge and the parser must reach. Two wrappers are checked
    because no trailing content is valid in both an object and an array.
    """
    sentinel = F.xxhash64(text)
    options = {**_PARSER_OPTIONS, "maxNestingDepth": _UNLIMITED}

    def is_valid_when_wrapped(opening: str, closing: str) -> Column:
        prefix = F.lit(f'{{"skipped":{opening}')
        suffix = F.lit(f'{closing},"seal":')
        wrapped = F.concat(
            prefix, F.try_validate_utf8(text), suffix, sentinel, F.lit("}")
        )
        expected = F.struct(
            sentinel.alias("seal"),
            F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN),
        )
        return F.from_json(
            wrapped, f"seal long, {CORRUPT_RECORD_COLUMN} string", options
        ).eqNullSafe(expected)

    return is_valid_when_wrapped("", "") & is_valid_when_wrapped("[", "]")


def has_overlong_key(text: Column) -> Column:
    """Check for a key over the parser's length limit, whether or not the JSON is valid."""
    return (F.octet_length(text) > MAX_KEY_LENGTH) & text.rlike(
        _OVERLONG_KEY_SCAN_PATTERN
    )
