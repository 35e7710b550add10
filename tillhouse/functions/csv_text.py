"""Parse CSV text stored in a column.

Spark's CSV reader requires files to share a header, and ``from_csv`` requires a single record with
a known field count. Source files each have their own header and may have ragged rows, so they are
split with regexes. These never backtrack, so matching takes linear time and constant stack space on
any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A doubled quote closes one part and opens the next. An unclosed part runs to the end of the input.
_QUOTED_PARTS = r'(?:"(?>[^"]*)"?+)++'
_CLOSED_QUOTED_PARTS = r'(?:"(?>[^"]*)")++(?!")'
# Only a quote at the start of a field opens a quoted part; any other quote is a literal.
_AT_FIELD_START = r"(?<![^,\n])"
_LITERAL_QUOTE = r'(?<=[^,\n])"'

_RECORD_PATTERN = rf'(?:(?>[^"\r\n]+)|{_AT_FIELD_START}{_QUOTED_PARTS}|"|\r(?!\n))++'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_PARTS})?+[^,]*)"
_BALANCED_QUOTES_PATTERN = (
    rf'\A(?:(?>[^"]+)|{_AT_FIELD_START}{_CLOSED_QUOTED_PARTS}|{_LITERAL_QUOTE})*+\z'
)
# Strips both quotes from the first quoted part, and only the closing quote from each later part.
_UNQUOTE_PATTERN = r'\A"([^"]*)"?|\G("[^"]*)"?'


def split_records(text: Column) -> Column:
    """Split CSV text into records on unquoted LF or CRLF, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def count_records(text: Column) -> Column:
    """Count the records in CSV text."""
    return F.regexp_count(text, F.lit(_RECORD_PATTERN))


def first_record(text: Column) -> Column:
    """Return the first record in CSV text, or null if there are none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, leaving the values otherwise unchanged."""
    quoted = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    unquoted = F.transform(quoted, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    is_single_part = F.locate('"', field, 2) == F.length(field)
    return (
        F.when(~field.startswith('"'), field)
        .when(is_single_part, F.replace(field, F.lit('"')))
        .otherwise(F.regexp_replace(field, _UNQUOTE_PATTERN, "$1$2"))
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether CSV text ends inside a quoted field, as in a truncated file."""
    return text.contains('"') & ~text.rlike(_BALANCED_QUOTES_PATTERN)
