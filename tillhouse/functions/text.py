"""Clean and normalize source text for matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters, returning null if it is blank."""
    return F.translate(
        trim_to_null(email), string.ascii_uppercase, string.ascii_lowercase
    )


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number, returning null if it has no digits."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(""))


def extract_distinct_words(name: Column | str) -> Column:
    """Return the sorted, distinct, lowercase alphanumeric tokens in a name."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.sort_array(F.array_distinct(words))
