"""Small synthetic corpora and the edge cases that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.tables import create_df

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "a b bits block bucket component content copies count digest document end key kept n_words"
    " origin positions quality row score site size start target token unwanted version words"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate sentences of synthetic words, one sentence per line."""
    rng = random.Random(seed)
    syllables = "an be co dé er fi gü ha in jo ka lu me no or pa".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    lines = (" ".join(words[i : i + per_line]) for i in range(0, num_words, per_line))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def mutate_words(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), words_of(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Ünï çödé 😀 漢字\u00a0stays\u2003whole\x00and\x1fso\u0085on",
    "x" * 70_000,
    generate_prose(-1, 200_000),
    "tail without an end\r\n",
]


def documents(spark, texts, first_id: int = 0) -> DataFrame:
    """Build a DataFrame from texts or (ID, text) pairs, adding columns with conflicting names."""
    rows = [
        t if isinstance(t, tuple) else (n, t) for n, t in enumerate(texts, first_id)
    ]
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
