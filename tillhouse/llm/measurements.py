"""Text quality metrics used by rules and classifiers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_text_columns
from tillhouse.llm.tasks import Batches, split_batches, map_batches
from tillhouse.llm.words import Words, concat_ranges, mix64, sum_segments

REPEAT_NGRAM_SIZE = 8
WHITESPACE = " \t\n\v\f\r"

# Words are split on ASCII whitespace. Lines are split on \n, and blank lines are not counted.
METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words inside runs of eight words that occur twice or more, the first too",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words of several characters whose letters are all capitals",
    "n_stutter_words": "words that equal the word before",
    "n_top_word": "occurrences of the most frequent word",
    "n_distinct_words": "different words",
    "n_lines": "lines",
    "line_chars": "code points in lines",
    "dup_line_chars": "code points in lines that equal an earlier line",
    "n_ended_lines": "lines that end like a sentence",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}


def compute_metrics(documents: DataFrame, **passthrough: Column) -> DataFrame:
    """Return ``doc_id``, the ``passthrough`` columns and all ``METRICS`` for each row's full text.

    Null text is treated as empty.
    """
    texts = select_text_columns(documents, **passthrough)
    fields = [texts.drop("text").schema.toDDL(), *(f"{name} long" for name in METRICS)]
    return map_batches(texts, _compute_batch_metrics, ", ".join(fields))


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide one metric by another, clamping the denominator to at least 1 so that 0/0 is 0."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _compute_batch_metrics(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"])
        metrics = {
            **_compute_word_metrics(words),
            **_compute_repetition_metrics(words),
            **_compute_line_metrics(batch["text"]),
        }
        passthrough = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        counts = {name: metrics[name].astype(np.int64) for name in METRICS}
        yield pa.record_batch({**passthrough, **counts})


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _compute_word_metrics(words: Words) -> dict[str, np.ndarray]:
    """Compute word metrics per text, evaluating each distinct word in the batch only once."""
    vocabulary = words.vocabulary.view(pa.large_string())
    lengths = _to_numpy(pc.utf8_length(vocabulary))
    is_uppercase = pc.match_substring_regex(vocabulary, r"^\PL*\p{Lu}[\PL\p{Lu}]*$")
    per_word = {
        "word_chars": lengths,
        "n_symbols": _to_numpy(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_letter_words": _to_numpy(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": _to_numpy(is_uppercase) & (lengths > 1),
    }
    totals = {
        name: sum_segments(values[words.ids], words.counts)
        for name, values in per_word.items()
    }
    return {"n_words": words.counts, **totals}


def _compute_repetition_metrics(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    keys = words.owners * len(words.vocabulary) + words.ids
    # Sorting only reorders words within each text, so words.owners stays aligned.
    starts = np.flatnonzero(np.diff(np.sort(keys), prepend=-1))
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        top_word_counts, words.owners[starts], np.diff(starts, append=len(keys))
    )
    return {
        "n_repeat_words": sum_segments(_repeated_ngram_mask(words), words.counts),
        "n_stutter_words": sum_segments(np.diff(keys, prepend=-1) == 0, words.counts),
        "n_top_word": top_word_counts,
        "n_distinct_words": np.bincount(words.owners[starts], minlength=n_texts),
    }


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    hashes, counts = words.shingles(REPEAT_NGRAM_SIZE)
    keys = mix64(hashes) + np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        pa.array(keys), pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    starts = concat_ranges(words.firsts, counts)[_to_numpy(is_repeated)]
    mask = np.zeros(len(words.ids), np.bool_)
    for offset in range(REPEAT_NGRAM_SIZE):
        mask[starts + offset] = True
    return mask


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    doc_indices = _to_numpy(pc.list_parent_indices(lines_by_text))
    trimmed = pc.ascii_trim(lines, WHITESPACE)
    is_nonblank = _to_numpy(pc.not_equal(trimmed, ""))

    keys = doc_indices * len(lines) + _to_numpy(lines.dictionary_encode().indices)
    is_duplicate = np.ones(len(lines), np.bool_)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    lengths = _to_numpy(pc.utf8_length(lines))
    per_line = {
        "n_lines": 1,
        "line_chars": lengths,
        "n_dup_lines": is_duplicate,
        "dup_line_chars": is_duplicate * lengths,
        "n_ended_lines": _to_numpy(pc.match_substring_regex(trimmed, "[.!?\"'”»。]$")),
        "n_bullet_lines": _to_numpy(pc.match_substring_regex(trimmed, "^[-*•‣◦] ")),
        "n_ellipsis_lines": _to_numpy(
            pc.match_substring_regex(trimmed, r"(\.\.\.|…)$")
        ),
    }
    return {
        name: np.bincount(doc_indices, is_nonblank * values, len(texts))
        for name, values in per_line.items()
    }
