"""Brute-force Python reference implementations that compute the operators' expected output."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from tokenizers import Tokenizer

from tests.llm.corpus import lower_ascii, words_of


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs(items: list, width: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(width))))


def shingle_set(text: str | None) -> set[tuple]:
    words = words_of(lower_ascii(text))
    return set(runs(words, min(5, len(words))))


def expected_near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [(d, len(shingles[d]), min(groups[d]), d == min(groups[d])) for d in texts]


def expected_base_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = runs(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def expected_base_secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    """Return sorted (start, rule index, secret type, end) tuples for the detected secrets."""
    key_names = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({key_names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    return sorted(
        (match.start(), rule_index, secret_type, match.end())
        for rule_index, (secret_type, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )


def expected_contamination(
    texts: dict, items: list[tuple]
) -> dict[int, tuple[int, set, list]]:
    """Return each document's word count, contaminated positions and matching benchmark IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for item_ngram in runs(tokenize(text), min(10, len(tokenize(text)))):
            item_ids_by_ngram[item_ngram].add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(runs(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (
            len(words),
            matched_positions,
            sorted(map(str, matched_ids - {None})),
        )
    return result


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_offsets(rows: list[tuple[int, str | None]]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offset = 0
    result = []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        result.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return result


def expected_source_targets(sizes: dict, weights: dict, budget=1, max_epochs=3) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = Fraction(budget) * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(Fraction(weights[source]) for source in uncapped)
        shares = {
            source: remaining * Fraction(weights[source]) / (total_weight or 1)
            for source in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in {**shares, **capped}.items()
            }
        capped.update(newly_capped)


def expected_line_dedup(
    texts: dict[int, str | None],
) -> dict[int, tuple[str | None, list]]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (n, line.strip(" \t\v\f\r"))
            for n, line in enumerate(lines)
            if words_of(line)
        ]
        for window in runs(non_blank, 3):
            line_numbers, content = zip(*window)
            if content in seen:
                removed.update(line_numbers)
            seen.add(content)
        remaining = "\n".join(line for n, line in enumerate(lines) if n not in removed)
        result[doc_id] = (None if text is None else remaining), sorted(removed)
    return result


def expand_spans(spans: list[dict]) -> list[int]:
    return [
        position for span in spans for position in range(span["start"], span["end"])
    ]
