"""Turning texts into token ids inside tasks, with the ``tokenizers`` library."""

import json
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.words import Words, concat_ranges, sum_segments

# A task remembers the ids of so many words of at most so many bytes, in about 150 MB.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 40

# Steps of a tokenizer definition that never act across white space, and that cut at it and drop it.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class Encoder:
    """A tokenizer that gives whole texts their ids, without added special tokens.

    Where the tokenizer drops white space, the ids of a text are those of its words, one after the
    other. Each word then goes through the tokenizer once instead of at every occurrence.
    """

    def __init__(
        self, definition: str, dtype: str, remembered: int = REMEMBERED_WORDS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = np.dtype(dtype)
        self._remembered = remembered
        self._known: dict[bytes, bytes] = {}
        self.word_by_word = _drops_whitespace(json.loads(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has. Null has none."""
        if not self.word_by_word:
            return self._tokenize(
                texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            )
        words = Words.of(texts)
        packed = self._look_up(words.vocabulary.to_numpy(zero_copy_only=False).tolist())
        sizes = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // self._dtype.itemsize
        )
        lengths = sizes[words.ids]
        positions = concat_ranges((np.cumsum(sizes) - sizes)[words.ids], lengths)
        ids = np.frombuffer(b"".join(packed), self._dtype)
        return ids[positions], sum_segments(lengths, words.counts)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > self._remembered:
            # Frequent words are met first, so the newer half is forgotten.
            self._known = dict(islice(self._known.items(), self._remembered // 2))
        packed = list(map(self._known.get, words))
        new = [place for place, ids in enumerate(packed) if ids is None]
        ids, counts = self._tokenize([words[place] for place in new])
        content = ids.tobytes()
        ends = (np.cumsum(counts) * ids.itemsize).tolist()
        for place, start, end in zip(new, [0, *ends], ends):
            packed[place] = content[start:end]
            if len(words[place]) <= LONGEST_REMEMBERED:
                self._known[words[place]] = packed[place]
        return packed

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        flat = np.fromiter(chain.from_iterable(ids), self._dtype)
        return flat, np.fromiter(map(len, ids), np.int64)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, dtype: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(definition, dtype)


def select_token_dtype(definition: str, end_id: int) -> str:
    """The narrowest little-endian unsigned type that holds every id."""
    largest = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    return "<u2" if largest < 1 << 16 else "<u4"


def _drops_whitespace(definition: dict) -> bool:
    """Whether no step of the tokenizer can see across white space or turn it into a token."""

    def steps(name: str, plural: str) -> list[dict]:
        step = definition.get(name)
        return step.get(plural, [step]) if step else []

    splitters = steps("pre_tokenizer", "pretokenizers")
    return (
        all(step in _LOCAL_NORMALIZERS for step in steps("normalizer", "normalizers"))
        and any(step in _WHITESPACE_PRE_TOKENIZERS for step in splitters[:1])
        and all(step["type"] == "ByteLevel" for step in splitters[1:])
        and all(
            [t["content"]] == t["content"].split()
            for t in definition.get("added_tokens", [])
        )
        and not definition["model"].get("dropout")
    )
