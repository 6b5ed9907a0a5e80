"""Encode texts with a tokenizer file, at the speed of a dictionary lookup per word.

Tokenizers that drop white space encode every word on its own, so the ids of a text are the ids of its words in
order.  `TextEncoder` keeps the ids of words it has met and asks the tokenizer only for new ones.  Tokenizers for
which this does not hold encode whole texts.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

#: Words kept per Python worker (about 150 bytes each); beyond it the memory starts afresh.
MAX_WORDS = 1_500_000
#: Longer words are encoded each time they occur.
MAX_WORD_BYTES = 64
#: Punctuation that may follow a word without changing how the word itself is split.
TAIL = b".,;:!?#$%&*|)\"-"


class WordIds(dict):
    """Ids of lower-case words; a missing word is encoded on first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model, self.normal, self.split = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(TAIL)
        if core and len(core) < len(word) and core[-1:].isalnum():
            ids = self[core] + self[word[len(core):]]
        elif word.isalpha():  # plain letters need no normalizing or splitting
            ids = _packed([t.id for t in self.model.tokenize(word.decode())])
        else:
            parts = self.split.pre_tokenize_str(self.normal.normalize_str(word.decode()))
            ids = _packed([t.id for part, _ in parts for t in self.model.tokenize(part)])
        if len(word) <= MAX_WORD_BYTES:
            self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordIds(self.tokenizer)
        probe = "Ab, \n 1c d's"
        self.by_word = bool(self.words.normal and self.words.split) and self._whole(probe) == self._joined(probe)

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.encode().lower().split()))

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a null text has none."""
        if not text:
            return b""
        if not self.by_word or "<|" in text:  # may hold special tokens, which depend on case
            return self._whole(text)
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        return self._joined(text)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer file."""
    return TextEncoder(path)


def values(column: pa.Array | pa.ChunkedArray, size: int = 256) -> Iterator:
    """The values of an Arrow column as Python objects, converted in short slices to bound memory."""
    for start in range(0, len(column), size):
        yield from column.slice(start, size).to_pylist()


def per_text(function: Callable[[str | None], object], result: T.DataType) -> Callable[[Column | str], Column]:
    """Apply a Python function to each text of a column, in Arrow batches."""
    kind = to_arrow_type(result)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([function(x) for x in values(texts)], kind)

    return F.arrow_udf(run, result)
