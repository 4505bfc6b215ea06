"""Tokenize text with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from thermotide.llm.arrays import RaggedArray
from thermotide.llm.tasks import with_text_results
from thermotide.operators.tiles import ColumnBatch

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization applied before BPE merges. Splits text into contractions, letters, digits,
# other symbols and whitespace.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LONG_RUN = 4_096

# True for bytes that never end a UTF-8 whitespace character. U+3000 is the highest such character.
_ENDS_WORD = np.ones(256, dtype=bool)
_ENDS_WORD[
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()]
] = False

_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_WORD_LENGTH = 24


class _TokenCountCache(dict):
    """Size-limited cache of token counts by word. Only short words are cached."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode

    def __missing__(self, word: str) -> int:
        count = len(self._encode(word))
        if len(word) <= _MAX_CACHED_WORD_LENGTH and len(self) < _MAX_CACHED_WORDS:
            self[word] = count
        return count


class Tokenizer:
    """BPE tokenizer loaded from a vocabulary file with one base64 token and its rank per line.

    The default vocabulary is in the directory set by the ``TOKENIZER_DIR`` environment variable.
    Only the driver reads the file. ``end_of_text``, the next unused id, terminates every document.
    """

    def __init__(self, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, vocab_path.read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(self._ranks.values()) + 1

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "end_of_text": self.end_of_text}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _word_counts(self) -> _TokenCountCache:
        return _TokenCountCache(self._encoding.encode_ordinary)

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text and append the end-of-text token."""
        parts = [
            self._encoding.encode_to_numpy(part) for part in _split_long_runs(text)
        ]
        return np.concatenate(
            [*parts, [self.end_of_text]], dtype=np.int32, casting="unsafe"
        )

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return ``len(encode(text))`` for each non-null text, encoding each distinct word once."""
        words, bounds = _split_at_word_ends(texts)
        is_oversized = pc.greater_equal(pc.binary_length(words), _LONG_RUN)
        dict_encoded = pc.if_else(is_oversized, "", words).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        tokens_per_word = np.fromiter(
            map(self._word_counts.__getitem__, distinct_words), np.int64
        )
        counts_by_text = RaggedArray(
            tokens_per_word[dict_encoded.indices.to_numpy()], bounds
        )
        counts = counts_by_text.sums() + 1
        # Encode these texts in full, since an oversized word's split points depend on its offset.
        for text_idx in np.unique(counts_by_text.owners(np.flatnonzero(is_oversized))):
            counts[text_idx] = len(self.encode(texts[text_idx].as_py()))
        return counts

    def decode(self, tokens: list[int]) -> str:
        return self._encoding.decode(
            [token for token in tokens if token != self.end_of_text]
        )

    def with_token_counts(
        self, documents: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Add an ``n_tokens`` column. Null or empty text counts only the end-of-text token."""
        tokenizer_bc = documents.sparkSession.sparkContext.broadcast(self)

        def count_tokens(texts: pa.Array) -> ColumnBatch:
            return {"n_tokens": tokenizer_bc.value.counts(texts)}

        return with_text_results(documents, text_column, count_tokens, "n_tokens long")

    def with_tokens(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``tokens`` column of token ids, consistent with ``with_token_counts``."""
        tokenizer_bc = documents.sparkSession.sparkContext.broadcast(self)

        def encode_batch(texts: pa.Array) -> ColumnBatch:
            return {
                "tokens": [
                    tokenizer_bc.value.encode(text) for text in texts.to_pylist()
                ]
            }

        return with_text_results(
            documents, text_column, encode_batch, "tokens array<int>"
        )


def _split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space follows a word; return the parts and each text's start index.

    Tokens never span these boundaries, so a text's token count is the sum over its parts.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    text_starts = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    before_spaces = np.flatnonzero(data[1:] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[before_spaces + 1] = _ENDS_WORD[data[before_spaces]]
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_starts)


def _split_long_runs(text: str) -> Iterator[str]:
    """Split ``text`` only within very long words or whitespace runs, where BPE is quadratic."""
    start = 0
    for end in range(_LONG_RUN, len(text), _LONG_RUN):
        window = text[end - _LONG_RUN : end]
        if window.split(maxsplit=1) in ([], [window]):
            yield text[start:end]
            start = end
    yield text[start:]
