"""Split batches of texts into words and represent each word as a 64-bit hash."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from thermotide.llm.arrays import RaggedArray, mix64, concat_ranges

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hashing is vectorized for words up to this size. Longer words are rare and hashed individually.
_MAX_SHORT_WORD_BYTES = 48


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Words are delimited by ASCII whitespace.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: a list of word ``hashes`` per text, and word offsets into ``data``."""

    hashes: RaggedArray
    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Return each word's ``size``-byte prefix (at most eight bytes) as a uint64."""
        return _read_uint64(
            self.data, self.starts, np.minimum(self.ends - self.starts, size)
        )

    def character_spans(
        self, text_idx: int, spans: list[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert non-empty word spans in one text to code point spans."""
        if not spans:
            return []
        text_start, text_end = self.text_starts[text_idx : text_idx + 2]
        start_word, end_word = (np.array(spans) + self.hashes.bounds[text_idx]).T
        offsets = (
            np.stack([self.starts[start_word], self.ends[end_word - 1]], axis=1)
            - text_start
        )
        encoded = np.frombuffer(self.data, np.uint8)[text_start:text_end]
        continuation_bytes = np.flatnonzero(encoded >> 6 == 0b10)
        return list(
            map(
                tuple, (offsets - np.searchsorted(continuation_bytes, offsets)).tolist()
            )
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split non-null ``texts`` into words using ``WHITESPACE_TABLE`` or ``ALPHANUMERIC_TABLE``."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    # Pad the end so an eight-byte read from the start of any word stays in bounds.
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    hashes = RaggedArray(
        _hash_words(data, starts, ends), np.searchsorted(starts, text_starts)
    )
    return TokenizedTexts(hashes, data, text_starts, starts, ends)


def _read_uint64(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read ``lengths`` bytes (at most eight) at each start offset as a little-endian uint64."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    hashes = mix64(
        _read_uint64(data, starts, lengths)
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] ^ _read_uint64(data, starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : ends[word_idx]]
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each window of ``ngram_size`` consecutive word hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, ngram_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return combined


def build_shingle_sets(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    # Zero-pad each text so that short texts still fill one shingle.
    starts = words.bounds[:-1] + np.arange(len(words)) * (shingle_size - 1)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], shingle_size - 1), 0)
    counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    shingles = mix64(hash_ngrams(padded, shingle_size)[concat_ranges(starts, counts)])
    return RaggedArray(
        shingles, np.cumulative_sum(counts, include_initial=True)
    ).distinct()[0]
