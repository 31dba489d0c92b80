"""Vectorized word tokenization for blocks of UTF-8 texts, with 64-bit hashes of words and word spans."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = ord(" ")
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


CASE_SENSITIVE_TABLE = make_translation_table(
    string.whitespace.encode(), fold_case=False
)
CASE_FOLDED_TABLE = make_translation_table(string.whitespace.encode(), fold_case=True)
ALPHANUMERIC_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


class TokenizedTexts:
    """The words of several texts, indexed consecutively. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into a shared buffer, in which text ``i`` begins at ``origins[i]``. Null
    texts have no words.
    """

    def __init__(self, texts: Sequence[bytes | None], translation_table: bytes):
        texts = [text or b"" for text in texts]
        buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(buffer, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self._eight_bytes = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each buffer position as a little-endian integer."""
        return self._eight_bytes[positions] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hash_sums = mix64(self.load(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = expand_group_indices(
            (lengths[long_words] - 1) // 8
        )
        word_indices = long_words[word_indices]
        offsets = 8 * chunk_indices + 8
        tail_chunks = self.load(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(
            hash_sums, word_indices, mix64(mix64(tail_chunks) + offsets.view(np.uint64))
        )
        return mix64(hash_sums)


class SpanHasher:
    """Computes Karp-Rabin rolling hashes of word spans. Equal spans have the same hash in every task."""

    def __init__(self, word_hashes: np.ndarray):
        size = len(word_hashes) + 1
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(
            word_hashes * np.full(size - 1, GOLDEN_RATIO_64, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(
            size, pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the signed 64-bit hash of each word span ``[start, end)``."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        ).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its offset within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return group_indices, np.arange(len(group_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a column into slices of whole texts totalling about ``block_bytes`` each, to bound working array sizes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    block_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    ).tolist()
    return map(slice, block_starts, [*block_starts[1:], len(texts)])
