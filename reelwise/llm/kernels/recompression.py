"""Recompression of word sequences (Jez, 2015), used to compute content-defined anchors for sliding word windows.

Each round replaces maximal runs of one symbol, and then left-right pairs, with new symbols. A symbol's name is the hash
of the words it covers and determines its side in a pair, so all tasks parse consistently without a shared dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.words import (
    CASE_SENSITIVE_TABLE,
    SpanHasher,
    TokenizedTexts,
    expand_group_indices,
)

ROUNDS = 8
MIN_DISTINCTIVE_LENGTH = 8


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering the words ``start`` to ``end`` and identified by the hash ``name``.

    ``low`` and ``high`` bound a symbol's context: any text with the same words in that range produces the same symbol.
    """

    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    name: np.ndarray

    def at(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(field[indices] for field in self))


def recompress(word_hashes: np.ndarray, hasher: SpanHasher) -> Iterator[Symbols]:
    """Yield one symbol per word, then the new symbols from each round's run compression and pair compression."""
    start = np.arange(len(word_hashes))
    level = Symbols(start, start + 1, start, start + 1, hasher.of(start, start + 1))
    yield level
    for round_idx in range(ROUNDS):
        level, runs = _compress_runs(level, word_hashes, hasher)
        level, pairs = _compress_pairs(level, round_idx, hasher)
        yield from (runs, pairs)


def _compress_runs(
    level: Symbols, word_hashes: np.ndarray, hasher: SpanHasher
) -> tuple[Symbols, Symbols]:
    """Merge each maximal run of identical symbols into one symbol.

    One adjacent word is usually enough to show that a neighbour differs, so the context is extended over the whole
    neighbour only when that word matches.
    """
    first_word = word_hashes[level.start]
    last_word = word_hashes[level.end - 1]
    level = _extend_context_bounds(
        level, last_word[1:] == last_word[:-1], first_word[:-1] == first_word[1:]
    )
    level = level._replace(
        low=np.minimum(level.low, level.start - 1),
        high=np.maximum(level.high, level.end + 1),
    )
    return _merge(level, level.name[:-1] == level.name[1:], hasher)


def _compress_pairs(
    level: Symbols, round_idx: int, hasher: SpanHasher
) -> tuple[Symbols, Symbols]:
    is_left = (level.name & (1 << round_idx)) != 0
    return _merge(
        _extend_context_bounds(level, ~is_left[1:], is_left[:-1]),
        is_left[:-1] & ~is_left[1:],
        hasher,
    )


def _extend_context_bounds(
    level: Symbols, depends_on_prev: np.ndarray, depends_on_next: np.ndarray
) -> Symbols:
    low, high = level.low.copy(), level.high.copy()
    low[1:] -= depends_on_prev * np.diff(low)
    high[:-1] += depends_on_next * np.diff(high)
    return level._replace(low=low, high=high)


def _merge(
    level: Symbols, merge_with_next: np.ndarray, hasher: SpanHasher
) -> tuple[Symbols, Symbols]:
    """Merge adjacent symbols and return the next level along with its newly created symbols."""
    first = np.flatnonzero(np.append(True, ~merge_with_next))
    last = np.append(first[1:], len(level.name)) - 1
    merged = Symbols(
        level.start[first],
        level.end[last],
        level.low[first],
        level.high[last],
        level.name[first],
    )
    new_idx = np.flatnonzero(last > first)
    merged.name[new_idx] = hasher.of(merged.start[new_idx], merged.end[new_idx])
    return merged, merged.at(new_idx)


def window_anchors(
    word_hashes: np.ndarray, hasher: SpanHasher, window: int
) -> np.ndarray:
    """Return each window's anchor: the hash of the top-ranked symbol whose context lies entirely inside the window.

    Identical windows have the same candidate symbols and therefore the same anchor. Long symbols rank first because
    they rarely match by chance. Ties go to the symbol that can anchor the most windows.
    """
    symbols = Symbols(*map(np.concatenate, zip(*recompress(word_hashes, hasher))))
    symbols = symbols.at(np.flatnonzero(symbols.high - symbols.low <= window))
    n_windows = window + 1 - (symbols.high - symbols.low)
    score = (
        np.minimum(symbols.end - symbols.start, MIN_DISTINCTIVE_LENGTH) * (window + 1)
        + n_windows
    )
    # Pack the score, one hash byte and the index into a single sort key. The index is recovered from the low 32 bits.
    sort_key = (
        (score << 40) | ((symbols.name >> 56 & 255) << 32) | np.arange(len(score))
    )
    max_keys = _max_over_covering_ranges(
        symbols.high, n_windows, sort_key, len(word_hashes) + window + 2
    )
    return symbols.name[max_keys[window:] & 0xFFFFFFFF]


def _max_over_covering_ranges(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges that cover each position.

    Uses a reverse sparse table, in which each range is stored as two spans of power-of-two length.
    """
    exponent = np.log2(lengths).astype(np.int64)
    table = np.zeros((exponent.max() + 1, size), np.int64)
    for offset in (0, lengths - (1 << exponent)):
        np.maximum.at(table.ravel(), exponent * size + starts + offset, values)
    for row in range(len(table) - 1, 0, -1):
        half, lower_row = 1 << (row - 1), table[row - 1]
        np.maximum(lower_row, table[row], out=lower_row)
        np.maximum(lower_row[half:], table[row, :-half], out=lower_row[half:])
    return table[0]


def anchored_stretches(block: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """Return one span for each run of up to ``window`` consecutive windows that share an anchor."""
    words = TokenizedTexts(block["text"].to_pylist(), CASE_SENSITIVE_TABLE)
    row, start = expand_group_indices(np.maximum(words.counts - window + 1, 0))
    if not len(row):
        return {}
    word_hashes = words.hashes()
    hasher = SpanHasher(word_hashes)
    position = words.bounds[row] + start
    anchor = window_anchors(word_hashes, hasher, window)[position]
    run_starts = np.flatnonzero((start == 0) | (anchor != np.roll(anchor, 1)))
    run_idx, chunk_idx = expand_group_indices(
        -(-np.diff(run_starts, append=len(row)) // window)
    )
    first = run_starts[run_idx] + chunk_idx * window
    length = np.diff(first, append=len(row)) + window - 1
    return {
        "doc_id": block["doc_id"].take(row[first]),
        "start": start[first],
        "length": length,
        "anchor": anchor[first],
        "name": hasher.of(position[first], position[first] + length),
    }


def single_windows(block: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """Explode each text's ``spans`` into one span per window."""
    words = TokenizedTexts(block["text"].to_pylist(), CASE_SENSITIVE_TABLE)
    hasher = SpanHasher(words.hashes())
    row, spans = _filter_matching_spans(block["spans"], words, hasher)
    span_idx, offset = expand_group_indices(spans["length"] - window + 1)
    row = row[span_idx]
    start = spans["start"][span_idx] + offset
    position = words.bounds[row] + start
    return {
        "doc_id": block["doc_id"].take(row),
        "start": start,
        "length": np.full(len(row), window),
        "anchor": spans["anchor"][span_idx],
        "name": hasher.of(position, position + window),
    }


def cut_spans(
    texts: pa.Array, span_lists: pa.Array
) -> list[tuple[bytes | None, int, int]]:
    """Remove the given spans, and the whitespace that follows them, from each text.

    Returns a ``(cleaned text, original word count, removed word count)`` tuple per text.
    """
    texts = texts.to_pylist()
    words = TokenizedTexts(texts, CASE_SENSITIVE_TABLE)
    row, spans = _filter_matching_spans(span_lists, words, SpanHasher(words.hashes()))
    first = words.bounds[row] + spans["start"]
    size = len(words.starts) + 1
    is_cut = (
        np.cumsum(
            np.bincount(first, minlength=size)
            - np.bincount(first + spans["length"], minlength=size)
        )
        > 0
    )
    n_cut = [0] * len(texts)
    for i in np.unique(row):
        word_slice = slice(*words.bounds[i : i + 2])
        text = np.frombuffer(texts[i], np.uint8)
        widths = np.diff(
            words.starts[word_slice] - words.origins[i], prepend=0, append=len(text)
        )
        cleaned = text[
            np.repeat(np.append(True, ~is_cut[word_slice]), widths)
        ].tobytes()
        texts[i], n_cut[i] = (
            cleaned.rstrip() if is_cut[word_slice][-1] else cleaned
        ), int(is_cut[word_slice].sum())
    return list(zip(texts, words.counts.tolist(), n_cut))


def _filter_matching_spans(
    span_lists: pa.Array, words: TokenizedTexts, hasher: SpanHasher
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the row index and fields of each span whose hash matches the words in its row.

    Spans that do not match belong to a different text with the same id.
    """
    row, _ = expand_group_indices(span_lists.value_lengths().fill_null(0).to_numpy())
    flattened = span_lists.flatten()
    spans = {
        field.name: values.to_numpy()
        for field, values in zip(flattened.type, flattened.flatten())
    }
    first = words.bounds[row] + spans["start"]
    limit = words.bounds[row + 1]
    is_match = (
        hasher.of(np.minimum(first, limit), np.minimum(first + spans["length"], limit))
        == spans["name"]
    )
    return row[is_match], {name: values[is_match] for name, values in spans.items()}
