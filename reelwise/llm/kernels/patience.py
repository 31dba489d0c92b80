"""Patience alignment of word sequences, and license template matching over a block of texts."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from reelwise.llm.kernels.words import ALPHANUMERIC_TABLE, TokenizedTexts

MAX_LENGTH_RATIO = 1.5
FILTER_SLOTS = 1 << 18

IndexPairs = list[tuple[int, int]]


class Match(NamedTuple):
    """A template match in a text, covering the byte range ``[start, end)``."""

    license: str
    coverage: float
    n_aligned: int
    start: int
    end: int


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> IndexPairs:
    """Return the index pairs of words matched by patience alignment, ascending in both sequences.

    Words that occur exactly once in each sequence are anchors. The longest subsequence of anchors ordered on both sides
    is kept, and the gaps between them are aligned recursively, since more words are unique within a gap.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        while (
            text_range
            and template_range
            and text[text_range[0]] == template[template_range[0]]
        ):
            pairs.append((text_range[0], template_range[0]))
            text_range = text_range[1:]
            template_range = template_range[1:]
        while (
            text_range
            and template_range
            and text[text_range[-1]] == template[template_range[-1]]
        ):
            pairs.append((text_range[-1], template_range[-1]))
            text_range = text_range[:-1]
            template_range = template_range[:-1]
        if not text_range or not template_range:
            continue
        text_positions, template_positions = _unique_positions(
            text, text_range
        ), _unique_positions(template, template_range)
        anchors = longest_increasing_subsequence(
            [
                (i, template_positions[word])
                for word, i in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: IndexPairs) -> IndexPairs:
    """Return the longest subsequence that is strictly increasing in the second element, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_positions(words: Sequence[Hashable], indices: range) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for i in indices:
        positions[words[i]] = -1 if words[i] in positions else i
    return {word: i for word, i in positions.items() if i >= 0}


class LicenseScanner:
    """Finds passages that align with at least ``min_coverage`` of the words in a ``(license, text)`` template.

    A passage may be up to 1.5 times the template's length. Only passages with enough template words are aligned.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        words = TokenizedTexts(
            [text.encode() for _, text in templates], ALPHANUMERIC_TABLE
        )
        self.vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
        encoded_templates = zip(templates, np.split(word_ids, words.bounds[1:-1]))
        self.templates = [
            (name, ids) for (name, _), ids in encoded_templates if len(ids)
        ]
        self.min_coverage = min_coverage
        self.may_be_known = np.zeros(FILTER_SLOTS, bool)
        self.may_be_known[self.vocabulary % FILTER_SLOTS] = True

    def scan(self, texts: Sequence[bytes | None]) -> list[list[Match]]:
        """Return the matches for each text, best first. Where matches overlap, only the best is kept."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        positions = np.flatnonzero(self.may_be_known[hashes % FILTER_SLOTS])
        word_ids = np.searchsorted(self.vocabulary, hashes[positions])
        in_vocabulary = self.vocabulary.take(word_ids, mode="clip") == hashes[positions]
        positions = positions[in_vocabulary]
        word_ids = word_ids[in_vocabulary]
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        matches_by_row: list[list[Match]] = [[] for _ in texts]
        word_counts = np.bincount(word_ids, minlength=len(self.vocabulary))
        for name, template in self.templates:
            for row, aligned in self._alignments(
                positions, word_ids, rows, template, word_counts
            ):
                start, end = (
                    words.starts[aligned[0]],
                    words.ends[aligned[-1]],
                ) - words.origins[row]
                matches_by_row[row].append(
                    Match(
                        name,
                        len(aligned) / len(template),
                        len(aligned),
                        int(start),
                        int(end),
                    )
                )
        return [_remove_overlaps(matches) for matches in matches_by_row]

    def _alignments(
        self,
        positions: np.ndarray,
        word_ids: np.ndarray,
        rows: np.ndarray,
        template: np.ndarray,
        word_counts: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row and aligned positions of each matching passage, given the positions and ids of vocabulary words.

        A match can omit only a limited number of words, so it must contain at least one of the template's rarest.
        """
        min_aligned = max(1, math.ceil(self.min_coverage * len(template) - 1e-9))
        rarest_ids = template[
            np.argsort(word_counts[template])[: len(template) - min_aligned + 1]
        ]
        if not word_counts[rarest_ids].any():
            return
        template_counts = np.bincount(template, minlength=len(word_counts))
        positions, word_ids, rows = (
            values[template_counts[word_ids] > 0]
            for values in (positions, word_ids, rows)
        )
        window_stops = positions.searchsorted(
            positions + math.ceil(MAX_LENGTH_RATIO * len(template))
        )
        starts = np.arange(len(positions))
        stops = np.minimum(window_stops, rows.searchsorted(rows, "right"))
        rare_cumsum = np.append(0, np.isin(word_ids, rarest_ids).cumsum())
        skip_until = 0
        for start in starts[
            (stops - starts >= min_aligned) & (rare_cumsum[stops] > rare_cumsum[starts])
        ]:
            passage = word_ids[start : stops[start]]
            if (
                start < skip_until
                or np.minimum(
                    np.bincount(passage, minlength=len(template_counts)),
                    template_counts,
                ).sum()
                < min_aligned
            ):
                continue
            aligned = [
                start + offset
                for offset, _ in align(passage.tolist(), template.tolist())
            ]
            if len(aligned) >= min_aligned:
                yield rows[start], positions[aligned]
            if len(aligned) == len(template):
                skip_until = aligned[-1] + 1


def _remove_overlaps(matches: list[Match]) -> list[Match]:
    """Greedily select non-overlapping matches, ranked by aligned words minus missing template words."""
    ranked = sorted(
        matches,
        key=lambda m: (
            round(m.n_aligned / m.coverage) - 2 * m.n_aligned,
            m.end - m.start,
            m,
        ),
    )
    covered_mask = np.zeros(max((match.end for match in matches), default=0), bool)
    selected = []
    for match in ranked:
        if not covered_mask[match.start : match.end].any():
            covered_mask[match.start : match.end] = True
            selected.append(match)
    return selected
