"""Encode batches of texts as token ids. Words are deduplicated before tokenization, and the results are cached."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHE_BYTES = 24 << 20
WORDS_PER_CALL = 2048
WORDS_PER_RUN = 8
SPLIT_BEFORE_BYTES = f" \n{string.punctuation}{string.digits}".encode()
# Latin, Greek, Cyrillic, kana, Han and Hangul, limited to ranges that every Unicode version classifies as letters.
PLAIN_WORD_PATTERN = (
    r"\A ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{217}\x{3A3}-\x{3CE}\x{410}-\x{44F}"
    r"\x{3041}-\x{3094}\x{30A1}-\x{30FA}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}]+\z"
)
# Byte-level vocabularies map non-printable bytes to code points from 256 up. The separator never occurs in valid UTF-8.
NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
BYTE_TO_CODEPOINT = np.array(
    [
        256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)
SEPARATOR = "\xff"
BPE_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Encoder:
    """A caching encoder that exactly matches a byte-level BPE tokenizer, whose tokens never cross the split points."""

    def __init__(self, tokenizer_json: str, id_type: np.dtype):
        use_fast_path = _can_merge_in_runs(json.loads(tokenizer_json))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merger = Tokenizer(self.tokenizer.model) if use_fast_path else None
        self.id_type = id_type
        added_bytes = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ).encode()
        self.is_mark = np.isin(
            np.arange(256),
            [byte for byte in SPLIT_BEFORE_BYTES if byte not in added_bytes],
        )
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.from_numpy_dtype(id_type)))

    def encode(self, texts: Sequence[bytes | None], end_id: int) -> list[bytes]:
        """Return each text's token ids followed by ``end_id``, serialized as little-endian ``id_type`` integers."""
        text_ends = np.cumsum([len(text or b"") for text in texts])
        buffer = b"".join(filter(None, texts))
        offsets = self._cuts(np.frombuffer(buffer, np.uint8), text_ends)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, buffer))],
        )
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        id_ends = ids.offsets.to_numpy()[np.searchsorted(offsets, text_ends)]
        end_bytes = np.array(end_id, self.id_type).tobytes()
        return [
            text_ids.tobytes() + end_bytes
            for text_ids in np.split(ids.values.to_numpy(), id_ends[:-1])
        ]

    def _cuts(self, data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which the texts can be split without changing their tokenization.

        A pre-token always starts at a delimiter that follows a letter, and at a space next to a visible character. A
        newline before an ASCII letter is a pre-token of its own.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data | 32) - ord("a") < 26
        word_ends = np.flatnonzero(is_letter[:-1] > is_letter[1:]) + 1
        is_boundary[word_ends] = self.is_mark[data[word_ends]]
        if self.is_mark[ord(" ")]:
            # No whitespace character has a UTF-8 lead byte from 0xC3 to 0xE0.
            is_visible = np.append((data - 33 < 94) | (data - 0xC3 < 30), False)
            is_boundary[1:-1] |= (data[1:] == ord(" ")) & (
                is_visible[:-2] | is_visible[2:]
            )
        if self.merger is not None:
            newlines = np.flatnonzero((data[:-1] == ord("\n")) & is_letter[1:])
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        is_boundary[0] = is_boundary[text_ends] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, tokenizing any cache misses.

        The cache is size-limited and never evicts, since the first words seen include the most common ones.
        """
        cache_to_input = pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        indices = np.full(len(words) + 1, -1)
        indices[cache_to_input] = np.arange(len(cache_to_input))
        cache_misses = np.flatnonzero(indices[:-1] < 0)
        indices[cache_misses] = len(cache_to_input) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self.ids, *map(self._tokenize, batches)])
        if self.words.nbytes + new_words.nbytes <= MAX_CACHE_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), ids
        return ids.take(indices[:-1])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words, skipping pre-tokenization for those that match ``PLAIN_WORD_PATTERN`` when possible.

        Pre-tokenization costs more than the BPE merges, and a plain word is known to be a single pre-token.
        """
        words = words.cast(pa.large_string())
        if self.merger is None:
            return self._split_and_merge(words)
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = pa.concat_arrays(
            [
                self._split_and_merge(words.filter(~is_plain)),
                self._merge(words.filter(is_plain)),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the BPE model, concatenated into runs with a separator after each word."""
        ends = np.cumsum(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], np.uint8, ends.max(initial=0))
        byte_level_text = (
            BYTE_TO_CODEPOINT[np.insert(data, ends, ord(SEPARATOR))]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = np.append(0, ends + np.arange(len(ends)) + 1)[:-1:WORDS_PER_RUN]
        runs = [
            byte_level_text[start:end]
            for start, end in pairwise([*starts.tolist(), None])
        ]
        (encoding,) = self.merger.encode_batch_fast(
            [runs], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        is_separator = ids == self.merger.token_to_id(SEPARATOR)
        offsets = np.append(
            0, np.flatnonzero(is_separator) - np.arange(len(words))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids[~is_separator])

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        encoding = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, self.id_type))


def id_type(max_id: int) -> np.dtype:
    """Return the smaller of uint16 and uint32 that can hold every token id up to ``max_id``."""
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def _can_merge_in_runs(config: dict) -> bool:
    """Return whether BPE merges alone determine a plain word's token ids and no merge can cross the separator."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in BPE_MODEL_OPTIONS)
        and [token for token in model["vocab"] if SEPARATOR in token] == [SEPARATOR]
        and all(
            re.fullmatch(r"[^\w\s]\S*", token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )
