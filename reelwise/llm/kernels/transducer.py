"""A byte-level BPE tokenizer compiled into a deterministic finite-state transducer that emits token counts.

The transducer is the product of three automata: special token matching, pre-tokenization, and BPE merging within a
pre-token. The full product is too large to build, so each transition is compiled lazily on first use.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

END = 256
START = 0
CHUNK_BYTES = 128
LOOKBACK_BYTES = 24
MAX_STATES = 400_000
COUNT_BITS = 8
# A transition packs its target state in the high bits and its count in the low bits. The count is biased by this
# offset, so 0 means "not compiled yet".
NO_TOKENS = 1 << (COUNT_BITS - 1)
# Symbols are split into high and low bits. A state allocates transition rows only for the high values it encounters.
N_HIGH, N_LOW = 17, 16

# Contraction suffixes that the byte-level pre-tokenizer treats as separate pre-tokens.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Each character class is identified by a representative character.
LETTER, DIGIT, SIGN, BLANK = "a", "1", "!", " "


def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte. Visible Latin-1 characters map to themselves."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    alphabet = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return alphabet | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


class MergeAutomaton:
    """Counts the BPE tokens of a single pre-token, one byte at a time.

    A state is the suffix of the pre-token that may still grow into one token, followed by a mark for each position
    from the start of the suffix to its end. A mark holds the last token of the pre-token if it were truncated there,
    and how many fewer tokens it would then have. A later byte can merge tokens, so a step may emit a negative count.
    """

    def __init__(self, merges: Sequence[Sequence[str] | str]):
        alphabet = byte_alphabet()
        vocab = {bytes([byte]): byte for byte in range(256)}
        self.merged: dict[tuple[int, int], int] = {}
        self.right_part = [-1] * 256
        for merge in merges:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (bytes(map(alphabet.get, part)) for part in parts)
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    "Each merge must join two earlier tokens into a new one."
                )
            vocab[left + right] = self.merged[vocab[left], vocab[right]] = len(
                self.right_part
            )
            self.right_part.append(vocab[right])
        self.lengths = [len(token) for token in vocab]
        self.prefixes = {
            token[:size]: token[:size] for token in vocab for size in range(len(token))
        }
        self.empty = (b"", (-1, 0))
        self.marks: dict[tuple[int, int], tuple[int, int]] = {}

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """Return the next state and the token count delta, merging the new byte leftwards as far as possible."""
        suffix, token, size = state[0] + bytes([byte]), byte, 1
        while size < len(suffix) and (
            merged_token := self._left_merge(state[-size][0], token)
        ):
            token = merged_token
            size = self.lengths[merged_token]
        delta = 1 - state[-size][1]
        while suffix not in self.prefixes:
            suffix = suffix[1:]
        marks = [
            (last, n_fewer + delta)
            for last, n_fewer in state[len(state) - len(suffix) :]
        ] + [(token, 0)]
        return (
            self.prefixes[suffix],
            *(self.marks.setdefault(mark, mark) for mark in marks),
        ), delta

    def _left_merge(self, previous: int, token: int) -> int:
        """Return the earliest merge of ``token`` with a right-hand part of ``previous``, or 0 if there is none.

        A merge only applies if it precedes the merge that consumes that part. Token ids follow merge rank.
        """
        best_merge, rank_limit = 0, len(self.right_part)
        while previous >= 0:
            candidate = self.merged.get((previous, token), rank_limit)
            if candidate < rank_limit:
                best_merge = candidate
            previous, rank_limit = self.right_part[previous], previous
        return best_merge


class PreTokenizerAutomaton:
    """Splits text into special tokens and pre-tokens, one byte at a time.

    A state holds the buffered bytes that may start a special token or UTF-8 character, the pending characters not yet
    assigned to a pre-token, and the character class of the current pre-token. Each step returns a list of actions: a
    string is appended to the current pre-token, and an integer ends it and gives the number of special tokens to count.
    """

    empty = (b"", "", None)

    def __init__(self, special_tokens: Sequence[str]):
        self.special = {token.encode() for token in special_tokens}
        self.special_starts = {
            token[:size] for token in self.special for size in range(1, len(token))
        }
        if self.special & self.special_starts:
            raise ValueError("No added token may be the beginning of another.")
        self.rule = ByteLevel(add_prefix_space=False)

    def step(self, state: tuple, symbol: int) -> tuple[tuple, list[str | int]]:
        buffer, pending, current_class = state
        buffer += bytes([symbol]) if symbol != END else b""
        actions: list[str | int] = []
        while (
            buffer
            and buffer not in self.special
            and (symbol == END or buffer not in self.special_starts)
        ):
            char_size = (
                1 + (buffer[0] >= 0xC0) + (buffer[0] >= 0xE0) + (buffer[0] >= 0xF0)
            )
            if len(buffer) < char_size:
                break
            for char in buffer[:char_size].decode(errors="ignore"):
                pending, current_class = self._read(
                    pending, current_class, char, actions
                )
            buffer = buffer[char_size:]
        if symbol != END and buffer not in self.special:
            return (buffer, pending, current_class), actions
        return self.empty, [
            *actions,
            pending[:1],
            0,
            pending[1:],
            int(buffer in self.special),
        ]

    def _read(
        self,
        pending: str,
        current_class: str | None,
        char: str,
        actions: list[str | int],
    ) -> tuple[str, str | None]:
        """Consume one character, append to ``actions``, and return the pending characters and the current class."""
        char_class = self._kind(char)
        if pending.startswith("'"):
            if pending + char in CONTRACTIONS:
                actions += [pending + char, 0]
                return "", None
            if any(
                contraction.startswith(pending + char) for contraction in CONTRACTIONS
            ):
                return pending + char, None
            actions += ["'", 0, pending[1:]] if pending[1:] else ["'"]
            current_class = LETTER if pending[1:] else SIGN
        elif pending and char_class == BLANK:
            actions.append(pending)
        elif pending == " ":
            actions += [0, pending + char]
            return "", char_class
        elif pending:
            actions += [0, pending]
        if char_class != current_class:
            actions.append(0)
        if char_class == BLANK or char == "'" and char_class != current_class:
            return char, char_class
        actions.append(char)
        return "", char_class

    def _kind(self, char: str) -> str:
        """Classify a character by probing the library's pre-tokenizer, so the result matches its Unicode version."""
        matches = (
            sample
            for sample in (LETTER, DIGIT, SIGN)
            if len(self.rule.pre_tokenize_str(sample + char)) == 1
        )
        return next(matches, BLANK)


class Transducer:
    """The product of both automata as a transition table, indexed by state and then by a symbol's high and low bits.

    The table is reset once it exceeds ``max_states``, which bounds memory usage without affecting token counts.
    """

    def __init__(self, tokenizer_json: str, max_states: int = MAX_STATES):
        config = json.loads(tokenizer_json)
        self.merges = MergeAutomaton(config["model"]["merges"])
        self.splitter = PreTokenizerAutomaton(
            [token["content"] for token in config["added_tokens"]]
        )
        self.max_states = max_states
        self._clear()

    def _clear(self) -> None:
        self.states = [(self.splitter.empty, *self.merges.empty)]
        self.numbers = {self.states[START]: START}
        self.splits: dict[tuple, tuple] = {}
        self.merges.marks.clear()
        self.rows, self.n_rows = np.zeros(N_HIGH, np.int32), 1
        self.transitions = np.zeros(N_LOW, np.int32)

    def count_tokens(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Return the token count of each text. Vectorized over all chunks of all texts, regardless of text length."""
        if len(self.states) > self.max_states:
            self._clear()
        n_chunks = np.array([len(text or b"") // CHUNK_BYTES + 1 for text in texts])
        chunk_offsets = np.cumsum(n_chunks) - n_chunks
        symbols = np.full(n_chunks.sum() * CHUNK_BYTES, END, np.int16)
        for text, offset in zip(texts, (chunk_offsets * CHUNK_BYTES).tolist()):
            symbols[offset : offset + len(text or b"")] = np.frombuffer(
                text or b"", np.uint8
            )
        successors, counts = self._state_maps(symbols.reshape(-1, CHUNK_BYTES))
        return compose_maps(successors, counts)[chunk_offsets]

    def _state_maps(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build each chunk's map from entry state to exit state and token count, covering all candidate entry states.

        Map entries are returned as arrays of successors and counts. A successor is the index of the entry for the exit
        state in the next chunk's map, or -1 at the end of a text. The first entries, one per chunk, use a speculative
        state predicted from the preceding few bytes. More are added until every exit state has a matching entry.
        """
        is_last_chunk = chunks[:, -1] == END
        chunk_ids = np.arange(len(chunks))
        entry_states = np.roll(
            self._run(chunks[:, -LOOKBACK_BYTES:], np.full(len(chunks), START))[0], 1
        )
        entry_keys = np.empty(0, np.int64)
        exit_keys = []
        counts = []
        while len(chunk_ids):
            exit_states, chunk_counts = self._run(chunks[chunk_ids], entry_states)
            entry_keys = np.append(entry_keys, chunk_ids << 32 | entry_states)
            exit_keys.append(
                np.where(
                    is_last_chunk[chunk_ids], -1, (chunk_ids + 1) << 32 | exit_states
                )
            )
            counts.append(chunk_counts)
            chunk_ids, entry_states = np.divmod(
                np.setdiff1d(exit_keys[-1], np.append(entry_keys, -1)), 1 << 32
            )
        exit_keys = np.concatenate(exit_keys)
        order = np.argsort(entry_keys)
        return np.where(
            exit_keys < 0,
            -1,
            order[np.searchsorted(entry_keys, exit_keys, sorter=order)],
        ), np.concatenate(counts)

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its given state and return the exit states and token counts."""
        counts = np.full(len(chunks), -NO_TOKENS * chunks.shape[1], np.int32)
        for symbols in np.ascontiguousarray(chunks.T, np.int32):
            transitions = self._look_up(states, symbols)
            if not transitions.all():
                missing = transitions == 0
                for state, symbol in set(
                    zip(states[missing].tolist(), symbols[missing].tolist())
                ):
                    self._compile(state, symbol)
                transitions[missing] = self._look_up(states[missing], symbols[missing])
            states = transitions >> COUNT_BITS
            counts += transitions & ((1 << COUNT_BITS) - 1)
        return states, counts

    def _look_up(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self.transitions.take(
            self.rows.take(states * N_HIGH + (symbols >> 4)) + (symbols & 15)
        )

    def _compile(self, state_id: int, symbol: int) -> None:
        split_state = self.states[state_id][0]
        merge_state = self.states[state_id][1:]
        count = 0
        if (split_state, symbol) not in self.splits:
            self.splits[split_state, symbol] = self.splitter.step(split_state, symbol)
        split_state, actions = self.splits[split_state, symbol]
        for action in actions:
            if isinstance(action, int):
                merge_state = self.merges.empty
                count = count + action
                continue
            for byte in action.encode():
                merge_state, delta = self.merges.step(merge_state, byte)
                count += delta
        target_id = self.numbers.setdefault(
            state := (split_state, *merge_state), len(self.states)
        )
        if target_id == len(self.states):
            self.states.append(state)
            self.rows = _ensure_capacity(self.rows, N_HIGH * len(self.states))
        row_index = state_id * N_HIGH + (symbol >> 4)
        if not self.rows[row_index]:
            self.rows[row_index], self.n_rows = N_LOW * self.n_rows, self.n_rows + 1
            self.transitions = _ensure_capacity(self.transitions, N_LOW * self.n_rows)
        self.transitions[self.rows[row_index] + (symbol & 15)] = (
            target_id << COUNT_BITS | (NO_TOKENS + count)
        )


def compose_maps(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the token count from each map entry to the end of its text, using a parallel scan (pointer jumping).

    Each pass composes every map with its successor, doubling the number of chunks it spans.
    """
    successors = successors.copy()
    counts = counts.astype(np.int64)
    while len(active := np.flatnonzero(successors >= 0)):
        counts[active] += counts[successors[active]]
        successors[active] = successors[successors[active]]
    return counts


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    return (
        table
        if size <= len(table)
        else np.pad(table, (0, size + size // 4 - len(table)))
    )
