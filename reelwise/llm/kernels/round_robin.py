"""Deficit round-robin scheduling (Shreedhar and Varghese, 1995) over token queues, computable from any starting round.

In each round, every queue receives its quantum, sends as many whole tokens as its credit allows, and carries over the
remainder as its deficit. Both the cumulative credit and the deficit at the start of a round have a closed form, so each
partition can resume exactly where the previous one ends without waiting for it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


class RoundRobinScheduler:
    """A weighted schedule for queues with the given token counts. The quanta in each round sum to one window.

    When a queue is exhausted, a new phase begins in which its quantum is redistributed to the others by weight.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        self.totals = np.array(totals, np.int64)
        self.window = window
        phases = []
        first_round = 0
        credit = np.zeros(len(totals))
        while (is_active := credit < self.totals).any():
            active_weights = np.where(is_active, np.array(weights, float), 0)
            quanta = window * active_weights / active_weights.sum()
            phases.append((first_round, credit, quanta))
            n_rounds = int(
                np.ceil(((self.totals - credit)[is_active] / quanta[is_active]).min())
            )
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quanta
        phases.append((first_round, credit, np.zeros(len(totals))))
        self.first_rounds, self.credits, self.quanta = map(np.array, zip(*phases))

    def sent_before(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has sent before each round: its cumulative credit minus its deficit."""
        phase = np.searchsorted(self.first_rounds, rounds, "right") - 1
        credit = (
            self.credits[phase, queue]
            + (rounds - self.first_rounds[phase]) * self.quanta[phase, queue]
        )
        return np.minimum(credit.astype(np.int64), self.totals[queue])

    def round_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Binary-search for the round in which a queue sends the token at each position."""
        rounds = np.zeros(len(positions), np.int64)
        for bit in reversed(range(int(self.first_rounds[-1]).bit_length())):
            rounds += (self.sent_before(queue, rounds + (1 << bit)) <= positions) * (
                1 << bit
            )
        return rounds

    def place(
        self, queue: int, starts: np.ndarray, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split consecutive documents in a queue into segments at every document, turn and window boundary.

        Returns the start offset of each segment in the queue and in the interleaved stream of all windows.
        """
        first_round, last_round = self.round_of(queue, np.array([starts[0], end - 1]))
        if last_round - first_round < end - starts[0]:
            rounds = np.arange(first_round, last_round + 1)
        else:
            # A queue with a quantum below one token is idle in most rounds, so only list those in which it sends.
            rounds = np.unique(self.round_of(queue, np.arange(starts[0], end)))
        turn_starts = self.sent_before(queue, rounds)
        turn_ends = self.sent_before(queue, rounds + 1)
        stream_offsets = sum(
            self.sent_before(other, rounds + (other < queue))
            for other in range(len(self.totals))
        )
        window_starts = np.minimum(
            turn_starts + self.window - stream_offsets % self.window, turn_ends
        )
        split_points = np.concatenate([starts, turn_starts, window_starts])
        split_points = np.unique(
            split_points[(split_points >= starts[0]) & (split_points < end)]
        )
        turn_idx = np.searchsorted(turn_starts, split_points, "right") - 1
        return (
            split_points,
            stream_offsets[turn_idx] + split_points - turn_starts[turn_idx],
        )


def cut_pieces(
    batches: Iterator[pa.RecordBatch], service: RoundRobinScheduler, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split documents into segments and assign each segment a sequence id and offset.

    The input must be sorted by ``queue`` and then by ``position`` within the queue.
    """
    for batch in batches:
        queues, positions, sizes = (
            batch[name].to_numpy() for name in ("queue", "position", "doc_tokens")
        )
        is_contiguous = (queues[1:] == queues[:-1]) & (
            positions[1:] == (positions + sizes)[:-1]
        )
        run_starts = np.flatnonzero(np.append(True, ~is_contiguous)).tolist()
        for run in map(slice, run_starts, [*run_starts[1:], len(batch)]):
            starts = positions[run]
            end = positions[run][-1] + sizes[run][-1]
            split_points, stream_offsets = service.place(queues[run.start], starts, end)
            doc_idx = np.searchsorted(starts, split_points, "right") - 1
            ids = np.frombuffer(
                b"".join(batch["ids"][run].to_pylist()), id_type
            ).astype("<u4")
            offsets = (4 * (np.append(split_points, end) - starts[0])).astype(np.int32)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][run].take(doc_idx)
                        for name in ("doc_id", "source", "doc_tokens")
                    },
                    "start": split_points - starts[doc_idx],
                    "length": np.diff(split_points, append=end),
                    "sequence_id": stream_offsets // service.window,
                    "offset": stream_offsets % service.window,
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(split_points),
                        [None, *map(pa.py_buffer, (offsets, ids))],
                    ),
                }
            )
