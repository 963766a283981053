"""Byte-pair merging with seeded dropout (Provilkov et al., "BPE-Dropout", 2020).

A priority queue holds the adjacent pairs that form a vocabulary piece, ordered by merge rank, then position.
Each popped pair is dropped if a hash of the text's key, the pair's position and the piece falls
below the dropout rate; otherwise it is merged and the new adjacent pairs are enqueued.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from riskloom.functions.arrays import split_into_chunks, group_indices_by_value
from riskloom.llm.batches import lengths_to_offsets, iter_chunk_slices
from riskloom.llm.hashing import mix64
from riskloom.llm.piece_model import NO_PIECE, PieceModel

# Segments shorter than this are merged in vectorized batches; the rest each use their own heap.
LOCKSTEP_LIMIT = 256

_CHUNK_CHARACTERS = 2**20
_LOCKSTEP_CELLS = 2**17
_PIECE_BITS = 24


@dataclass(frozen=True)
class MergeQueue:
    model: PieceModel
    dropout: float = 0.0

    def encode(
        self, texts: Sequence[str], keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids and per-text offsets. `keys` holds a 64-bit dropout key per text."""
        keys = np.zeros(len(texts), np.int64) if keys is None else keys
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for chunk in iter_chunk_slices(texts, _CHUNK_CHARACTERS):
            symbols, offsets = self.model.symbols(texts[chunk])
            self._merge(symbols, offsets, keys[chunk])
            valid_indices = np.flatnonzero(symbols != NO_PIECE)
            ids.append(symbols[valid_indices])
            counts.append(np.diff(valid_indices.searchsorted(offsets)))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray, keys: np.ndarray
    ) -> None:
        """Merge in place, splitting texts into independent segments at character pairs that no piece contains."""
        letters = self.model.letter.take(symbols)
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.model.adjacent.take(
            letters[:-1] * len(self.model.adjacent) + letters[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts, lengths = bounds[:-1], np.diff(bounds)
        text_salts = keys - (offsets[:-1] << _PIECE_BITS)
        salts = np.repeat(text_salts, np.diff(bounds.searchsorted(offsets))) + (
            starts << _PIECE_BITS
        )
        for length, segments in group_indices_by_value(
            np.minimum(lengths, LOCKSTEP_LIMIT).astype(np.int16)
        ):
            if length == LOCKSTEP_LIMIT:
                for segment in segments:
                    self._merge_by_heap(
                        symbols[bounds[segment] : bounds[segment + 1]], salts[segment]
                    )
            elif length > 1:
                for chunk in split_into_chunks(segments, _LOCKSTEP_CELLS // length):
                    cells = starts[chunk] + np.arange(length)[:, None]
                    symbols[cells] = self._merge_in_lockstep(
                        symbols[cells], salts[chunk]
                    )

    def _skipped(
        self, salts: np.ndarray, positions: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        hashes = mix64((salts + (positions << _PIECE_BITS) + pieces).view(np.uint64))
        return hashes < int(self.dropout * 2**64)

    def _merge_in_lockstep(self, segments: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Merge equal-length segments, one per column, popping one pair from each queue per iteration."""
        model, (length, count) = self.model, segments.shape
        # One sentinel row is the neighbour after the last symbol and, via negative indexing, before the first.
        symbols = np.append(segments, np.full(count, NO_PIECE, np.int32))
        previous = np.arange(-count, length * count)
        candidates = np.full(len(symbols), NO_PIECE, np.int32)
        candidates[: -2 * count] = model.merged(
            symbols[: -2 * count], symbols[count:-count]
        )
        cell_positions = np.repeat(np.arange(length + 1, dtype=np.int32), count)
        priority = model.rank * LOCKSTEP_LIMIT
        queue = priority.take(candidates) + cell_positions
        sentinel = priority[NO_PIECE]
        while True:
            best = queue.reshape(-1, count).min(axis=0)
            active = np.flatnonzero(best < sentinel)
            if not len(active):
                return symbols[:-count].reshape(length, count)
            positions = (best[active] & LOCKSTEP_LIMIT - 1).astype(np.int64)
            cells = positions * count + active
            queue[cells] = sentinel
            if self.dropout:
                cells = cells[
                    ~self._skipped(salts[active], positions, candidates[cells])
                ]
            pieces = candidates[cells]
            next_cells = cells + model.width.take(pieces) * count
            prev_cells = previous[cells]
            removed = previous[next_cells]
            symbols[cells], symbols[removed], queue[removed], previous[next_cells] = (
                pieces,
                NO_PIECE,
                sentinel,
                cells,
            )
            left = np.concatenate([prev_cells, cells])
            right = np.concatenate([cells, next_cells])
            candidates[left] = new_candidates = model.merged(
                symbols[left], symbols[right]
            )
            queue[left] = priority.take(new_candidates) + cell_positions[left]

    def _merge_by_heap(self, segment: np.ndarray, salt: np.int64) -> None:
        """Merge one long segment in place using a heap, in O(n log n) time."""
        model = self.model
        symbols = np.append(segment, NO_PIECE)
        previous, heap = np.arange(-1, len(segment)), []

        def push_candidates(left: np.ndarray, right: np.ndarray) -> None:
            pieces = model.merged(symbols[left], symbols[right])
            entries = np.stack(
                [
                    model.rank[pieces],
                    left,
                    right,
                    pieces,
                    self._skipped(salt, left, pieces),
                ],
                axis=1,
            )
            for entry in entries[pieces != NO_PIECE].tolist():
                heapq.heappush(heap, entry)

        push_candidates(np.arange(len(segment) - 1), np.arange(1, len(segment)))
        while heap:
            _, left, right, piece, is_skipped = heapq.heappop(heap)
            next_pos = left + model.width[piece]
            is_stale = (
                NO_PIECE in (symbols[left], symbols[right])
                or right + model.width[symbols[right]] != next_pos
            )
            if not (is_skipped or is_stale):
                symbols[left], symbols[right], previous[next_pos] = (
                    piece,
                    NO_PIECE,
                    left,
                )
                push_candidates(
                    np.array([previous[left], left]), np.array([left, next_pos])
                )
        segment[:] = symbols[:-1]
