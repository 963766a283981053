"""Exact top-k search by dot product, using a block-max inverted index (Ding and Suel, 2011).

Indexed rows are grouped into blocks, and each term lists the blocks it occurs in with its maximum weight
in each. These maxima give an upper bound on the score of any row in a block. A query scans blocks in
descending order of bound and stops once none can match its k-th best score. Weights must be positive.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from riskloom.functions.arrays import rank_within_groups
from riskloom.llm.batches import lengths_to_offsets, run_start_mask

BLOCK_ROWS = 16
_LEADING_TERMS = 3

# Queries are processed in groups that touch about this many (term, block) entries, which bounds task memory.
_GROUP_ENTRIES = 2**16

# A hit is packed into one integer, with the fixed-point score in the high bits and the inverted row index
# in the low bits, so that a single sort also breaks ties.
_SCORE_UNITS = 2**32
_ROW_BITS = 30
_LAST_ROW = 2**_ROW_BITS - 1


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format. Row n has its `terms` (ascending) and `weights` at `offsets[n]:offsets[n + 1]`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each element of `terms`."""
        return np.repeat(np.arange(self.size), np.diff(self.offsets))

    def take(self, row_ids: np.ndarray) -> Self:
        _, indices = _expand_ranges(self.offsets, row_ids)
        return SparseRows(
            lengths_to_offsets(np.diff(self.offsets)[row_ids]),
            self.terms[indices],
            self.weights[indices],
        )


class Neighbors(NamedTuple):
    """The top `rows` and their `scores` per query, in descending score order. Unfilled positions score 0."""

    rows: np.ndarray
    scores: np.ndarray
    opened_blocks: int


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index with each term's maximum weight per block.

    Term t's entries, one per block, start at `term_offsets[t]`. Entry e's postings start at `offsets[e]`.
    """

    row_at: np.ndarray
    term_offsets: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, rows: SparseRows, vocabulary_size: int) -> Self:
        """Build an index over rows whose L2 norm is at most 1."""
        row_ids = rows.owners()
        sorted_rows = _sort_rows_by_top_terms(rows)
        row_positions = np.zeros(rows.size, np.int64)
        row_positions[sorted_rows] = np.arange(len(sorted_rows))

        order = np.lexsort([row_positions[row_ids], rows.terms])
        terms = rows.terms[order]
        weights = rows.weights[order]
        blocks, slots = np.divmod(row_positions[row_ids[order]], BLOCK_ROWS)
        starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(blocks))
        return cls(
            row_at=np.pad(sorted_rows, (0, -len(sorted_rows) % BLOCK_ROWS)).reshape(
                -1, BLOCK_ROWS
            ),
            term_offsets=lengths_to_offsets(
                np.bincount(terms[starts], minlength=vocabulary_size)
            ),
            blocks=blocks[starts].astype(np.int32),
            maxima=np.maximum.reduceat(weights, starts),
            offsets=np.append(starts, len(terms)),
            slots=slots.astype(np.uint8),
            weights=weights,
        )

    def rows(self, num_rows: int) -> SparseRows:
        """Reconstruct the `num_rows` rows that the index was built from, including empty ones."""
        terms, _ = _expand_ranges(
            self.term_offsets, np.arange(len(self.term_offsets) - 1)
        )
        entries, _ = _expand_ranges(self.offsets, np.arange(len(self.blocks)))
        row_ids = self.row_at[self.blocks[entries], self.slots]
        order = np.argsort(row_ids, kind="stable")
        return SparseRows(
            lengths_to_offsets(np.bincount(row_ids, minlength=num_rows)),
            terms[entries[order]],
            self.weights[order],
        )

    def search(self, queries: SparseRows, k: int) -> Neighbors:
        """Return the top `k` rows with a positive score for each query.

        Queries must have an L2 norm of at most 1. Ties are broken by lowest row index.
        """
        hits = np.zeros((queries.size, k), np.int64)
        total_scanned = 0
        entry_counts = np.bincount(
            queries.owners(), np.diff(self.term_offsets)[queries.terms], queries.size
        )
        query_ids = np.flatnonzero(entry_counts)
        group_ids = (
            np.cumsum(entry_counts[query_ids] + len(self.row_at)) // _GROUP_ENTRIES
        )
        for group in np.split(query_ids, np.flatnonzero(run_start_mask(group_ids)))[1:]:
            hits[group], num_scanned = self._search_group(queries.take(group), k)
            total_scanned += num_scanned
        row_ids = np.where(hits > 0, _LAST_ROW - (hits & _LAST_ROW), 0)
        return Neighbors(row_ids, (hits >> _ROW_BITS) / _SCORE_UNITS, total_scanned)

    def _search_group(self, queries: SparseRows, k: int) -> tuple[np.ndarray, int]:
        """Return the top `k` packed hits per query and the number of blocks scanned.

        Each query scans blocks by descending upper bound, in batches of 1, 2, 4 and so on.
        """
        term_indices, entries = _expand_ranges(self.term_offsets, queries.terms)
        query_block_ids = (
            queries.owners()[term_indices] * len(self.row_at) + self.blocks[entries]
        )
        weights = queries.weights[term_indices]
        bounds = np.bincount(
            query_block_ids,
            weights * self.maxima[entries],
            queries.size * len(self.row_at),
        )
        bounds = np.ceil(bounds * _SCORE_UNITS).reshape(queries.size, -1)
        block_order = np.argsort(-bounds, axis=1)
        top_hits = np.zeros((queries.size, k), np.int64)
        start = 0
        num_scanned = 0
        while True:
            batch = block_order[:, start : 2 * start + 1]
            is_candidate = np.take_along_axis(bounds, batch, axis=1) >= np.maximum(
                top_hits[:, -1:] >> _ROW_BITS, 1
            )
            if not is_candidate.any():
                return top_hits, num_scanned
            blocks = batch[is_candidate]
            scan_indices = np.full(bounds.size, -1)
            scan_indices[np.nonzero(is_candidate)[0] * len(self.row_at) + blocks] = (
                np.arange(len(blocks))
            )
            selected = np.flatnonzero(scan_indices[query_block_ids] >= 0)
            is_active = is_candidate[:, 0]
            hits = np.zeros((*is_candidate[is_active].shape, BLOCK_ROWS), np.int64)
            hits[is_candidate[is_active]] = self._open(
                blocks,
                scan_indices[query_block_ids[selected]],
                entries[selected],
                weights[selected],
            )
            top_hits[is_active] = np.sort(
                np.hstack([top_hits[is_active], hits.reshape(len(hits), -1)])
            )[:, : -k - 1 : -1]
            start = 2 * start + 1
            num_scanned = num_scanned + len(blocks)

    def _open(
        self,
        blocks: np.ndarray,
        scan_indices: np.ndarray,
        entries: np.ndarray,
        query_weights: np.ndarray,
    ) -> np.ndarray:
        """Score the rows in each of `blocks` and return their packed hits.

        `scan_indices` gives the position in `blocks` for each entry and its query weight.
        """
        entry_indices, postings = _expand_ranges(self.offsets, entries)
        flat_indices = scan_indices[entry_indices] * BLOCK_ROWS + self.slots[postings]
        scores = np.bincount(
            flat_indices,
            query_weights[entry_indices] * self.weights[postings],
            len(blocks) * BLOCK_ROWS,
        )
        quantized_scores = (
            np.rint(scores * _SCORE_UNITS).astype(np.int64).reshape(-1, BLOCK_ROWS)
        )
        return np.where(
            quantized_scores > 0,
            quantized_scores << _ROW_BITS | _LAST_ROW - self.row_at[blocks],
            0,
        )


def _sort_rows_by_top_terms(rows: SparseRows) -> np.ndarray:
    """Return the indices of non-empty rows, sorted by their highest-weighted terms.

    This clusters similar rows into the same blocks, which keeps the upper bounds tight.
    """
    row_ids = rows.owners()
    ranks = rank_within_groups(row_ids, -rows.weights)
    is_top_term = ranks < _LEADING_TERMS
    top_terms = np.full((_LEADING_TERMS, rows.size), -1)
    top_terms[ranks[is_top_term], row_ids[is_top_term]] = rows.terms[is_top_term]
    order = np.lexsort(top_terms[::-1])
    return order[top_terms[0, order] >= 0]


def _expand_ranges(
    offsets: np.ndarray, range_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the given ranges, returning for each element its range's position in `range_ids` and its flat index."""
    lengths = offsets[range_ids + 1] - offsets[range_ids]
    parent_indices = np.repeat(np.arange(len(range_ids)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices))
        + (offsets[range_ids] - lengths_to_offsets(lengths)[:-1])[parent_indices],
    )
