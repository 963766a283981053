"""An array-backed SentencePiece BPE vocabulary for vectorized encoding and decoding."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskloom.errors import InputError
from riskloom.llm.batches import build_list_array, lengths_to_offsets
from riskloom.llm.hashing import GOLDEN_RATIO_64

# SentencePiece represents a space with this character.
SPACE_MARK = "\u2581"

# Sentinel for a missing piece. As an index, it selects the extra last entry of the per-piece arrays.
NO_PIECE = -1


@dataclass(frozen=True)
class PieceModel:
    """BPE vocabulary and merge tables. Size depends only on the vocabulary: about 8 MB for 32,000 pieces.

    Attributes:
        surfaces: UTF-8 text of each piece; empty for control pieces.
        rank: Merge rank of each piece. `NO_PIECE` ranks last.
        width: Length of each piece in characters.
        letter: Row and column index into `adjacent` for single characters that occur in longer pieces; otherwise 0.
        adjacent: Whether two characters are adjacent in any piece.
        pair_keys, pair_pieces: Open-addressing hash table mapping a pair of pieces to their concatenation.
        prefix: Dummy prefix prepended to each text, either a space or the empty string.
    """

    surfaces: pa.Array
    rank: np.ndarray
    width: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    letter: np.ndarray
    adjacent: np.ndarray
    pair_keys: np.ndarray
    pair_pieces: np.ndarray
    slot_bits: int
    prefix: str
    start_id: int
    end_id: int

    @classmethod
    def load(cls, path: Path | str) -> Self:
        """Load a BPE model with byte fallback. The model's normalization is skipped because it is lossy."""
        processor = SentencePieceProcessor(model_file=str(path))
        vocab_size = processor.get_piece_size()
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise InputError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(vocab_size)
            if not any(check(piece_id) for check in special_checks)
        }
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        width = np.ones(vocab_size + 1, np.int64)
        width[list(vocab.values())] = list(map(len, vocab))
        costs = [
            *(-processor.get_score(piece_id) for piece_id in range(vocab_size)),
            np.inf,
        ]
        return cls(
            surfaces=pa.array(
                [surfaces.get(piece_id, b"") for piece_id in range(vocab_size)],
                pa.binary(),
            ),
            rank=np.unique(costs, return_inverse=True)[1].astype(np.int32),
            width=width,
            byte_ids=np.array(byte_ids, np.int32),
            **_build_character_tables(vocab, vocab_size),
            **_build_pair_table(vocab, vocab_size),
            prefix=" " if processor.normalize("a").startswith(SPACE_MARK) else "",
            start_id=processor.bos_id(),
            end_id=processor.eos_id(),
        )

    def symbols(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return character-level piece ids and per-text offsets, using byte fallback for unknown characters.

        A literal `SPACE_MARK` is treated as unknown so that it is not decoded as a space.
        """
        joined = "".join(texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ids = self.character_ids.take(code_points, mode="clip")
        offsets = lengths_to_offsets(map(len, texts))
        unknown = np.flatnonzero(ids == NO_PIECE)
        utf8 = np.frombuffer(
            code_points[unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        is_lead = utf8 & 0xC0 != 0x80
        ids[unknown] = self.byte_ids[utf8[is_lead]]
        insert_at = unknown[np.cumsum(is_lead)[~is_lead] - 1] + 1
        return np.insert(
            ids, insert_at, self.byte_ids[utf8[~is_lead]]
        ), offsets + insert_at.searchsorted(offsets, "right")

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged piece id for each pair, returning `NO_PIECE` where there is none."""
        keys = _pair_keys(left, right, len(self.rank))
        slots = _hash_to_slots(keys, self.slot_bits)
        slot_keys = self.pair_keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] += 1
            slot_keys = self.pair_keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
        return self.pair_pieces[slots]

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of ids to text, replacing invalid UTF-8 with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise InputError(
                f"Piece ids must lie between 0 and {len(self.surfaces) - 1}"
            )
        joined = pc.binary_join(build_list_array(self.surfaces.take(ids), offsets), b"")
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _build_character_tables(
    vocab: dict[str, int], vocab_size: int
) -> dict[str, np.ndarray]:
    characters = {
        ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
    }
    character_ids = np.full(max(characters) + 2, NO_PIECE, np.int32)
    character_ids[list(characters)] = list(characters.values())
    pairs = np.array(
        [
            (vocab[left], vocab[right])
            for left, right in {pair for piece in vocab for pair in pairwise(piece)}
        ]
    )
    letters = np.unique(pairs)
    letter_index = np.zeros(vocab_size, np.int32)
    letter_index[letters] = np.arange(1, len(letters) + 1)
    adjacent = np.zeros((len(letters) + 1, len(letters) + 1), bool)
    adjacent[letter_index[pairs[:, 0]], letter_index[pairs[:, 1]]] = True
    return {
        "character_ids": character_ids,
        "letter": letter_index,
        "adjacent": adjacent,
    }


def _build_pair_table(
    vocab: dict[str, int], vocab_size: int
) -> dict[str, np.ndarray | int]:
    left, right, merged_ids = np.array(
        [
            (vocab[piece[:split]], vocab[piece[split:]], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        ]
    ).T
    keys = _pair_keys(left, right, vocab_size + 1)
    slot_bits = len(keys).bit_length() + 3
    initial_slots = _hash_to_slots(keys, slot_bits)
    order = np.argsort(initial_slots)
    steps = np.arange(len(keys))
    slots = np.maximum.accumulate(initial_slots[order] - steps) + steps
    pair_keys = np.full(2**slot_bits + len(keys), -1)
    pair_pieces = np.full(len(pair_keys), NO_PIECE, np.int32)
    pair_keys[slots], pair_pieces[slots] = keys[order], merged_ids[order]
    return {"pair_keys": pair_keys, "pair_pieces": pair_pieces, "slot_bits": slot_bits}


def _pair_keys(left: np.ndarray, right: np.ndarray, base: int) -> np.ndarray:
    return left.astype(np.int64, copy=False) * base + right


def _hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(GOLDEN_RATIO_64) >> 64 - bits).view(
        np.int64
    )
