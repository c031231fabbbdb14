"""Tokenizer file helpers and a per-task cache of encoded text segments."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from wardlens.llm.arrays import pack_binary, unpack_binary

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 40 * 2**20
_ENTRY_OVERHEAD_BYTES = 130

EncodeAll = Callable[[list[bytes]], Iterable[bytes]]


def tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / filename)


def text_pieces(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Map the text of each non-special piece in the model to its id."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(model.vocab_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }


class SegmentCache:
    """Encodes texts segment by segment, caching the token ids of each distinct segment.

    Tokens must not span segment boundaries. The cache is cleared once it exceeds
    ``MAX_CACHE_BYTES``.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        can_split: np.ndarray,
        encode_fn: EncodeAll,
    ) -> pa.Array:
        """Return each text's packed token ids. ``can_split[i]`` allows a split after byte ``i``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pack_binary(data, segment_offsets).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = unpack_binary(
            self._look_up(distinct_segments, encode_fn).take(segments.indices)
        )
        return pack_binary(ids, id_offsets[np.searchsorted(segment_offsets, offsets)])

    def _look_up(self, segments: list[bytes], encode_fn: EncodeAll) -> pa.Array:
        if self._size > MAX_CACHE_BYTES:
            self._known, self._size = {}, 0
        cache = self._known
        if misses := [segment for segment in segments if segment not in cache]:
            encoded = list(encode_fn(misses))
            cache.update(zip(misses, encoded, strict=True))
            self._size += sum(map(len, misses + encoded)) + _ENTRY_OVERHEAD_BYTES * len(
                misses
            )
        return pa.array(list(map(cache.__getitem__, segments)), pa.binary())
