"""Represent a text column as a flat sequence of symbols, either bytes or words.

``bounds[i]`` is the number of symbols before text ``i``. Symbol ranges are half-open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlens.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))


class ByteSymbols:
    """A text column as a sequence of UTF-8 bytes."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = unpack_binary(texts)
        self.bounds = self.offsets

    def codes(self) -> np.ndarray:
        """Return a small integer per symbol; within this column, equal codes mean equal symbols."""
        return self.data

    def hashes(self) -> np.ndarray:
        """Return an unsigned hash per symbol that is stable across columns."""
        return self.data.astype(np.uint32)

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol ranges to byte offsets in ``data``."""
        return starts, ends

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the bytes of each non-empty symbol range."""
        return _slice_bytes(self.data, starts, ends)


class WordSymbols:
    """A text column as words split on ASCII whitespace (space, tab, LF, VT, FF and CR)."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = unpack_binary(texts)
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self.in_word[1:] != self.in_word[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self.in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self.in_word) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def column(self) -> pa.Array:
        """Return all words as a binary column."""
        return pack_binary(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def codes(self) -> np.ndarray:
        """Return a dictionary code per word; codes are only comparable within this column."""
        return self.column().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word."""
        words = self.column().dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[words.indices.to_numpy()]

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word ranges to byte offsets in ``data``."""
        return self.starts[starts], self.ends[ends - 1]

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words of each non-empty range, joined by single spaces."""
        data, offsets = unpack_binary(
            pc.binary_join_element_wise(self.column(), b"", b" ")
        )
        return _slice_bytes(data, offsets[starts], offsets[ends] - 1)


Symbols = ByteSymbols | WordSymbols
