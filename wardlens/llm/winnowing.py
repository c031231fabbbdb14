"""Select anchors by winnowing (Schleimer, Wilkerson and Aiken 2003).

Each sliding window of a document selects its minimum-hash seed (k-gram), the leftmost on ties. The
selection depends only on the window's content, so identical windows select identical seeds at any
position. Adjacent windows usually select the same seed, which keeps the number of anchors small.
An anchor's span is the text covered by all windows that selected it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.llm.arrays import reduce_sliding_windows
from wardlens.llm.documents import Columns, map_texts
from wardlens.llm.symbols import Symbols

# Columns that locate an anchor in its document. ``start`` and ``seed_start`` are symbol offsets;
# the byte range covers the span. In periodic text, consecutive identical spans are collapsed into
# one row, and ``echo_end`` is the symbol offset at which the last repetition ends.
POSITION_COLUMNS = (
    "doc_id",
    "start",
    "seed_start",
    "byte_start",
    "byte_end",
    "echo_end",
)

_SLICE_BYTES = 2**18

# An odd 32-bit multiplier: a prime close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Winnowing:
    """Anchor selector using windows of ``window`` symbols and seeds of ``seed`` symbols."""

    symbols: type[Symbols]
    window: int
    seed: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.window:
            raise ValueError(
                "A seed must have at least one symbol and fit into the window."
            )

    def anchors(self, corpus: DataFrame) -> DataFrame:
        """Return ``POSITION_COLUMNS`` and the binary ``seed`` for every anchor in the corpus.

        ``corpus`` must have ``doc_id`` and ``text`` columns.
        """
        schema = (
            "doc_id long, "
            + ", ".join(f"{name} int" for name in POSITION_COLUMNS[1:])
            + ", seed binary"
        )
        return map_texts(corpus, self._find, schema, _SLICE_BYTES)

    def _find(self, batch: pa.RecordBatch) -> Columns:
        symbols = self.symbols(batch["text"])
        doc, start, end, seed_start, seed_hash = self._stretches(symbols)
        is_repeat = _flag_consecutive_repeats(symbols, doc, start, end, seed_hash)
        first = np.flatnonzero(~is_repeat)
        last = np.append(first, len(doc))[1:] - 1
        doc, seed_start = doc[first], seed_start[first]
        byte_start, byte_end = symbols.byte_ranges(start[first], end[first])
        seeds = symbols.spell(seed_start, seed_start + self.seed)
        return {
            "doc_id": batch["doc_id"].take(doc),
            "start": start[first] - symbols.bounds[doc],
            "seed_start": seed_start - symbols.bounds[doc],
            "byte_start": byte_start - symbols.offsets[doc],
            "byte_end": byte_end - symbols.offsets[doc],
            "echo_end": pa.array(end[last] - symbols.bounds[doc], mask=last == first),
            "seed": pa.array(list(seeds), pa.binary()),
        }

    def _stretches(self, symbols: Symbols) -> tuple[np.ndarray, ...]:
        """Return each anchor span's document index, start, end, seed position and seed hash."""
        hashes = (
            reduce_sliding_windows(
                symbols.hashes().astype(np.uint32), self.seed, _combine_hashes
            )
            * _HASH_MULTIPLIER
        )
        sort_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        minimizers = reduce_sliding_windows(
            sort_keys, self.window - self.seed + 1, np.minimum
        )

        bounds = symbols.bounds
        changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        breakpoints = np.unique(
            np.concatenate([changes, bounds, bounds - self.window + 1]).clip(min=0)
        )
        start = breakpoints[:-1]
        end = breakpoints[1:] + self.window - 1
        doc = np.searchsorted(bounds, start, "right") - 1
        in_bounds = end <= bounds[doc + 1]
        seed_hash, seed_start = np.divmod(minimizers[start[in_bounds]], 2**31)
        return doc[in_bounds], start[in_bounds], end[in_bounds], seed_start, seed_hash


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 15) + right


def _flag_consecutive_repeats(
    symbols: Symbols,
    doc: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    seed_hash: np.ndarray,
) -> np.ndarray:
    """Return a mask of spans that are identical to the previous span in the same document."""
    is_repeat = np.zeros(len(doc), bool)
    candidates = (
        np.flatnonzero((seed_hash[1:] == seed_hash[:-1]) & (doc[1:] == doc[:-1])) + 1
    )
    if len(candidates):
        current, previous = (
            symbols.spell(start[idx], end[idx]) for idx in (candidates, candidates - 1)
        )
        is_repeat[candidates] = list(map(bytes.__eq__, current, previous))
    return is_repeat
