"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman 1999)."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import lengths_to_offsets, sum_segments, unpack_binary

_SPACE = ord(" ")

# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The lowest order is interpolated with a uniform distribution over this many characters.
_ALPHABET_SIZE = 2**16


def _hash_ngrams(columns) -> np.ndarray:
    """Compute a 64-bit hash per n-gram, given one array of code points per position."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = hashes * _HASH_MULTIPLIER + column
    return hashes


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark; map all others to a space."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


class CharNgrams:
    """The n-grams ending at each character of texts normalized to letters and single spaces.

    The n-grams are dictionary-encoded: ``grams`` has one row of code points per distinct n-gram,
    and ``codes`` indexes into it in text order. The codes of text ``i`` lie between ``bounds[i]``
    and ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        # Pad each text with a full context of leading spaces, and one space to end its last word.
        padded = pc.binary_join_element_wise(
            " " * order, texts.cast(pa.string()), " ", ""
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        code_points = np.frombuffer(
            str(unpack_binary(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        alphabet = np.flatnonzero(np.bincount(code_points))
        char_map = np.zeros(alphabet[-1] + 1, np.uint32)
        char_map[alphabet] = [
            _normalize_character(chr(code_point)) for code_point in alphabet
        ]
        code_points = char_map.take(code_points)

        in_word = code_points != _SPACE
        is_target = in_word | np.roll(in_word, 1)
        keep_mask = is_target.copy()
        keep_mask[offsets[:-1, None] + np.arange(order)] = True
        self.bounds = lengths_to_offsets(sum_segments(is_target, offsets))

        windows = np.lib.stride_tricks.sliding_window_view(
            code_points[keep_mask], order
        )
        window_idx = np.flatnonzero(is_target[keep_mask][order - 1 :])
        encoded = pa.array(_hash_ngrams(windows.T).take(window_idx)).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.intp)
        representative_idx = np.empty(len(encoded.dictionary), np.intp)
        representative_idx[self.codes] = window_idx
        self.grams = windows[representative_idx]


class SortedLookupTable(NamedTuple):
    """A lookup table backed by binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hashes that are present, and their values (0 if missing)."""
        idx = np.searchsorted(self.hashes, query_hashes).clip(max=len(self.hashes) - 1)
        is_present = self.hashes[idx] == query_hashes
        return is_present, self.values[idx] * is_present


class CharModel:
    """A model of one language, estimated from its distinct highest-order n-grams and their counts.

    Each order has two tables of costs in bits (-log2). One holds the probability of every observed
    n-gram, already interpolated with the lower orders. The other holds each context's backoff
    weight.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        counts_by_order = [(ngrams, counts)]
        while ngrams.shape[1] > 1:
            # Lower orders use continuation counts: the number of distinct preceding characters.
            _, first_idx, counts = np.unique(
                _hash_ngrams(ngrams.T[1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
            counts_by_order.append((ngrams, counts))

        self.orders: list[tuple[SortedLookupTable, SortedLookupTable]] = []
        for ngrams, counts in reversed(counts_by_order):
            self.orders.append(self._interpolate(ngrams, counts))

    def _interpolate(
        self, ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple[SortedLookupTable, ...]:
        n1, n2 = (np.count_nonzero(counts == frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        contexts, context_idx, n_successors = np.unique(
            np.broadcast_to(_hash_ngrams(ngrams.T[:-1]), len(ngrams)),
            return_inverse=True,
            return_counts=True,
        )
        totals = np.bincount(context_idx, counts)
        backoff = discount * n_successors / totals
        lower_order_probs = np.exp2(-self.bits(ngrams[:, 1:]))
        probs = (counts - discount) / totals[context_idx] + backoff[
            context_idx
        ] * lower_order_probs
        hashes, first_idx = np.unique(_hash_ngrams(ngrams.T), return_index=True)
        return (
            SortedLookupTable(hashes, -np.log2(probs[first_idx]).astype(np.float32)),
            SortedLookupTable(contexts, -np.log2(backoff).astype(np.float32)),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the -log2 probability of each n-gram's last character given its context."""
        total = np.zeros(len(ngrams))
        unresolved = np.arange(len(ngrams))
        for ngram_table, backoff_table in reversed(self.orders[: ngrams.shape[1]]):
            is_seen, cost = ngram_table.find(_hash_ngrams(ngrams.T))
            total[unresolved] += cost
            unresolved = unresolved[~is_seen]
            ngrams = ngrams[~is_seen]
            total[unresolved] += backoff_table.find(_hash_ngrams(ngrams.T[:-1]))[1]
            ngrams = ngrams[:, 1:]
        total[unresolved] += np.log2(_ALPHABET_SIZE)
        return total
