"""Anchor points for a Hamming-distance join (Afrati et al. 2014), using the binary Golay code.

The Golay code is perfect: every 23-bit word lies within 3 bits of exactly one of its 4,096
codewords. The product of two such codes covers the low 46 bits of a fingerprint with 2^24 anchors
and radius 6. A fingerprint's home anchor is the one that covers it. Any neighbour within ``d`` bits
has its home anchor within radius + ``d``, so probing those anchors finds all such neighbours.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

from wardlens.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

WORD_BITS = 23
RADIUS = 3
_CHECK_BITS = 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial. Codewords have syndrome zero."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


class _ErrorPatternTable:
    """All error patterns with a Hamming weight in ``sizes``, indexed by syndrome."""

    def __init__(self, sizes: range) -> None:
        bits = [1 << bit for bit in range(WORD_BITS)]
        patterns = np.array(
            [sum(subset) for n in sizes for subset in combinations(bits, n)], np.int32
        )
        self._flips = patterns[np.argsort(compute_syndromes(patterns))]
        self._bounds = lengths_to_offsets(
            np.bincount(compute_syndromes(patterns), minlength=2**_CHECK_BITS)
        )

    def codewords(
        self, words: np.ndarray, syndromes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and 12 message bits of each codeword at this table's distances."""
        offsets = lengths_to_offsets(np.diff(self._bounds)[syndromes])
        word_idx = offsets_to_segment_ids(offsets)
        pattern_idx = (
            np.arange(len(word_idx))
            + (self._bounds[syndromes] - offsets[:-1])[word_idx]
        )
        return word_idx, (words[word_idx] ^ self._flips[pattern_idx]) >> _CHECK_BITS


class AnchorCode:
    """Computes the anchors used as join keys for fingerprints within ``max_distance`` bits."""

    def __init__(self, max_distance: int) -> None:
        outer_radii = range(RADIUS + 1, RADIUS + max_distance + 1)
        self._shells = [
            _ErrorPatternTable(range(RADIUS + 1)),
            *(_ErrorPatternTable(range(n, n + 1)) for n in outer_radii),
        ]

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the home anchor that covers each fingerprint."""
        return self._anchors(fingerprints, 0, 0)[1]

    def visits(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint indices and the anchors to probe for neighbours.

        An anchor is probed if the distances to its two halves exceed the covering radius by at most
        ``max_distance`` in total.
        """
        n_shells = len(self._shells)
        probes = [
            self._anchors(fingerprints, low_excess, high_excess)
            for low_excess, high_excess in product(range(n_shells), repeat=2)
            if low_excess + high_excess < n_shells
        ]
        return tuple(map(np.concatenate, zip(*probes)))

    def _anchors(
        self, fingerprints: np.ndarray, low_excess: int, high_excess: int
    ) -> tuple[np.ndarray, np.ndarray]:
        low, high = (
            fingerprints >> shift & 2**WORD_BITS - 1 for shift in (0, WORD_BITS)
        )
        row_idx, low_code = self._shells[low_excess].codewords(
            low, compute_syndromes(low)
        )
        pair_idx, high_code = self._shells[high_excess].codewords(
            high[row_idx], compute_syndromes(high)[row_idx]
        )
        return (
            row_idx[pair_idx],
            high_code << WORD_BITS - _CHECK_BITS | low_code[pair_idx],
        )
