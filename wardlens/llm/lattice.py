"""Lattice of all segmentations of words into subword pieces from a vocabulary (Kudo 2018)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from wardlens.llm.arrays import offsets_to_segment_ids, unpack_binary
from wardlens.llm.vocabularies import text_pieces


class PieceVocabulary:
    """Byte strings with natural log probabilities, stored in a trie.

    Missing single bytes are added as fallback pieces with the minimum input score, so that any
    text can be segmented. Scores are normalized to a distribution over all pieces.
    """

    def __init__(self, scores: Mapping[bytes, float]) -> None:
        min_score = min(scores.values())
        scores = {**{bytes([byte]): min_score for byte in range(256)}, **scores}
        self.pieces = list(scores)
        weights = np.array(list(scores.values()), float)
        self.log_probs = weights - np.logaddexp.reduce(weights)

        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        # Encode the one-byte trie transition into node n as steps[n] = 256 * parent + byte.
        self.steps = pd.Index(
            [-1, *(256 * prefix_to_node[p[:-1]] + p[-1] for p in prefixes[1:])]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[prefix_to_node[piece] for piece in scores]] = np.arange(
            len(scores)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceVocabulary:
        """Load pieces and scores from a SentencePiece model.

        A unigram model's scores are log probabilities. A BPE model's scores are integers that
        only rank the pieces, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = text_pieces(model)
        scores = np.array([model.get_score(piece_id) for piece_id in pieces.values()])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(1 + np.searchsorted(np.sort(-scores), -scores))
        return cls(dict(zip(map(str.encode, pieces), scores)))


class Lattice:
    """Lattice for a batch of words, with a node per byte boundary and an edge per piece match.

    Each word is prefixed with a space as a start-of-word marker.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array) -> None:
        # The trailing space is never read; it only reserves an index for the word's final node.
        data, offsets = unpack_binary(
            pc.binary_join_element_wise(b"", words, b"", b" ")
        )
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._word_of = offsets_to_segment_ids(offsets)
        is_readable = np.ones(len(data), bool)
        is_readable[self._last] = False

        edges = []
        source = target = np.flatnonzero(is_readable)
        node = np.zeros(len(source), np.int64)
        while len(source):
            node = vocabulary.steps.get_indexer(256 * node + data[target])
            target = target + 1
            piece = np.where(node > 0, vocabulary.piece_at[node], -1)
            matched = np.flatnonzero(piece >= 0)
            edges.append((source[matched], target[matched], piece[matched]))
            active = np.flatnonzero((node > 0) & is_readable[target])
            source = source[active]
            target = target[active]
            node = node[active]

        source, target, piece = map(np.concatenate, zip(*edges))
        depth = source - self._first[self._word_of[source]]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        self._source = source[order]
        self._target = target[order]
        self._piece = piece[order]
        layer_ends = np.cumsum(np.bincount(depth)).tolist()
        self._layers = [slice(start, end) for start, end in pairwise([0, *layer_ends])]

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over its segmentations."""
        return self._forward(log_probs[self._piece])[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece with the forward-backward algorithm."""
        log_weights = log_probs[self._piece]
        log_alpha = self._forward(log_weights)
        log_beta = self._sweep(
            self._last, self._target, self._source, log_weights, self._layers[::-1]
        )
        word_idx = self._word_of[self._source]
        edge_log_probs = log_alpha[self._source] + log_weights + log_beta[self._target]
        posteriors = np.exp(edge_log_probs - log_alpha[self._last][word_idx])
        return np.bincount(
            self._piece, posteriors * word_counts[word_idx], len(log_probs)
        )

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._first, self._source, self._target, log_weights, self._layers
        )

    def _sweep(self, start_nodes, sources, targets, log_weights, layers) -> np.ndarray:
        """Return the log of the total weight of all paths from the start nodes to each node."""
        log_totals = np.full(len(self._word_of), -np.inf)
        log_totals[start_nodes] = 0
        for edges in layers:
            np.logaddexp.at(
                log_totals,
                targets[edges],
                log_totals[sources[edges]] + log_weights[edges],
            )
        return log_totals
