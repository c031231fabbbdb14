"""Test lattice likelihoods against exhaustive enumeration of segmentations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from wardlens.llm.lattice import Lattice, PieceVocabulary
from wardlens.llm.likelihood import score_documents

VOCABULARY = PieceVocabulary(
    {
        b" ": -2.0,
        b"t": -3.0,
        b"a": -2.5,
        b"ta": -2.2,
        b" ta": -3.1,
        b"ri": -2.8,
        b"tari": -4.0,
        "lé".encode(): -3.3,
        b"mo": -3.0,
        b"xx": -5.0,
        b"?": -9.0,
    }
)
WORDS = [b"ta", b"tari", b"tataritamo", "léta".encode(), b"z", b"xxxxx"]


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if text.startswith(piece)
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


def probability(pieces: list[int]) -> float:
    return math.exp(VOCABULARY.log_probs[pieces].sum())


def test_forward_recursion_sums_over_all_segmentations():
    expected = [
        math.log(sum(map(probability, enumerate_segmentations(b" " + word))))
        for word in WORDS
    ]
    actual = Lattice(VOCABULARY, pa.array(WORDS)).log_marginals(VOCABULARY.log_probs)
    np.testing.assert_allclose(actual, expected)


def test_expected_counts_weight_segmentations_by_posterior():
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(VOCABULARY.pieces))
    for word, count in zip(WORDS, counts):
        segmentations = enumerate_segmentations(b" " + word)
        for piece_ids in segmentations:
            np.add.at(
                expected,
                piece_ids,
                count * probability(piece_ids) / sum(map(probability, segmentations)),
            )
    actual = Lattice(VOCABULARY, pa.array(WORDS)).expected_counts(
        VOCABULARY.log_probs, counts
    )
    np.testing.assert_allclose(actual, expected)


def test_long_word_does_not_underflow():
    (score,) = Lattice(VOCABULARY, pa.array([b"z" * 70_000])).log_marginals(
        VOCABULARY.log_probs
    )
    space_log_prob, letter_log_prob = (
        VOCABULARY.log_probs[VOCABULARY.pieces.index(p)] for p in (b" ", b"z")
    )
    assert score == pytest.approx(space_log_prob + 70_000 * letter_log_prob)


def test_em_improves_held_out_score_without_data_leakage(spark):
    training_texts = [generate_text(seed, 200) for seed in range(8)]

    def score_held_out(other_text: str, em_steps: int) -> float:
        docs = create_documents_df(
            spark, [generate_text(99, 200), other_text, *training_texts]
        )
        return collect_by_id(
            score_documents(docs, VOCABULARY, col("doc_id") > 1, em_steps)
        )[0].score

    assert score_held_out("", 1) > score_held_out("", 0)
    assert score_held_out("", 1) == pytest.approx(score_held_out("su ka " * 500, 1))


def test_handles_empty_training_set(spark):
    assert (
        score_documents(create_documents_df(spark, []), VOCABULARY, lit(True)).count()
        == 0
    )
    (row,) = score_documents(
        create_documents_df(spark, ["ta ri"]), VOCABULARY, lit(None)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert -math.inf < row.score < 0
