"""Test Kneser-Ney models against the textbook recursion, and language ID on unseen text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    create_documents_df,
    generate_text,
    make_dirty_documents,
)
from wardlens.llm.kneser_ney import CharNgrams, CharModel
from wardlens.llm.language import fit_identifier, identify_language
from wardlens.sources.tables import literal_table

# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": "ta ri mo ne su ka",
    "bb": "sch ung ber ta ei ö",
    "cc": "да не ко ли мо",
}
LABELLED_SCHEMA = "lang string, text string"


def ngrams_to_matrix(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_kneser_ney_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one():
    text = generate_text(1, 80)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = CharModel(ngrams_to_matrix(counts), np.array(list(counts.values())))
    query_ngrams = [*list(counts)[:20], "zta", "tzz", "zzz", "aaa", "ia "]
    expected = [
        reference_kneser_ney_probability(counts, ngram) for ngram in query_ngrams
    ]
    np.testing.assert_allclose(
        np.exp2(-model.bits(ngrams_to_matrix(query_ngrams))), expected, rtol=1e-5
    )
    for context in ("ta", "za", "zz"):
        ngrams = np.column_stack(
            [np.tile(ngrams_to_matrix([context]), (2**16, 1)), np.arange(2**16)]
        )
        assert np.exp2(-model.bits(ngrams.astype(np.uint32))).sum() == pytest.approx(
            1, rel=1e-5
        )


def test_ngrams_are_normalized_and_do_not_cross_text_boundaries():
    char_ngrams = CharNgrams(pa.array(["Éa, 1 b", "", "?!", "c"]), 3)
    ngrams = ["".join(map(chr, char_ngrams.grams[code])) for code in char_ngrams.codes]
    assert ngrams == ["  é", " éa", "éa ", "a b", " b ", "  c", " c "]
    assert char_ngrams.bounds.tolist() == [0, 5, 5, 5, 7]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(90)
    ]
    rows += [
        (None, generate_text(1, 500, "qu xy zz")),
        ("dd", None),
        ("dd", "123"),
        rows[0],
    ]
    return fit_identifier(
        add_conflicting_columns(literal_table(spark, rows, LABELLED_SCHEMA)),
        texts_per_language=60,
    )


def test_identifies_language_of_unseen_texts(spark, identifier):
    labels = [lang for lang in LANGUAGES for _ in range(20)]
    texts = [
        generate_text(500 + n, 4 + n % 20 * 300, LANGUAGES[lang])
        for n, lang in enumerate(labels)
    ]
    rows = collect_by_id(
        identify_language(
            add_conflicting_columns(create_documents_df(spark, texts)), identifier
        )
    )
    assert identifier.languages == list(LANGUAGES)
    assert [rows[i].lang_pred for i in range(len(texts))] == labels
    assert all(0.5 < row.score <= 1 and not row.rejected for row in rows.values())


def test_unknown_languages_are_rejected(spark, identifier):
    texts = [generate_text(1, 50, "qu xy zz wh"), generate_text(2, 50, "漢 字 か な")]
    for row in identify_language(
        create_documents_df(spark, texts), identifier
    ).collect():
        assert row.rejected and row.score < 0.5 and row.lang_pred in LANGUAGES


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = identify_language(
        make_dirty_documents(create_documents_df(spark, EDGE_CASE_TEXTS)), identifier
    ).collect()
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 <= row.score <= 1
        else:
            assert row[-4:] == ("und", 0, None, True)


@pytest.mark.parametrize(
    "labelled, expected", [([], "und"), ([("bb", "x"), ("aa", "x")], "aa")]
)
def test_insufficient_calibration_data_disables_rejection(spark, labelled, expected):
    identifier = fit_identifier(literal_table(spark, labelled, LABELLED_SCHEMA))
    (row,) = identify_language(
        create_documents_df(spark, ["some text"]), identifier
    ).collect()
    assert (row.lang_pred, row.rejected) == (expected, False)
    assert identify_language(create_documents_df(spark, []), identifier).count() == 0
