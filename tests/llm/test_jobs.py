"""Test the jobs on a supplied corpus against brute-force and library implementations."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from itertools import groupby

import duckdb
import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.corpus import (
    ascii_lower,
    reference_simhash,
    reference_line_dedup,
    find_repeated_positions,
    reference_component_ids,
    words_of,
)
from tests.support import run_concurrently, assert_same_rows, data_dir, read_pandas
from wardlens.llm import jobs, sql
from wardlens.llm.vocabularies import ID_TYPE, tokenizer_file
from wardlens.sources.tables import table_path

DATA_DIR = data_dir("sf0.001")
DOCS = read_pandas(DATA_DIR, "documents").sort_values("doc_id").set_index("doc_id")
JOB_NAMES = """
    lattice_likelihood piece_round_trip line_dedup sequence_packing quality_verdicts
    embedding_search language_id suffix_array_dedup simhash_groups passage_dedup
""".split()


@pytest.fixture(scope="module")
def tables(spark):
    return run_concurrently(
        lambda name: getattr(jobs, name)(spark, DATA_DIR).toArrow(), JOB_NAMES
    )


@pytest.fixture
def found(tables):
    return (
        lambda name: tables[name]
        .result()
        .to_pandas()
        .sort_values("doc_id")
        .set_index("doc_id")
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def held_out(n_folds: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % n_folds == 2 for doc_id in DOCS.index]


@pytest.mark.parametrize("name", ["embedding_search", "passage_dedup"])
def test_matches_reference_sql(tables, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(DATA_DIR, table)).create_view(table)
        expected = connection.sql(sql.get_job_sql(name)).to_arrow_table()
        assert_same_rows(tables[name].result(), expected)


def test_lattice_likelihood(found):
    scores = found("lattice_likelihood")
    verdicts = found("quality_verdicts")
    assert list(scores.held_out) == held_out(7)
    tokens = DOCS.text.map(lambda text: [*words_of(ascii_lower(text)), None])
    counts = Counter(tokens[~scores.held_out].explode())
    smoothed_total = counts.total() + len(counts) + 1
    base_scores = [
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens)
        for doc_tokens in tokens
    ]
    np.testing.assert_allclose(scores.base_score, base_scores)
    score_per_token = scores.score / scores.n_tokens
    is_low_quality = verdicts.n_symbols > verdicts.n_words
    assert (
        score_per_token[is_low_quality].max()
        < score_per_token[verdicts.kept & scores.held_out].median()
    )


def test_piece_round_trip(found):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(jobs.PIECE_MODEL)
    )
    assert found("piece_round_trip").to_numpy().tolist() == [
        [
            len(ids),
            sha256(np.array(ids, ID_TYPE).tobytes()),
            sha256(tokenizer.decode(ids).encode()),
        ]
        for ids in tokenizer.encode(list(DOCS.text), add_bos=True, add_eos=True)
    ]


def test_line_dedup(found):
    actual = list(found("line_dedup").itertuples(index=False))
    assert actual == reference_line_dedup(list(DOCS.text), max_edits=1, min_chars=12)


def test_sequence_packing(found):
    pieces = found("sequence_packing")
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.BYTE_TOKENIZER))
    ids = DOCS.text.map(
        lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    )
    assert pieces.groupby("doc_id").length.sum().to_dict() == ids.map(len).to_dict()
    for row in pieces.itertuples():
        piece_token_ids = np.array(
            ids[row.Index][row.start : row.start + row.length], ID_TYPE
        )
        assert row.ids_crc32 == zlib.crc32(piece_token_ids.tobytes())
    sorted_pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        list(end_offsets) == list(sorted_pieces.offset + sorted_pieces.length)
        and end_offsets.max() == 1_024
    )
    assert sorted_pieces.sequence_id.nunique() <= 1.02 * pieces.length.sum() / 1_024 + 1


def test_quality_verdicts_match_labels(found):
    labelled = read_pandas(DATA_DIR, "labels").join(found("quality_verdicts"), "doc_id")
    is_clean = (labelled.quality == 1) & (labelled.toxic == 0)
    assert labelled.kept[is_clean & ~labelled.base_failed].all()
    # Some texts labelled toxic contain no insults, so a word list cannot detect them.
    assert labelled.toxic[labelled.n_insults > 0].all()
    assert not labelled.query("quality == 0 or n_insults > 0 or base_failed").kept.any()


def test_language_id(found):
    predictions = found("language_id")
    assert list(predictions.held_out) == held_out(4)
    assert (predictions.lang_pred == DOCS.lang)[predictions.held_out].mean() >= 0.95
    assert predictions.score.between(0, 1).all() and predictions.rejected.mean() < 0.02


def test_suffix_array_dedup(found):
    encoded_texts = [text.encode() for text in DOCS.text]
    expected = []
    for content, removed_positions in zip(
        encoded_texts, find_repeated_positions(encoded_texts, 200)
    ):
        n_spans = sum(
            is_removed
            for is_removed, _ in groupby(
                range(len(content)), removed_positions.__contains__
            )
        )
        retained_bytes = bytes(
            byte for i, byte in enumerate(content) if i not in removed_positions
        )
        expected.append(
            [len(content), len(removed_positions), n_spans, sha256(retained_bytes)]
        )
    assert found("suffix_array_dedup").to_numpy().tolist() == expected


def test_simhash_groups(found):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in DOCS.text.items()
    }
    groups = found("simhash_groups")
    assert list(groups.fingerprint) == [
        f"{fingerprint:016x}" for fingerprint in fingerprints.values()
    ]
    assert groups.component_id.to_dict() == reference_component_ids(fingerprints, 3)
