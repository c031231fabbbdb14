"""Test each pipeline stage's filtering and its handling of edge-case rows."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    make_dirty_documents,
    words_of,
)
from tests.support import run_concurrently

FOOTER = generate_text(100, 8)
PASSAGE = generate_text(101, 60)
LONG = generate_text(102, 300)

# Synthetic documents, each targeting one stage.
DIRTY_TEXTS = {
    "foreign": generate_text(103, 80, "qu xy zz wh"),
    "no_letter": "123 456",
    "no_text": None,
    "first_footer": f"{generate_text(104, 50)}\n{FOOTER}",
    "edited_footer": f"{generate_text(105, 50)}\n{FOOTER}!",
    "copy": generate_text(0, 70),
    "original": LONG,
    "respaced": LONG.replace(" ", "  "),
    "quotes_first": f"{PASSAGE} {generate_text(106, 90)}",
    "quotes_last": f"{generate_text(107, 90)} {PASSAGE}",
}
CLEAN_TEXTS = [generate_text(seed, 70) for seed in range(60)]
STAGES = dict(corpus_pipeline.STAGES)


def add_document_metadata(docs):
    lang = when(col("doc_id") < len(CLEAN_TEXTS), "aa")
    return docs.withColumns(
        {"lang": lang, "source": lit("web"), "n_chars": length("text")}
    )


def test_each_stage_removes_expected_content(spark, tmp_path):
    docs = add_document_metadata(
        create_documents_df(spark, [*CLEAN_TEXTS, *DIRTY_TEXTS.values()])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).toPandas()

    names = [*range(len(CLEAN_TEXTS)), *DIRTY_TEXTS]
    remaining = set(DIRTY_TEXTS)
    dropped_by_stage = []
    for stage in list(STAGES)[:-1]:
        stage_output = pd.read_parquet(tmp_path / "out" / stage)
        assert list(stage_output.columns) == docs.columns
        assert list(stage_output.n_chars) == list(stage_output.text.str.len())
        texts = {
            names[doc_id]: text
            for doc_id, text in zip(stage_output.doc_id, stage_output.text)
        }
        assert [texts[doc_id] for doc_id in range(len(CLEAN_TEXTS))] == CLEAN_TEXTS
        dropped_by_stage.append(remaining - set(texts))
        remaining -= dropped_by_stage[-1]

    assert dropped_by_stage == [
        {"foreign", "no_letter", "no_text"},
        {"copy"},
        {"respaced"},
        set(),
    ]
    assert texts["first_footer"].endswith(FOOTER) and texts[
        "edited_footer"
    ] == generate_text(105, 50)
    assert words_of(texts["quotes_first"]) == words_of(generate_text(106, 90))
    assert words_of(texts["quotes_last"]) == words_of(generate_text(107, 90))
    assert set(packed.doc_id) == set(stage_output.doc_id)


@pytest.fixture(scope="module")
def on_awkward_tables(spark):
    def run_stage(name):
        input_dfs = (
            make_dirty_documents(
                add_document_metadata(create_documents_df(spark, texts))
            )
            for texts in (EDGE_CASE_TEXTS, [])
        )
        return [
            (docs.dtypes, STAGES[name](spark, docs, "unused")) for docs in input_dfs
        ]

    return run_concurrently(run_stage, STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_cases_and_empty_input(on_awkward_tables, name):
    (input_dtypes, edge_case_df), (_, empty_df) = on_awkward_tables[name].result()
    rows = edge_case_df.collect()
    assert EDGE_CASE_TEXTS.index("Two Words") in {row.doc_id for row in rows}
    assert empty_df.collect() == []
    if name != "best_fit_packing":
        assert edge_case_df.dtypes == empty_df.dtypes == input_dtypes
        assert all(
            row[column] == column for row in rows for column in CONFLICTING_COLUMN_NAMES
        )
