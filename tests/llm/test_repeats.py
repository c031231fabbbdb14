"""Test passage and byte-level deduplication against brute-force sliding-window counts."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    find_repeated_positions,
    words_of,
)
from tests.support import collect_sorted_rows
from wardlens.llm import extension
from wardlens.llm.passages import remove_repeated_passages, find_repeated_passages
from wardlens.llm.suffix_index import SuffixIndex, remove_repeated_bytes


def make_overlapping_texts() -> list[str | None]:
    """Generate texts with exact duplicates, partial overlaps and matches just below the threshold."""
    rng = random.Random(2)
    source_words = generate_text(0, 400).split()
    texts = []
    for seed in range(1, 50):
        start = rng.randrange(350)
        excerpt = rng.choice([" ", " ", "\n "]).join(
            source_words[start : start + rng.randint(25, 70)]
        )
        texts.append(
            f"{generate_text(seed, rng.randrange(40))} {excerpt} {generate_text(seed + 99, seed % 3)}"
        )
    repeated_text = generate_text(70, 60)
    boundary_text = generate_text(71, 80)
    texts += [
        repeated_text + " and " + repeated_text,
        *[generate_text(72, 90)] * 9,
        "tick tock " * 90,
        "ab" * 100 + "a",
    ]
    texts += [
        boundary_text,
        *(
            "#" + boundary_text.encode()[:n].decode(errors="ignore") + "#"
            for n in (199, 200)
        ),
    ]
    texts += [" ".join(boundary_text.split()[-n:]) for n in (34, 35)]
    return [*EDGE_CASE_TEXTS, *texts, generate_text(73, 20_000) + " " + repeated_text]


def positions_to_spans(positions_by_doc: list[set[int]]) -> list[tuple[int, int, int]]:
    return [
        (doc_id, start, end)
        for doc_id, positions in enumerate(positions_by_doc)
        for start, end in zip(
            sorted(p for p in positions if p - 1 not in positions),
            sorted(p + 1 for p in positions if p + 1 not in positions),
        )
    ]


def make_two_symbol_texts(separator: str) -> list[str]:
    """Generate random two-symbol texts, which have many ties, overlaps and short-period repeats."""
    rng = random.Random(4)
    return [
        separator.join(rng.choices("ab", [3, 1], k=rng.randrange(60)))
        for _ in range(40)
    ]


@pytest.mark.parametrize(("window", "seed"), [(1, 1), (14, 3), (14, 14)])
def test_finds_repeated_passages_for_any_seed_length(spark, window, seed):
    texts = make_two_symbol_texts(" ")
    expected = positions_to_spans(
        find_repeated_positions(list(map(words_of, texts)), window)
    )
    assert (
        collect_sorted_rows(
            find_repeated_passages(create_documents_df(spark, texts), window, seed)
        )
        == expected
    )


def test_index_merges_equal_size_levels_and_persists_across_instances(spark, tmp_path):
    texts = make_two_symbol_texts("")
    docs = create_documents_df(spark, texts)
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(spark, 3, str(tmp_path), min_bytes=16, depth=11)
        index.add(docs.filter(col("doc_id") % 5 == batch))
        level_sizes.append(list(map(len, index.levels())))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert collect_sorted_rows(index.repeated_spans(docs)) == positions_to_spans(
        find_repeated_positions(texts, 16)
    )
    assert not [table for table in spark.catalog.listTables() if "suffix" in table.name]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
    assert (
        remove_repeated_bytes(create_documents_df(spark, []), n_batches=2).count() == 0
    )


def test_byte_lookup_and_removal_avoid_arrow_udfs(spark, monkeypatch):
    storage_spy = Mock(wraps=extension.stored_briefly)
    monkeypatch.setattr(extension, "stored_briefly", storage_spy)
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, ["<abcdefghé>", "abcdefghè"]), 8, n_batches=1
    )
    assert [row[-1] for row in collect_sorted_rows(deduped_df)] == [b"<\xa9>", b"\xa8"]
    for df in (deduped_df, storage_spy.call_args.args[0]):
        assert "Arrow" not in df._jdf.queryExecution().executedPlan().toString()
