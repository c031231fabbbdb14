"""Test that deduplication by ID shuffles only the rows with duplicate IDs."""

from __future__ import annotations

from unittest.mock import Mock

from tests.support import collect_sorted_rows
from wardlens.llm import documents
from wardlens.llm.documents import deduplicate_by_id


def test_shuffles_only_rows_with_duplicate_ids(spark, monkeypatch):
    dedup_spy = Mock(wraps=documents._greatest_per_id)
    monkeypatch.setattr(documents, "_greatest_per_id", dedup_spy)
    docs = spark.range(1_001).selectExpr("id % 1000 AS doc_id", "string(id) AS text")
    assert dict(collect_sorted_rows(deduplicate_by_id(docs))) == {
        n % 1_000: str(n) for n in range(1_001)
    }
    assert [call.args[0].count() for call in dedup_spy.call_args_list] == [2]
