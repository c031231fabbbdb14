"""Test that compacting patches into a new base version preserves all rows."""

import pytest

from tests.support import collect_sorted_rows
from wardlens.operators import scaling
from wardlens.sources import patched
from wardlens.sources.patched import PatchedTable
from wardlens.sources.tables import literal_table

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    initial_df = literal_table(spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], SCHEMA)
    table = PatchedTable(str(tmp_path), initial_df, ["key"], ["value"])
    for update in (("b", 5), (None, 6)):
        table.patch(literal_table(spark, [update], SCHEMA))
    return table


def get_scanned_versions(df):
    return {int(path.split("version=")[1].split("/")[0]) for path in df.inputFiles()}


def test_compaction_is_crash_safe_and_idempotent(table, tmp_path):
    expected = collect_sorted_rows(table.read())
    table.compact()
    next((tmp_path / "version=100").rglob("_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == expected and get_scanned_versions(
        table.read()
    ) == {0, 1}

    assert collect_sorted_rows(table.compact()) == expected and get_scanned_versions(
        table.read()
    ) == {100}
    files = sorted(tmp_path.rglob("*"))
    assert (
        collect_sorted_rows(table.compact()) == expected
        and sorted(tmp_path.rglob("*")) == files
    )


def test_patches_are_auto_compacted_at_next_base_version(spark, table, monkeypatch):
    monkeypatch.setattr(patched, "BASE_STEP", 2)
    for update in (("c", 7), ("b", 8)):
        merged_df = table.patch(literal_table(spark, [update], SCHEMA))
    assert sorted(row.value for row in merged_df.collect()) == [1, 2, 6, 7, 8]
    assert get_scanned_versions(merged_df) == {2, 3}


def test_patch_handles_saturated_filter_and_narrower_key_type(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scaling, "FILTER_WORDS", 1)
    initial_df = spark.range(500).selectExpr("id AS key", "0 AS value")
    updates_df = spark.range(40).selectExpr("int(id) AS key", "1 AS value")
    merged_df = PatchedTable(str(tmp_path), initial_df, ["key"], ["value"]).patch(
        updates_df
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        (key, int(key < 40)) for key in range(500)
    ]
