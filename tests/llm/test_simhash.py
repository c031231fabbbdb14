"""Test SimHash grouping against naive bit counting and all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    make_dirty_documents,
)
from wardlens.llm.components import EDGE_SCHEMA, connected_components
from wardlens.llm.covering import AnchorCode
from wardlens.llm.simhash import remove_near_duplicates
from wardlens.sources.tables import literal_table

ANCHOR_CODE = AnchorCode(3)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 47), max_size=3))
def test_fingerprint_probes_home_bucket_of_every_near_duplicate(value, flipped_bits):
    fingerprints = np.array(
        [
            to_signed_int64(value),
            to_signed_int64(value ^ sum(1 << bit for bit in flipped_bits)),
        ]
    )
    probed_buckets = ANCHOR_CODE.visits(fingerprints[:1])[1]
    assert ANCHOR_CODE.homes(fingerprints)[1] in probed_buckets
    assert len(set(probed_buckets)) == len(probed_buckets) < 400


def test_connected_components_on_path_and_star_graphs(spark):
    path = list(range(1, 30_000))
    random.Random(1).shuffle(path)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(-1, -leaf) for leaf in range(2, 15_000)]
    roots = dict(
        connected_components(literal_table(spark, edges, EDGE_SCHEMA)).collect()
    )
    assert roots == dict.fromkeys(range(2, 30_000), 1) | dict.fromkeys(
        range(-14_998, 0), -14_999
    )


def test_deduplication_keeps_first_document_per_group_and_all_columns(spark):
    docs = make_dirty_documents(
        create_documents_df(
            spark,
            [
                generate_text(1, 30),
                generate_text(2, 30),
                generate_text(1, 30),
                None,
                " ",
            ],
        )
    )
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        collect_by_id(deduplicated_df)
    ) == [0, 1, 3]
    assert remove_near_duplicates(create_documents_df(spark, [])).count() == 0
