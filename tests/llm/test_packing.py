"""Test tokenization against ``tokenizers``, and bin packing against reference algorithms."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df
from tests.support import collect_sorted_rows
from wardlens.llm.jobs import BYTE_TOKENIZER
from wardlens.llm.packing import solve_subset_sum, pack_pieces, plan_bins
from wardlens.llm.token_pieces import MemoizedTokenizer, tokenize_into_pieces
from wardlens.llm.vocabularies import ID_TYPE, tokenizer_file

TOKENIZER_PATH = tokenizer_file(BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
MEMOIZED_TOKENIZER = MemoizedTokenizer(Path(TOKENIZER_PATH).read_text("utf-8"))
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    ",",
    ".",
    "a",
    "It",
    "'s",
    "'",
    "é",
    "×",
    "1",
    " ",
    " ",
    "\x85",
]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_memoized_tokenizer_matches_reference(texts):
    actual = MEMOIZED_TOKENIZER.encode(pa.array(texts)).to_pylist()
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert list(map(unpacked, actual)) == expected


def test_tokenizer_with_normalizer_encodes_unsplit_text():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Two  Words, and MORE."
    (actual,) = MemoizedTokenizer(Path(path).read_text("utf-8")).encode(
        pa.array([text])
    )
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert unpacked(actual.as_py()) == expected


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60), st.booleans())
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity, spare_short):
    selected = solve_subset_sum(Counter(lengths), capacity, spare_short)
    totals = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_subset_sum_tie_breaking():
    available = Counter([9, 5, 5, 1])
    assert solve_subset_sum(available, 10, spare_short=True) == Counter([5, 5])
    assert solve_subset_sum(available, 10, spare_short=False) == Counter([9, 1])


def test_plan_is_optimal_where_best_fit_decreasing_wastes_a_bin():
    assert (
        sum(repeats for _, repeats in plan_bins(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2
    )


def count_best_fit_decreasing_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def test_allowed_slack_reserves_short_pieces_for_later_bins():
    available = Counter([9, 6, 4])
    assert solve_subset_sum(available, 10, True) == Counter([6, 4])
    assert solve_subset_sum(available, 10, True, allowed_slack=1) == Counter([9])


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_no_worse_than_best_fit_decreasing_with_few_short_pieces(seed):
    rng = random.Random(seed)
    lengths = [int(rng.lognormvariate(6.2, 1.1)) % 1_024 + 1 for _ in range(1_000)]
    n_bins = sum(repeats for _, repeats in plan_bins(Counter(lengths), 1_024))
    assert n_bins <= count_best_fit_decreasing_bins(lengths, 1_024)


@given(st.dictionaries(st.integers(1, 50), st.integers(0, 20)))
def test_plan_assigns_each_piece_once_within_capacity(histogram):
    plan = plan_bins(histogram, 50)
    assert all(sum(pattern.elements()) <= 50 for pattern, _ in plan)
    packed_lengths = [
        length
        for pattern, repeats in plan
        for length in list(pattern.elements()) * repeats
    ]
    assert Counter(packed_lengths) == Counter(histogram)


def test_plan_stays_compact_for_billions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(1, 10**10 // length) for length in range(1, 257)}
    plan = list(plan_bins(histogram, 256))
    packed_counts = {
        length: sum(pattern[length] * repeats for pattern, repeats in plan)
        for length in histogram
    }
    assert packed_counts == histogram and len(plan) < 3 * 256
    lower_bound = sum(length * count for length, count in histogram.items()) / 256
    assert sum(repeats for _, repeats in plan) < 1.01 * lower_bound


def test_packing_is_independent_of_partitioning(spark):
    columns = ["id AS doc_id", "0 AS piece", "id % 7 + 1 AS length", "1 AS lot"]
    pieces_df = spark.range(500).selectExpr(*columns)
    first, second = (
        collect_sorted_rows(pack_pieces(pieces_df.repartition(n), 16)) for n in (1, 5)
    )
    assert first == second


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, []), TOKENIZER_PATH, 2, 64),
            64,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="length from 1 to 4"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 5L AS length"), 4)
