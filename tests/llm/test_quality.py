"""Test quality rule results against reference counts, and ablations against rerunning the filter."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    create_documents_df,
    generate_text,
    find_repeated_positions,
    make_dirty_documents,
    words_of,
)
from wardlens.llm import quality

# Synthetic low-quality texts, keyed by the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": "only four words here",
    "repeated_phrases": generate_text(1, 20) + " " + generate_text(1, 20),
    "many_symbols": generate_text(2, 40).replace(" ", "## "),
    "repeated_lines": generate_text(3, 60) + "\nshare this" * 2,
    "odd_word_length": " ".join(
        generate_text(seed, 9).replace(" ", "") for seed in range(12)
    ),
    "few_letters": " ".join(map(str, range(100, 140))),
    "shouting": generate_text(4, 40).upper(),
    "insults": generate_text(5, 40) + " Idiot, moron!",
    "stutter": " ".join(f"{word} {word}" for word in generate_text(8, 20).split()),
}
TEXTS = [
    *LOW_QUALITY_TEXTS.values(),
    generate_text(6, 80),
    generate_text(7, 90_000),
    *EDGE_CASE_TEXTS,
    "a b c",
    "d e a b c",
    "d e",
]


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.write_rule_results(
        add_conflicting_columns(create_documents_df(spark, TEXTS))
    )


def test_metrics_match_reference_counts(ledger):
    rows = collect_by_id(ledger)
    for doc_id, text in enumerate(TEXTS):
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        assert rows[doc_id][1:8] == (
            len(words),
            sum(map(len, words)),
            sum(character in "#*$%&|<>" for character in text or ""),
            len(lines) - len(set(lines)),
            len(find_repeated_positions([words], 5)[0]),
            len(lines),
            sum(any(map(str.isalpha, word)) for word in words),
        )


def test_each_rule_sets_its_own_bit(ledger):
    rows = collect_by_id(ledger)
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    expected = [1 << bit for bit in range(len(LOW_QUALITY_TEXTS))] + [0]
    assert [rows[i].failed_rules for i in range(len(expected))] == expected


def test_policies_differ_by_version_and_tolerate_one_warning(ledger):
    def get_rejecting_rules(policy: quality.QualityPolicy) -> set[str]:
        rows = collect_by_id(quality.apply_policy(ledger, policy))
        return {
            rule
            for doc_id, rule in enumerate(LOW_QUALITY_TEXTS)
            if not rows[doc_id].kept
        }

    assert get_rejecting_rules(quality.BASIC_POLICY) == {
        "too_short",
        "repeated_phrases",
    }
    assert get_rejecting_rules(quality.CURRENT_POLICY) == set(
        quality.CURRENT_POLICY.fatal
    )
    assert get_rejecting_rules(replace(quality.CURRENT_POLICY, tolerance=0)) == set(
        LOW_QUALITY_TEXTS
    )


def test_ablation_equals_filtering_without_the_rule(ledger):
    rows = ledger.collect()

    def filter_rows(policy: quality.QualityPolicy, ablated_rule: str | None) -> list:
        def count_failures(row, rules) -> int:
            return sum(
                bool(row.failed_rules & quality.rules_to_bitmask([r]))
                for r in rules
                if r != ablated_rule
            )

        non_fatal_rows = (row for row in rows if not count_failures(row, policy.fatal))
        return [
            row for row in non_fatal_rows if count_failures(row, policy.warnings) < 2
        ]

    report = quality.ablate_rules(ledger).collect()
    assert len(report) == len(quality.POLICIES) * len(quality.RULES)
    for ablation in report:
        policy = quality.POLICIES[ablation.policy_version - 1]
        regained_rows = set(filter_rows(policy, ablation.rule)) - set(
            filter_rows(policy, None)
        )
        assert ablation.n_kept == len(filter_rows(policy, None))
        assert ablation.n_regained == len(regained_rows) <= ablation.n_failed
        assert ablation.words_regained == sum(row.n_words for row in regained_rows)


def test_evaluates_rows_with_null_or_duplicate_ids(spark):
    assert (
        quality.evaluate_rules(
            make_dirty_documents(create_documents_df(spark, ["a", None]))
        ).count()
        == 6
    )
    assert (
        quality.ablate_rules(
            quality.write_rule_results(create_documents_df(spark, []))
        ).count()
        == 0
    )
