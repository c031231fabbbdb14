"""Heuristic document quality rules (based on Rae et al. 2021 and Raffel et al. 2020).

The corpus is scanned once. The rule results hold each document's metrics and a ``failed_rules``
bitmask with one bit per rule. Policies and ablations are evaluated on that bitmask, so changing a
filtering policy never requires another pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    inline,
    lit,
    make_valid_utf8,
    shiftleft,
    struct,
)

from wardlens.llm.arrays import (
    range_coverage_mask,
    reduce_sliding_windows,
    offsets_to_segment_ids,
    pack_binary,
    sum_segments,
)
from wardlens.llm.documents import WORD_CHARACTER, Columns, map_texts, select_texts
from wardlens.llm.symbols import WordSymbols
from wardlens.sources.storage import output_folder

# Failure condition for each rule. Append only: a rule's position is its bit in stored results.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 40 * n_words",
    "insults": "n_insults >= 2 AND 1000 * n_insults > 2 * n_words",
    "stutter": "100 * n_doubled_words > 30 * n_words",
}

# Common English insults; the default word list for the "insults" rule.
INSULTS = frozenset(
    {
        "bastard",
        "clown",
        "disgusting",
        "dumb",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "pathetic",
        "scum",
        "stupid",
        "trash",
        "worthless",
    }
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_upper_words",
    "n_insults",
    "n_doubled_words",
)

_SYMBOLS = b"#*$%&|<>"
_PHRASE_WORDS = 5


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def fails_any_rule(rules: Iterable[str]) -> Column:
    """Return a predicate for result rows that fail any of the given rules."""
    return col("failed_rules").bitwiseAND(rules_to_bitmask(rules)) != 0


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any fatal rule or more than ``tolerance`` warning rules."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failed_rules: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = bit_count(failed_rules.bitwiseAND(rules_to_bitmask(self.warnings)))
        return (failed_rules.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            n_warnings <= self.tolerance
        )


BASIC_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    (*BASIC_POLICY.fatal, "many_symbols", "shouting", "insults", "stutter"),
    ("repeated_lines", "odd_word_length", "few_letters"),
)
POLICIES = (BASIC_POLICY, CURRENT_POLICY)


def evaluate_rules(docs: DataFrame, insults: Collection[str] = INSULTS) -> DataFrame:
    """Return ``doc_id``, the ``METRIC_COLUMNS`` and the ``failed_rules`` bitmask for each row.

    Null or empty text has all-zero metrics and fails ``too_short``. Rows are processed
    independently, so duplicate rows and null ids pass through. Other columns are ignored. Long
    texts are not truncated, and empty input returns an empty DataFrame.
    """
    word_list = sorted(insults)
    metrics_df = map_texts(
        select_texts(docs).withColumn("text", make_valid_utf8("text")),
        lambda batch: {
            "doc_id": batch["doc_id"],
            **_compute_text_metrics(batch["text"], word_list),
        },
        ", ".join(f"{name} long" for name in ("doc_id", *METRIC_COLUMNS)),
    )
    rule_bits = (
        shiftleft(expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    return metrics_df.withColumn("failed_rules", reduce(Column.bitwiseOR, rule_bits))


def write_rule_results(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rule results to a new ``folder`` (default: shared storage) and read them back."""
    results_df = evaluate_rules(docs)
    path = output_folder(docs.sparkSession, folder)
    results_df.write.parquet(path)
    return docs.sparkSession.read.schema(results_df.schema).parquet(path)


def apply_policy(
    results_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and its ``policy_version`` to the rule results."""
    return results_df.withColumns(
        {
            "kept": policy.keeps(col("failed_rules")),
            "policy_version": lit(policy.version),
        }
    )


def ablate_rules(
    results_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the impact of each rule under each policy. Empty input returns no rows.

    For each ``policy_version`` and ``rule``, ``n_kept`` counts documents that pass the full policy
    and ``n_failed`` counts those that fail the rule. ``n_regained`` and ``words_regained`` count
    the additional documents and words that would be kept without the rule.
    """
    bitmask_counts = results_df.groupBy("failed_rules").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failed_rules = col("failed_rules")
    ablations = array(
        *(
            struct(
                lit(policy.version).alias("policy_version"),
                lit(rule).alias("rule"),
                fails_any_rule([rule]).alias("fails"),
                policy.keeps(failed_rules).alias("kept"),
                policy.keeps(failed_rules.bitwiseAND(~rules_to_bitmask([rule]))).alias(
                    "kept_without"
                ),
            )
            for policy in policies
            for rule in RULES
        )
    )
    return (
        bitmask_counts.select("*", inline(ablations))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(if(kept, n_docs, 0)) AS n_kept"),
            expr("sum(if(fails, n_docs, 0)) AS n_failed"),
            expr("sum(if(kept_without AND NOT kept, n_docs, 0)) AS n_regained"),
            expr("sum(if(kept_without AND NOT kept, n_words, 0)) AS words_regained"),
        )
    )


def _compute_text_metrics(texts: pa.Array, insults: list[str]) -> Columns:
    words = WordSymbols(texts)
    encoded = words.column().dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.cast(pa.string())

    def sum_per_doc(vocabulary_values: pa.Array) -> np.ndarray:
        return sum_segments(
            vocabulary_values.to_numpy(zero_copy_only=False)[codes], words.bounds
        )

    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, "!\"'(),.:;?"))
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(_SYMBOLS)).take(words.data)
    )
    doc_word_codes = _pair_codes(offsets_to_segment_ids(words.bounds), codes)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_doc(pc.utf8_length(vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.offsets)),
        "n_repeat_words": sum_segments(
            _in_repeated_phrase(doc_word_codes), words.bounds
        ),
        "n_letter_words": sum_per_doc(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": sum_per_doc(pc.utf8_is_upper(vocabulary)),
        "n_insults": sum_per_doc(pc.is_in(normalized, pa.array(insults, pa.string()))),
        "n_doubled_words": sum_segments(
            np.diff(doc_word_codes, prepend=-1) == 0, words.bounds
        ),
        **_count_lines(words),
    }


def _pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair of input codes."""
    return pd.factorize(first.astype(np.int64) << 32 | second)[0]


def _in_repeated_phrase(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same document.

    Word codes are document-specific, so an n-gram spanning two documents never matches another.
    """
    ngram_codes = reduce_sliding_windows(codes, _PHRASE_WORDS, _pair_codes)
    starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    return range_coverage_mask(len(codes), starts, starts + _PHRASE_WORDS)


def _count_lines(words: WordSymbols) -> Columns:
    """Count each document's non-blank lines and how many of them duplicate an earlier line."""
    lines_by_doc = pc.split_pattern(pack_binary(words.data, words.offsets), b"\n")
    lines = lines_by_doc.flatten()
    has_word = pc.match_substring_regex(lines, WORD_CHARACTER)
    doc_idx = pc.list_parent_indices(lines_by_doc).filter(has_word).to_numpy()
    codes = lines.dictionary_encode().indices.filter(has_word).to_numpy()
    is_duplicate = pd.Index(_pair_codes(doc_idx, codes)).duplicated()
    return {
        "n_lines": np.bincount(doc_idx, minlength=len(lines_by_doc)),
        "n_dup_lines": np.bincount(doc_idx[is_duplicate], minlength=len(lines_by_doc)),
    }
