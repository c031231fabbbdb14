"""Small test corpora and naive reference implementations.

All texts are synthetic, including the edge cases.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import xxhash
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from wardlens.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "Two Words",
    "  leading and trailing  \n",
    "CRLF line\r\nCRLF line\r\nCRLF line",
    "no break   space   É é ß İ",
    "漢字かな交じり文 🙂🙂 \U0001f9ea, mixed. it's 1,5",
    "a\x00b ▁marked ▁ <s> </s> <unk> <0x41> <|endoftext|>  <|endoftext|>. �",
    "12345 !!! ###",
    "la " * 400,
    "x" * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "row",
    "key",
    "kept",
    "start",
    "ids",
    "length",
    "score",
    "n_words",
    "n_removed",
    "fingerprint",
    "rejected",
    "others",
    "line",
    "word",
    "_part",
    "n_lines_removed",
    "a.b",
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri mo ne su ka lé do"
) -> str:
    """Generate seeded random text in which repeated phrases are unlikely."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame, using each text's index as its ``doc_id``."""
    return literal_table(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_dirty_documents(docs: DataFrame) -> DataFrame:
    """Add a duplicate and a null-ID copy of every row, plus conflicting columns."""
    null_id_df = docs.withColumn("doc_id", lit(None).cast("long"))
    return add_conflicting_columns(docs.union(docs).union(null_id_df)).coalesce(3)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def find_repeated_positions(
    sequences: Sequence[Sequence], window_size: int
) -> list[set[int]]:
    """Return each sequence's positions covered by a window that repeats anywhere in the input."""
    hashable_seqs = [tuple(s) if isinstance(s, list) else s for s in sequences]
    windows_by_seq = [
        [s[i : i + window_size] for i in range(len(s) - window_size + 1)]
        for s in hashable_seqs
    ]
    counts = Counter(window for windows in windows_by_seq for window in windows)
    return [
        {
            i + j
            for i, window in enumerate(windows)
            if counts[window] > 1
            for j in range(window_size)
        }
        for windows in windows_by_seq
    ]


def reference_component_ids(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its Hamming-distance connected component, by flood fill."""
    labels: dict[int, int] = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in labels else [root_id]
        labels.setdefault(root_id, root_id)
        while stack:
            fingerprint = fingerprints[stack.pop()]
            for other_id, other_fingerprint in fingerprints.items():
                if (
                    other_id not in labels
                    and ((fingerprint ^ other_fingerprint) % 2**64).bit_count()
                    <= max_distance
                ):
                    labels[other_id] = root_id
                    stack.append(other_id)
    return labels


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    )


def reference_line_dedup(texts: list, max_edits: int, min_chars: int) -> list[tuple]:
    """Remove near-duplicates of earlier lines, returning ``(text, n_lines_removed)`` per text."""
    seen_lines, results = [], []
    for text in texts:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if not any(
                is_within_edit_distance(
                    line,
                    seen_line,
                    max_edits * (min(len(line), len(seen_line)) >= min_chars),
                )
                for seen_line in seen_lines
                if words_of(line)
            ):
                retained_lines.append(line)
            if words_of(line):
                seen_lines.append(line)
        results.append(
            (text and "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return results


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned SimHash of three-word shingles, one bit at a time."""
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
