"""Pack pieces into sequences by minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

The packing plan depends only on the histogram of piece lengths. That histogram has at most
``capacity`` rows, so a single plan is computed for the whole corpus, regardless of its size.
Executors then number the pieces of each length and look up their slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wardlens.llm.documents import store
from wardlens.operators.scaling import broadcast_if_small
from wardlens.sources.tables import literal_table

# Pieces of the same length are hashed into this many buckets, which are numbered independently.
N_BUCKETS = 1_024

# Unused tokens allowed per sequence in the relaxed plans, which are tried after the strict ones.
ALLOWED_SLACKS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Existing columns with the output names are replaced; all others pass through. Sequences are
    numbered from 0. Pieces of equal length are assigned by id, so the result does not depend on
    partitioning. Empty input returns an empty DataFrame. Raises ``ValueError`` if a length is null
    or outside the range 1 to ``capacity``.
    """
    bucketed_df = store(pieces_df.drop("sequence_id", "offset")).select(
        struct("*").alias("row"),
        "length",
        pmod(xxhash64("doc_id", "piece"), lit(N_BUCKETS)).alias("lot"),
    )
    histogram = dict(bucketed_df.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    slots_df = literal_table(
        pieces_df.sparkSession,
        _assign_slots(histogram, capacity),
        "length long, first_number long, end_number long, per_sequence long, "
        "first_sequence long, first_offset long",
    )
    slot_index_expr = "(number - first_number)"
    return (
        _number_pieces_by_length(bucketed_df)
        .join(broadcast_if_small(slots_df), "length")
        .filter("number >= first_number AND number < end_number")
        .selectExpr(
            "row.*",
            f"first_sequence + {slot_index_expr} DIV per_sequence AS sequence_id",
            f"first_offset + {slot_index_expr} % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Return a packing plan as (combination of lengths, number of bins) pairs.

    Many combinations fill a bin equally well, and neither tie-breaking rule always yields fewer
    bins. Filling the last few tokens of every bin can also exhaust the short pieces that later bins
    need. If the strict plans exceed the lower bound on the bin count, planning is therefore retried
    with a small allowed slack (the relaxation of Fleszar and Hindi). The first plan with the fewest
    bins is returned.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    strategies = [(True, 0), (False, 0), *((True, slack) for slack in ALLOWED_SLACKS)]
    plans = []
    for spare_short, allowed_slack in strategies:
        plans.append(list(_fill_bins(histogram, capacity, spare_short, allowed_slack)))
        if _bin_count(plans[-1]) == lower_bound:
            break
    return min(plans, key=_bin_count)


def _bin_count(plan: list[tuple[Counter, int]]) -> int:
    return sum(n_bins for _, n_bins in plan)


def _fill_bins(
    histogram: Mapping[int, int], capacity: int, spare_short: bool, allowed_slack: int
) -> Iterator[tuple[Counter, int]]:
    """Fill each bin with the longest remaining piece and the combination that minimizes slack.

    A combination stays optimal while its pieces are available, so it is reused for as many bins as
    the remaining counts allow.
    """
    remaining = +Counter(histogram)
    while remaining:
        longest = max(remaining)
        available = {**remaining, longest: remaining[longest] - 1}
        combination = solve_subset_sum(
            available, capacity - longest, spare_short, allowed_slack
        )
        combination[longest] += 1
        n_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        remaining -= Counter(
            {length: count * n_bins for length, count in combination.items()}
        )
        yield combination, n_bins


def solve_subset_sum(
    available: Mapping[int, int],
    capacity: int,
    spare_short: bool,
    allowed_slack: int = 0,
) -> Counter:
    """Select pieces that maximize total length within ``capacity``, using bitset subset sum.

    Ties are broken by conserving short pieces if ``spare_short`` is set, and otherwise by taking
    the longest pieces. With ``spare_short``, shorter lengths are skipped once the longer ones leave
    at most ``allowed_slack`` of the capacity unused.
    """
    # Bit s of reachable is set if a subset of the pieces seen so far sums to s.
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length in sorted((n for n in available if n <= capacity), reverse=spare_short):
        for _ in range(min(available[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if spare_short and reachable.bit_length() > capacity - allowed_slack:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        is_required = not (prev_reachable >> total) & 1
        is_feasible = (prev_reachable << length >> total) & 1
        if is_required or (is_feasible and not spare_short):
            selected[length] += 1
            total -= length
    return selected


def _assign_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the piece number range and sequence placement for each length in each combination."""
    assigned_counts, first_sequence = Counter(), 0
    for combination, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            first_number = assigned_counts[length]
            assigned_counts[length] += count * n_bins
            yield length, first_number, assigned_counts[
                length
            ], count, first_sequence, offset
            offset += count * length
        first_sequence += n_bins


def _number_pieces_by_length(bucketed_df: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without shuffling them all into one partition."""
    length_window = Window.partitionBy("length").orderBy("lot")
    bucket_offsets_df = (
        bucketed_df.groupBy("length", "lot")
        .count()
        .select(
            "length",
            "lot",
            (F.sum("count").over(length_window) - col("count")).alias("lot_start"),
        )
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "row.doc_id", "row.piece"
    )
    return bucketed_df.join(
        bucket_offsets_df.hint("merge"), ["length", "lot"]
    ).withColumn("number", col("lot_start") + row_number().over(bucket_window) - 1)
