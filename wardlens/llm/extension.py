"""Seed-and-extend matching: extend matched anchors in both directions and remove duplicate spans.

The context spans (``stretch``) around equal seeds are grouped and sorted twice: by the text from
the seed onwards, and by the reversed text before it. A match extends over the longest common prefix
of neighbours in those sort orders, which avoids all-pairs comparison. A window is a duplicate if
two context spans match over its full length.

A seed with more than ``GROUP_ROWS`` anchors is salted across several groups. Each of these also
emits a 128-bit digest per distinct window, which is used to find duplicates across groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    inline,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardlens.llm.arrays import (
    range_coverage_mask,
    lengths_to_offsets,
    pack_binary,
    split_batches,
    sum_segments,
    rebatch_by_key,
)
from wardlens.llm.documents import (
    Columns,
    map_batches,
    store,
    stored_briefly,
    text_or_empty,
)
from wardlens.llm.symbols import ByteSymbols, Symbols
from wardlens.llm.winnowing import POSITION_COLUMNS, Winnowing
from wardlens.operators.scaling import fits_broadcast, join_lookup, salted_join

GROUP_ROWS = 1_000

# A confirmed duplicate span or, if digest is set, a window that may also occur in another group.
_MATCH_SCHEMA = "doc_id long, start int, end int, digest binary"


def match_anchors(anchors: DataFrame) -> DataFrame:
    """Match materialized anchors on their 64-bit seed ``key`` and store the extendable ones.

    An anchor is kept if it has a local repeat (``echo_end`` is set) or shares its key with another
    anchor. Adds ``n_rows``, the number of anchors with that key.
    """
    key_counts = store(
        anchors.groupBy("key")
        .agg(count("*").alias("n_rows"), count("echo_end").alias("n_echoes"))
        .where("n_rows + n_echoes > 1")
        .drop("n_echoes")
    )
    return store(
        salted_join(
            anchors, key_counts, "key", key_counts, spread_by=["doc_id", "start"]
        )
    )


def repeated_spans(
    corpus: DataFrame, matched: DataFrame, winnowing: Winnowing
) -> DataFrame:
    """Return maximal spans of duplicate windows: ``doc_id`` and symbol offsets ``start``, ``end``.

    ``matched`` is the output of ``match_anchors``.
    """
    n_groups = ceil(col("n_rows") / GROUP_ROWS)
    anchors = matched.select(
        *POSITION_COLUMNS,
        xxhash64("key", pmod(xxhash64("doc_id", "start"), n_groups)).alias("group"),
        (n_groups > 1).alias("is_spread"),
    )

    def extend_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "group"):
            yield from _extend_seeds(batch, winnowing)

    # Materialize here: overlapping contexts compress well in document order, and the shuffle files
    # for the full texts can be released.
    with stored_briefly(_attach_span_text(corpus, anchors)) as contexts:
        grouped = contexts.repartition("group").sortWithinPartitions("group")
        matches = store(map_batches(grouped, extend_matches, _MATCH_SCHEMA))
    windows = matches.where(col("digest").isNotNull())
    digest_counts = (
        windows.groupBy("digest").agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    cross_group_matches = filter_by_counted_keys(windows, digest_counts, "digest")
    return _merge(
        matches.where(col("digest").isNull()).unionByName(cross_group_matches)
    )


def filter_by_counted_keys(
    occurrences: DataFrame, counts: DataFrame, key: str
) -> DataFrame:
    """Semi-join ``occurrences`` to ``counts`` on ``key``, reusing ``n_rows`` to avoid a recount."""
    counts = store(counts)
    keys = counts.select(key)
    if fits_broadcast(keys):
        return occurrences.join(broadcast(keys), key, "left_semi")
    return salted_join(occurrences, keys, key, counts, "left_semi", ["doc_id", "start"])


def remove_spans(docs: DataFrame, spans: DataFrame, kind: type[Symbols]) -> DataFrame:
    """Remove the disjoint ``spans`` from each document's text.

    Returns the input ``row`` as a struct, the remaining bytes as ``kept``, and ``n_symbols``,
    ``n_removed`` and ``n_spans``. Whitespace following a removed word is also removed.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        *(sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end"))
    )

    @arrow_udf("kept binary, n_symbols long")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "starts": starts, "ends": ends})
        return pa.concat_arrays(
            [
                _remove_batch_spans(chunk, kind)
                for chunk in split_batches([batch], "text")
            ]
        )

    rows = docs.select("doc_id", struct("*").alias("row"))
    joined = join_lookup(rows, spans_by_doc, "doc_id", "left", ["doc_id"])
    # Wrapping the cast in explode evaluates it once per text instead of once per span.
    text = explode(array(coalesce("row.text", lit("")).cast("binary")))
    starts, ends = (coalesce(name, array()) for name in ("starts", "ends"))
    span_lengths = zip_with(starts, ends, lambda start, end: end - start)
    remove_fn = (
        _remove_byte_ranges
        if kind is ByteSymbols
        else remove_spans_udf.asNondeterministic()
    )
    return joined.withColumn("text", text).select(
        "row",
        # Prevent Spark from evaluating the removal a second time for a downstream filter.
        inline(array(remove_fn(col("text"), starts, ends))),
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        array_size(starts).cast("long").alias("n_spans"),
    )


def _remove_byte_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """Remove byte ranges from ``text`` and concatenate the remaining segments.

    Latin-1 maps each byte to one character, so segments that are not valid UTF-8 are preserved.
    """
    n_bytes = octet_length(text)
    segments = zip_with(
        concat(array(lit(0)), ends),
        concat(starts, array(n_bytes)),
        lambda start, end: decode(text.substr(start + 1, end - start), "ISO-8859-1"),
    )
    concatenated = encode(array_join(segments, ""), "ISO-8859-1")
    remaining = when(array_size(starts) == 0, text).otherwise(concatenated)
    return struct(remaining.alias("kept"), n_bytes.cast("long").alias("n_symbols"))


def _remove_batch_spans(batch: pa.RecordBatch, kind: type[Symbols]) -> pa.StructArray:
    symbols = kind(batch["text"])
    doc_idx = pc.list_parent_indices(batch["starts"]).to_numpy()
    start, end = (
        batch[c].flatten().to_numpy() + symbols.bounds[doc_idx]
        for c in ("starts", "ends")
    )
    byte_ends = symbols.offsets[doc_idx + 1]
    has_next = end < symbols.bounds[doc_idx + 1]
    byte_ends[has_next] = symbols.byte_ranges(end[has_next], end[has_next] + 1)[0]
    keep_mask = ~range_coverage_mask(
        len(symbols.data), symbols.byte_ranges(start, end)[0], byte_ends
    )
    remaining = pack_binary(
        symbols.data[keep_mask],
        lengths_to_offsets(sum_segments(keep_mask, symbols.offsets)),
    )
    return pa.record_batch(
        {"kept": remaining, "n_symbols": np.diff(symbols.bounds)}
    ).to_struct_array()


def _attach_span_text(corpus: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add each anchor's context text as ``stretch``, fetching each document only once.

    The texts stay in the JVM: streaming them both to and from a Python worker can stall its socket.
    """
    anchors_by_doc = anchors.groupBy("doc_id").agg(
        collect_list(struct(*anchors.columns[1:])).alias("anchors")
    )

    def extract_context(anchor: Column) -> Column:
        start = anchor["byte_start"]
        end = anchor["byte_end"]
        field_names = ("group", "is_spread", "start", "seed_start", "echo_end")
        context = col("text").substr(start + 1, end - start).alias("stretch")
        return struct(*(anchor[name].alias(name) for name in field_names), context)

    encoded = corpus.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return encoded.join(anchors_by_doc.hint("merge"), "doc_id").select(
        "doc_id", inline_outer(transform("anchors", extract_context))
    )


class _SortedContexts:
    """Sorted left or right seed contexts, with their longest common prefix (LCP) array."""

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        width = lengths.max() + 1
        padded = np.concatenate([codes + 1, np.zeros(width, codes.dtype)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        rows *= np.arange(width) < lengths[:, None]
        order = np.argsort(rows.view(f"S{rows[0].nbytes}").ravel())
        rows = rows[order]
        self.lengths = lengths
        self._shared = np.append(
            -1, ((rows[1:] != rows[:-1]) | (rows[1:] == 0)).argmax(axis=1)
        )
        self._rank = np.argsort(order)

    def classes(self, depth: int) -> np.ndarray:
        """Return a class id per seed, shared by contexts with a common ``depth``-symbol prefix."""
        return np.cumsum(self._shared < depth).take(self._rank)


def _extend_seeds(batch: pa.RecordBatch, winnowing: Winnowing) -> Iterator[Columns]:
    """Yield the duplicate spans in each context, then the distinct windows of salted groups."""
    symbols = winnowing.symbols(batch["stretch"])
    window = winnowing.window
    codes = symbols.codes()
    codes = codes.astype(np.min_scalar_type(int(codes.max()) + 1))
    start = batch["start"].to_numpy()
    seed_start = batch["seed_start"].to_numpy()
    seed_pos = symbols.bounds[:-1] + seed_start - start
    right = _SortedContexts(codes, seed_pos, symbols.bounds[1:] - seed_pos)
    left = _SortedContexts(codes[::-1], len(codes) - seed_pos, seed_start - start)
    is_salted = batch["is_spread"].to_numpy(zero_copy_only=False)

    # Length of the confirmed match to the left and right of each seed's start.
    left_len, right_len = np.zeros((2, len(batch)), np.int64)
    candidates = []
    for shift in range(window - winnowing.seed + 1):
        window_keys = pd.Index(
            left.classes(shift) << 32 | right.classes(window - shift)
        )
        is_duplicate = window_keys.duplicated(keep=False)
        left_len[is_duplicate] = shift
        right_len[is_duplicate & (right_len == 0)] = window - shift
        idx = np.flatnonzero(
            is_salted & (left.lengths >= shift) & (right.lengths >= window - shift)
        )
        candidates.append(idx[~window_keys[idx].duplicated()])

    def build_spans(
        idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, digests=None
    ) -> Columns:
        digest = (
            pa.nulls(len(idx))
            if digests is None
            else pa.array(list(digests), pa.binary())
        )
        return {
            "doc_id": batch["doc_id"].take(idx),
            "start": starts,
            "end": ends,
            "digest": digest,
        }

    idx = np.flatnonzero(right_len)
    yield build_spans(
        idx, seed_start[idx] - left_len[idx], seed_start[idx] + right_len[idx]
    )
    idx = np.flatnonzero(batch["echo_end"].is_valid())
    yield build_spans(idx, start[idx], batch["echo_end"].take(idx))
    idx = np.concatenate(candidates)
    shift = np.repeat(np.arange(len(candidates)), list(map(len, candidates)))
    digests = map(
        xxhash.xxh3_128_digest,
        symbols.spell(seed_pos[idx] - shift, seed_pos[idx] - shift + window),
    )
    yield build_spans(
        idx, seed_start[idx] - shift, seed_start[idx] - shift + window, digests
    )


def _merge(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = col("start") > coalesce(prev_max_end, lit(-1))
    return (
        spans.withColumn("opens", when(is_new_span, col("start")))
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )
