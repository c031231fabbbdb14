"""Group near-duplicate documents by their SimHash fingerprints (Charikar 2002).

Fingerprints are deduplicated first. Each one is indexed under its home anchor (the ``residents``
column) and probes nearby anchors (the ``visitors`` column; see ``covering``), where it is compared
with the indexed fingerprints. For any pair, only the lower of the two home anchors needs probing.
Skewed anchors are compared in tiles, each of which emits just enough edges to keep its fingerprints
connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    pmod,
    struct,
    xxhash64,
)

from wardlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    chunk_by_size,
    sum_segments,
)
from wardlens.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from wardlens.llm.covering import AnchorCode
from wardlens.llm.documents import (
    Columns,
    deduplicate_by_id,
    map_batches,
    map_texts,
    shuffle_cleanup,
    share,
    store,
    select_texts,
)
from wardlens.llm.symbols import WordSymbols
from wardlens.operators.scaling import join_lookup

# Approximate maximum number of indexed or probe fingerprints in one tile of an anchor.
TILE_ROWS = 512

_HASH_SEED = 42
_PAIRS_PER_BATCH = 2**19


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` (a signed long) for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    lowercasing ASCII letters. A text with fewer than ``shingle_words`` words forms a single
    shingle; a text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = WordSymbols(pc.ascii_lower(batch["text"]))
        n_words = np.diff(words.bounds)
        widths = n_words.clip(1, shingle_words)
        shingle_offsets = lengths_to_offsets(n_words - widths + 1)
        doc_idx = offsets_to_segment_ids(shingle_offsets)
        starts = np.arange(len(doc_idx)) + (words.bounds - shingle_offsets)[doc_idx]
        shingles = words.spell(starts, starts + widths[doc_idx])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = sum_segments(
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64),
            shingle_offsets,
            np.int32,
        )
        majority_bits = np.packbits(bit_counts > np.diff(shingle_offsets)[:, None] // 2)
        return {"doc_id": batch["doc_id"], "fingerprint": majority_bits.view("<i8")}

    return map_texts(
        select_texts(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null, empty
    and blank texts have fingerprint 0 and are matched like any other. Document ids are handled as
    in ``deduplicate_by_id``; other columns are ignored. Long texts are not truncated, tied bits
    resolve to 0, and empty input returns an empty DataFrame.
    """
    return group_fingerprints(
        store(compute_fingerprints(deduplicate_by_id(docs), shingle_words)),
        max_distance,
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the lowest-id document, unchanged, from each ``find_near_duplicate_groups`` group."""
    docs = deduplicate_by_id(docs)
    groups = group_fingerprints(
        store(compute_fingerprints(docs, shingle_words)), max_distance
    )
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row"))
    return join_lookup(rows, duplicate_ids, "doc_id", "left_anti", ["doc_id"]).select(
        "row.*"
    )


def group_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``."""
    with shuffle_cleanup(fingerprints_df.sparkSession):
        distinct_df = store(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id")
            )
        )
        roots = connected_components(
            _build_edges(distinct_df.select("fingerprint"), max_distance)
        )
        with_roots_df = store(
            distinct_df.join(
                roots.toDF("fingerprint", "root"), "fingerprint", "left"
            ).withColumn("root", coalesce("root", "fingerprint"))
        )
        component_ids = with_roots_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        labels = join_lookup(
            with_roots_df, component_ids, "root", spread_by=["fingerprint"]
        )
        return join_lookup(
            fingerprints_df,
            labels.drop("root", "first_id"),
            "fingerprint",
            spread_by=["doc_id"],
        ).select("doc_id", "fingerprint", "component_id")


def _build_edges(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as all pairs within ``max_distance``."""
    anchor_code = share(distinct_df.sparkSession, AnchorCode(max_distance))

    def assign_home_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            yield {
                "anchor": anchor_code.value.homes(fingerprints),
                "fingerprint": fingerprints,
            }

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                fingerprints = batch["fingerprint"][
                    start : start + TILE_ROWS
                ].to_numpy()
                probe_idx, anchors = anchor_code.value.visits(fingerprints)
                should_probe = (
                    anchors <= anchor_code.value.homes(fingerprints)[probe_idx]
                )
                yield {
                    "anchor": anchors[should_probe],
                    "fingerprint": fingerprints[probe_idx[should_probe]],
                }

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = [
                batch[side].value_lengths().to_numpy()
                for side in ("residents", "visitors")
            ]
            for chunk in chunk_by_size(
                lengths_to_offsets(sizes[0] * sizes[1]), _PAIRS_PER_BATCH
            ):
                yield _link_close_pairs(
                    batch["residents"][chunk], batch["visitors"][chunk], max_distance
                )

    schema = "anchor int, fingerprint long"
    index_tiles = store(
        _build_tiles(map_batches(distinct_df, assign_home_anchors, schema), "residents")
    )
    probes = join_lookup(
        map_batches(distinct_df, generate_probes, schema),
        index_tiles.select("anchor"),
        "anchor",
        "left_semi",
        ["fingerprint"],
    )
    tile_pairs = index_tiles.join(_build_tiles(probes, "visitors"), "anchor")
    return map_batches(tile_pairs.hint("rebalance"), compare_tiles, EDGE_SCHEMA)


def _build_tiles(df: DataFrame, output_col: str) -> DataFrame:
    """Collect each anchor's fingerprints into lists of up to roughly ``TILE_ROWS``."""
    df = store(df)
    skewed_anchors = df.groupBy("anchor").count().filter(col("count") > TILE_ROWS)
    tile_id = pmod(xxhash64("fingerprint"), ceil(col("count") / TILE_ROWS))
    return (
        join_lookup(df, skewed_anchors, "anchor", "left", ["fingerprint"])
        .groupBy("anchor", tile_id.alias("tile"))
        .agg(collect_list("fingerprint").alias(output_col))
        .drop("tile")
    )


def _link_close_pairs(
    index_tiles: pa.Array, probe_tiles: pa.Array, max_distance: int
) -> Columns:
    """Compare all pairs across each row's two tiles and reduce the matches to star edges."""
    index_offsets = lengths_to_offsets(index_tiles.value_lengths().to_numpy())
    tile_idx = pc.list_parent_indices(probe_tiles).to_numpy()
    pair_offsets = lengths_to_offsets(np.diff(index_offsets)[tile_idx])
    probe_idx = offsets_to_segment_ids(pair_offsets)
    candidate_idx = (
        np.arange(len(probe_idx))
        + (index_offsets[tile_idx] - pair_offsets[:-1])[probe_idx]
    )
    left = index_tiles.flatten().to_numpy()[candidate_idx]
    right = probe_tiles.flatten().to_numpy()[probe_idx]
    is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return to_star_edges(left[is_close], right[is_close])
