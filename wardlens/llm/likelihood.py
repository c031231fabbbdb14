"""Score documents by their probability under a unigram model of subword pieces.

A document is modelled as a sequence of pieces followed by an end token, all drawn independently.
Its probability is the sum over all segmentations. Pieces never cross word boundaries, so that sum
factorizes over words and the forward algorithm runs once per distinct word in the corpus.

Word scores are looked up in two ways. The most frequent words are broadcast, up to
``COMMON_WORDS_MAX_BYTES``. The rest use a shuffle join, which is therefore free of hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    when,
)

from wardlens.llm.arrays import split_batches, sum_segments
from wardlens.llm.documents import (
    Columns,
    deduplicate_by_id,
    map_batches,
    map_texts,
    store,
    text_or_empty,
)
from wardlens.llm.lattice import Lattice, PieceVocabulary
from wardlens.llm.symbols import WordSymbols
from wardlens.operators.scaling import merge_summaries

COMMON_WORDS_MAX_BYTES = 16 * 2**20

# Large batches let each task pre-aggregate many occurrences of a word before the shuffle.
_COUNTING_BYTES = 6 * 2**20
_LATTICE_BYTES = 2**17

# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_TOKEN = b""

_SCORE_COLUMNS = ("n_known", "log_count", "score")


def score_documents(
    docs: DataFrame, vocabulary: PieceVocabulary, is_training: Column, em_steps: int = 1
) -> DataFrame:
    """Compute the log10 probability of each document after lowercasing ASCII letters.

    The vocabulary's pieces are fixed. Its scores are fitted to the rows where ``is_training`` is
    true with ``em_steps`` iterations of expectation maximization; 0 leaves them unchanged.

    Returns ``doc_id``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (a baseline from add-one smoothed word counts) and
    ``score``.

    Null or empty texts consist of the end token only. Long texts are scored in full, without
    underflow. With no training rows, the vocabulary's scores are used and ``base_score`` is 0.
    Duplicate texts count once per occurrence. Ids are handled as in ``deduplicate_by_id``; other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    corpus = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    counts_df = store(_count_tokens(corpus))
    n_train, n_distinct, n_docs = (
        total or 0
        for total in counts_df.agg(
            F.sum("n_train"),
            count_if(col("n_train") > 0),
            F.sum(when(col("word") == _END_TOKEN, col("n_train"))),
        ).first()
    )

    words_df = counts_df.filter(col("word") != _END_TOKEN)
    log_probs, end_log_prob = _fit_log_probs(
        words_df, vocabulary, n_train - n_docs, n_docs, em_steps
    )
    totals_df = _sum_word_scores(
        corpus, store(_score_words(words_df, vocabulary, log_probs))
    )
    n_tokens = col("n_words") + 1
    log_counts = col("log_count") + math.log10(n_docs + 1)
    return totals_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(n_docs > 0)).alias("n_known"),
        lit(n_train).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(n_train + n_distinct + 1)).alias(
            "base_score"
        ),
        (col("score") + end_log_prob / math.log(10)).alias("score"),
    )


def _count_tokens(corpus: DataFrame) -> DataFrame:
    """Count each word and the end token, both in the training rows and in all rows."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = WordSymbols(pc.ascii_lower(batch["text"]))
        encoded = words.column().dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_distinct = len(encoded.dictionary)
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        train_codes = codes[np.repeat(is_training, np.diff(words.bounds))]
        return {
            "word": pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])]),
            "n_train": np.append(
                np.bincount(train_codes, minlength=n_distinct), is_training.sum()
            ),
            "n_all": np.append(np.bincount(codes, minlength=n_distinct), len(batch)),
        }

    return (
        map_texts(
            corpus,
            count_batch,
            "word binary, n_train long, n_all long",
            _COUNTING_BYTES,
        )
        .groupBy("word")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))
    )


def _fit_log_probs(
    words_df: DataFrame,
    vocabulary: PieceVocabulary,
    n_words: int,
    n_docs: int,
    em_steps: int,
) -> tuple[np.ndarray, float]:
    """Estimate the natural log probabilities of the pieces and the end token with EM.

    The vocabulary's scores serve as both the initial estimate and a prior with a total weight of
    one pseudocount per piece.
    """
    prior = len(vocabulary.pieces) * np.exp(vocabulary.log_probs)
    counts = prior + n_words * np.exp(vocabulary.log_probs)

    def to_log_prob(count):
        return np.log(count) - np.log(counts.sum() + n_docs + 1)

    train_df = words_df.filter("n_train > 0").select("word", "n_train")
    for _ in range(em_steps):
        counts = prior + _expected_counts(train_df, vocabulary, to_log_prob(counts))
    return to_log_prob(counts), float(to_log_prob(n_docs + 1))


def _expected_counts(
    words_df: DataFrame, vocabulary: PieceVocabulary, log_probs: np.ndarray
) -> np.ndarray:
    def run_e_step(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for chunk in split_batches([batch], "word", _LATTICE_BYTES):
            lattice = Lattice(vocabulary, chunk["word"].cast(pa.binary()))
            yield "pieces", lattice.expected_counts(
                log_probs, chunk["n_train"].to_numpy()
            )

    return merge_summaries(words_df, run_e_step).get("pieces", np.zeros(len(log_probs)))


def _score_words(
    words_df: DataFrame, vocabulary: PieceVocabulary, log_probs: np.ndarray
) -> DataFrame:
    """Add ``score``, the log10 probability each occurrence of a word contributes to a document."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(vocabulary, chunk["word"].cast(pa.binary()))
            marginals = lattice.log_marginals(log_probs) / math.log(10)
            yield {**dict(zip(chunk.column_names, chunk.columns)), "score": marginals}

    return map_batches(
        words_df, score_batches, "word binary, n_train long, n_all long, score double"
    )


def _common_word_threshold(words_df: DataFrame) -> float:
    """Return the minimum word count that keeps the broadcast within ``COMMON_WORDS_MAX_BYTES``."""
    buckets = (
        words_df.groupBy(floor(4 * log2("n_all")))
        .agg(F.min("n_all").alias("least"), F.sum(length("word") + 32).alias("size"))
        .collect()
    )
    threshold, total_bytes = math.inf, 0
    for bucket in sorted(buckets, key=lambda bucket: -bucket.least):
        total_bytes += bucket.size
        if total_bytes > COMMON_WORDS_MAX_BYTES:
            break
        threshold = bucket.least
    return threshold


def _sum_word_scores(corpus: DataFrame, words_df: DataFrame) -> DataFrame:
    """Return ``n_words`` and the summed word scores for each document."""
    is_common = col("n_all") >= _common_word_threshold(words_df)
    words_df = words_df.withColumns(
        {
            "n_known": (col("n_train") > 0).cast("long"),
            "log_count": log10(col("n_train") + 1),
        }
    )
    common_words_bc = corpus.sparkSession.sparkContext.broadcast(
        words_df.filter(is_common)
        .select("word", *_SCORE_COLUMNS)
        .toArrow()
        .combine_chunks()
    )

    def sum_common_scores(batch: pa.RecordBatch) -> Columns:
        common_words = common_words_bc.value
        words = WordSymbols(pc.ascii_lower(batch["text"]))
        word_array = words.column()
        lookup_idx = (
            pc.index_in(word_array, value_set=common_words["word"])
            .fill_null(-1)
            .to_numpy()
        )
        rare_idx = np.flatnonzero(lookup_idx < 0)
        totals = {
            name: sum_segments(
                np.append(common_words[name].to_numpy(), 0)[lookup_idx],
                words.bounds,
                float,
            )
            for name in _SCORE_COLUMNS
        }
        return totals | {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "rare": pa.ListArray.from_arrays(
                rare_idx.searchsorted(words.bounds), word_array.take(rare_idx)
            ),
        }

    partial_sums_df = store(
        map_texts(
            corpus.drop("is_training"),
            sum_common_scores,
            "doc_id long, n_words long, n_known long, log_count double, score double, "
            "rare array<binary>",
            _COUNTING_BYTES,
        )
    )
    rare_scores_df = (
        partial_sums_df.select("doc_id", explode("rare").alias("word"))
        .join(words_df.filter(~is_common).hint("merge"), "word")
        .select("doc_id", lit(0).alias("n_words"), *_SCORE_COLUMNS)
    )
    return (
        partial_sums_df.drop("rare")
        .unionByName(rare_scores_df)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_words", *_SCORE_COLUMNS)))
    )
