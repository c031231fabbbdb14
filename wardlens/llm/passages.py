"""Remove duplicate passages from a corpus using seed-and-extend matching.

Documents are joined on the hashes of their winnowed word anchors. Surrounding text is fetched only
for matching anchors, which are then extended in both directions to maximal repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from wardlens.llm.documents import (
    deduplicate_by_id,
    shuffle_cleanup,
    stored_briefly,
    select_texts,
)
from wardlens.llm.extension import remove_spans, match_anchors, repeated_spans
from wardlens.llm.symbols import WordSymbols
from wardlens.llm.winnowing import POSITION_COLUMNS, Winnowing


def find_repeated_passages(
    docs: DataFrame, min_words: int = 35, seed_words: int = 12
) -> DataFrame:
    """Return ``doc_id`` and 0-based ``start`` and ``end`` for each maximal span of repeated words.

    A word is repeated if it is part of ``min_words`` consecutive words that also occur elsewhere,
    in the same document or another. First occurrences are included. Words are compared exactly,
    ignoring the whitespace between them. ``seed_words`` affects performance only.
    """
    return _seed_and_extend(
        select_texts(deduplicate_by_id(docs)), min_words, seed_words
    )


def _seed_and_extend(corpus: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    winnowing = Winnowing(WordSymbols, min_words, min(seed_words, min_words))
    keyed_df = winnowing.anchors(corpus).select(
        *POSITION_COLUMNS, xxhash64("seed").alias("key")
    )
    with stored_briefly(keyed_df) as anchors_df:
        matched_df = match_anchors(anchors_df)
    return repeated_spans(corpus, matched_df, winnowing)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, seed_words: int = 12
) -> DataFrame:
    """Remove the passages that ``find_repeated_passages`` detects in the original input.

    Returns all columns with the remaining ``text`` in its original layout, plus ``n_words`` and
    ``n_removed``, which replace any existing columns of those names. Null texts stay null and have
    no words. All duplicates of a long text become empty, including the first. Ids are handled as in
    ``deduplicate_by_id``. Texts are never truncated, and empty input returns an empty DataFrame.
    """
    docs = deduplicate_by_id(docs).drop("n_words", "n_removed")
    with shuffle_cleanup(docs.sparkSession):
        cleaned_df = remove_spans(
            docs,
            _seed_and_extend(select_texts(docs), min_words, seed_words),
            WordSymbols,
        )
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    return cleaned_df.withColumn("row", col("row").withField("text", text)).select(
        "row.*", col("n_symbols").alias("n_words"), "n_removed"
    )
