"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, data_dir)``. All but the last preserve the input columns,
regardless of their names, and update ``n_chars`` where a text was shortened. Nulls in columns
that a stage does not read pass through. Long texts are never truncated, and empty input produces
empty output. Every stage but the first drops rows with a null ``doc_id`` and deduplicates by
``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from wardlens.functions.expressions import quote_identifier
from wardlens.llm.documents import has_word, shuffle_cleanup
from wardlens.llm.jobs import (
    identify_document_languages,
    pack_documents,
    read_documents,
)
from wardlens.llm.lines import remove_repeated_lines
from wardlens.llm.passages import remove_repeated_passages
from wardlens.llm.simhash import remove_near_duplicates
from wardlens.sources.storage import output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match no trained language, or whose text is null or has no letters.

    Rows with a null ``lang`` are excluded from training but are still classified.
    """
    predictions_df = identify_document_languages(_pack_unused_columns(docs, "lang"))
    return _unpack_unused_columns(predictions_df.filter("NOT rejected"), docs)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 1, keeping the first occurrence.

    Documents left with no words are dropped. Null and blank texts pass through unchanged.
    """
    return _apply_text_removal(docs, remove_repeated_lines, "n_lines_removed")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Texts with no words form one group."""
    return remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every passage of 35 or more words that still occurs more than once.

    Documents left with no words are dropped. Null and blank texts pass through unchanged.
    """
    return _apply_text_removal(docs, remove_repeated_passages, "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece with its position.

    A null or empty text yields one piece containing only the EOS token ID.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under the stage name, in a new ``results_dir`` or in
    shared storage, and read back as the next stage's input.
    """
    output_dir = output_folder(spark, results_dir)
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, data_dir)
        with shuffle_cleanup(spark):
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame], count_col: str
) -> DataFrame:
    """Apply a text removal operator and drop the documents it leaves with no words."""
    cleaned_df = remove_fn(_pack_unused_columns(docs, "n_chars"))
    is_modified = col(count_col) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )
    return _unpack_unused_columns(
        cleaned_df.filter(~is_modified | has_word(col("text"))), docs
    )


def _pack_unused_columns(docs: DataFrame, stage_col: str) -> DataFrame:
    """Nest unused columns in an ``others`` struct so that a stage cannot overwrite them."""
    used_cols = [name for name in docs.columns if name in ("doc_id", "text", stage_col)]
    unused_cols = [
        col(quote_identifier(name)) for name in docs.columns if name not in used_cols
    ]
    return docs.select(*used_cols, struct(*unused_cols).alias("others"))


def _unpack_unused_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Undo ``_pack_unused_columns``, returning exactly the columns of ``original_df`` in order."""
    packed_cols = packed_df.schema["others"].dataType.names
    return packed_df.select(
        *(
            col("others")[name].alias(name) if name in packed_cols else name
            for name in original_df.columns
        )
    )
