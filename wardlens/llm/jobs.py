"""Jobs that run the corpus operators with production settings on the tables in a data directory.

Texts and token ids are reported as digests, which makes runs easy to compare. Call the operators
directly to get the full content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, regexp_replace, sha2, trim

from wardlens.llm import quality
from wardlens.llm.block_search import quantize, top_inner_products
from wardlens.llm.documents import select_texts
from wardlens.llm.language import fit_identifier, identify_language
from wardlens.llm.lattice import PieceVocabulary
from wardlens.llm.likelihood import score_documents
from wardlens.llm.lines import remove_repeated_lines
from wardlens.llm.packing import pack_pieces
from wardlens.llm.passages import remove_repeated_passages
from wardlens.llm.piece_codec import encode_texts
from wardlens.llm.simhash import find_near_duplicate_groups
from wardlens.llm.suffix_index import remove_repeated_bytes
from wardlens.llm.token_pieces import tokenize_into_pieces
from wardlens.llm.vocabularies import tokenizer_file
from wardlens.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds`` hash-based folds."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations.

    Also reports a word-level baseline. One seventh of the documents is held out from training.
    """
    vocabulary = PieceVocabulary.from_sentencepiece(
        tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    scores = score_documents(
        read_documents(spark, data_dir), vocabulary, ~is_held_out(7)
    )
    return scores.select(
        "doc_id", is_held_out(7).alias("held_out"), *scores.columns[1:]
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return encode_texts(
        read_documents(spark, data_dir), model_path, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document's text."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, bin-pack the pieces into training sequences and return the placements."""
    path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one placement row per piece."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and verdict under the current policy."""
    verdicts = quality.apply_policy(
        quality.write_rule_results(read_documents(spark, data_dir))
    )
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        *first_cols,
        quality.fails_any_rule(quality.BASIC_POLICY.fatal).alias("base_failed"),
        "kept",
        *verdicts.drop(*first_cols, "kept").columns,
    )


def quality_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words each quality rule filters out under each policy version."""
    return quality.ablate_rules(
        quality.write_rule_results(read_documents(spark, data_dir))
    )


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""
    vectors = quantize(
        spark.read.parquet(table_path(data_dir, "embeddings")), scale=256
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def identify_document_languages(docs: DataFrame) -> DataFrame:
    """Add each document's predicted language, using a model trained on 75% of the documents."""
    return identify_language(docs, fit_identifier(docs.filter(~is_held_out(4))))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag documents that fit no language well enough."""
    return identify_document_languages(read_documents(spark, data_dir)).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and hash each document's remaining text."""
    deduped = remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=200)
    return deduped.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance 3."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 35 words and hash each document's remaining text."""
    deduped = remove_repeated_passages(
        select_texts(read_documents(spark, data_dir)), min_words=35
    )
    normalized = trim(regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )
