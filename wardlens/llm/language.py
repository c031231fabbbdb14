"""Identify a text's language as the one whose character model has the lowest cross-entropy.

A text is rejected if even the best model exceeds its rejection threshold. Thresholds are calibrated
per language on held-out labelled texts: each is the midpoint between the model's bits per character
on its own language and on the closest other language, and at least 1.5 times the former. The
threshold is relaxed for short texts, whose cross-entropy has a larger standard error.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    crc32,
    expr,
    inline,
    length,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from wardlens.llm.arrays import (
    offsets_to_segment_ids,
    pack_binary,
    split_batches,
    sum_segments,
    unpack_binary,
)
from wardlens.llm.documents import Columns, map_texts, share, store, text_or_empty
from wardlens.llm.kneser_ney import CharNgrams, CharModel
from wardlens.operators.scaling import join_lookup

UNDETERMINED = "und"

# Maximum combined size of the models, which are broadcast together.
MODEL_BYTES = 256 * 2**20

_SLICE_BYTES = 2**20
_LETTER = r"\p{L}"

# One in this many labelled texts is held out from training to calibrate the rejection thresholds.
_CALIBRATION_SHARE = 5

# A language with fewer calibration texts than this has no threshold and rejects nothing.
_CALIBRATION_TEXTS = 5


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, rejection thresholds (bits per character) and standard deviations."""

    order: int
    languages: list[str]
    models: list[CharModel]
    limits: np.ndarray
    spreads: np.ndarray

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts x languages) matrix of bits per character, and the text lengths."""
        ngrams = CharNgrams(texts, self.order)
        n_chars = np.diff(ngrams.bounds).clip(min=1)
        costs = (model.bits(ngrams.grams).take(ngrams.codes) for model in self.models)
        bits = [sum_segments(cost, ngrams.bounds, float) for cost in costs]
        return np.column_stack(bits) / n_chars[:, None], n_chars

    def predict(self, texts: pa.Array, false_rejection_rate: float) -> pa.StructArray:
        """Return ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each text."""
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        is_scored = has_letter & bool(self.models)
        best_idx = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        min_entropy = np.zeros(len(texts))
        rejected = ~has_letter
        if self.models:
            entropy, n_chars = self.cross_entropies(texts)
            best_idx = entropy.argmin(axis=1)
            min_entropy = entropy.min(axis=1)
            std_error = self.spreads[best_idx] / np.sqrt(n_chars)
            threshold = (
                self.limits[best_idx]
                + NormalDist().inv_cdf(1 - false_rejection_rate) * std_error
            )
            rejected |= min_entropy > threshold
            # Softmax over all languages plus a rejection class, in units of the standard error.
            margins = (
                min_entropy[:, None] - np.column_stack([entropy, threshold])
            ) / std_error[:, None]
            score = np.exp(-np.logaddexp.reduce(margins, axis=1)) * has_letter
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.record_batch(
            {
                "lang_pred": labels.take(
                    np.where(is_scored, best_idx, len(self.languages))
                ),
                "score": score,
                "cross_entropy": pa.array(min_entropy, mask=~is_scored),
                "rejected": rejected,
            }
        ).to_struct_array()


def fit_identifier(
    labelled_df: DataFrame, order: int = 4, texts_per_language: int = 4_000
) -> LanguageIdentifier:
    """Fit a character n-gram model of the given ``order`` on the ``text`` of each ``lang``.

    Languages with more than ``texts_per_language`` rows are downsampled to about that many by text
    hash. Texts are deduplicated. Rows with a null ``lang`` or no letters are ignored.
    """
    sample_df = _sample_labelled_texts(labelled_df, texts_per_language)
    models_df = store(_fit_language_models(sample_df.where("NOT calibrates"), order))
    if (models_df.agg(F.sum(length("model"))).first()[0] or 0) > MODEL_BYTES:
        raise ValueError(
            "The models are too large to broadcast; lower the order or the sample."
        )
    rows = sorted(models_df.collect())
    uncalibrated = LanguageIdentifier(
        order,
        [row.lang for row in rows],
        [pickle.loads(row.model) for row in rows],
        np.full(len(rows), np.inf),
        np.ones(len(rows)),
    )
    return _calibrate(uncalibrated, sample_df.where("calibrates"))


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, false_rejection_rate: float = 0.001
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected`` to every row.

    Only ``text`` is read. ``false_rejection_rate`` is the allowed probability of rejecting a text
    whose true cross-entropy equals the threshold. Rejected texts still report their best language,
    with ties broken by name. Texts that are null or have no letters are labelled 'und' with score 0
    and rejected. An identifier with no languages also labels all other texts 'und', but does not
    reject them.

    Rows are scored independently. Existing columns with the output names are replaced; all others
    pass through. Long texts are not truncated, and empty input returns an empty DataFrame.
    """
    identifier_bc = share(docs.sparkSession, identifier)

    @arrow_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.concat_arrays(
            [
                identifier_bc.value.predict(b["text"], false_rejection_rate)
                for b in batches
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the result.
    prediction = predict.asNondeterministic()(_valid_text())
    return docs.drop(*predict.returnType.names).select("*", inline(array(prediction)))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _sample_labelled_texts(
    labelled_df: DataFrame, texts_per_language: int
) -> DataFrame:
    """Sample distinct (``lang``, ``text``) rows and flag the held-out ones as ``calibrates``."""
    texts_df = labelled_df.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), _valid_text().alias("text")
    )
    sample_df = store(
        join_lookup(
            texts_df, texts_df.groupBy("lang").count(), "lang", spread_by=["text"]
        )
        .where(pmod(xxhash64("text"), "count") < texts_per_language)
        .where(col("text").rlike(_LETTER))
        .select("lang", "text", crc32("text").alias("draw"))
        .distinct()
    )
    # Always train on each language's lowest-hash text, so even the rarest language gets a model.
    min_hash_df = sample_df.groupBy("lang").agg(F.min("draw").alias("lowest"))
    is_held_out = (col("draw") % _CALIBRATION_SHARE == 0) & (
        col("draw") > col("lowest")
    )
    return join_lookup(sample_df, min_hash_df, "lang", spread_by=["draw"]).select(
        "lang", "text", is_held_out.alias("calibrates")
    )


def _fit_language_models(train_df: DataFrame, order: int) -> DataFrame:
    """Fit the models and return one row per ``lang`` with its serialized ``model``."""

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        ngrams = CharNgrams(batch["text"], order)
        languages = batch["lang"].dictionary_encode()
        ngram_lang_ids = languages.indices.to_numpy().astype(np.int64)[
            offsets_to_segment_ids(ngrams.bounds)
        ]
        pairs, counts = np.unique(
            ngram_lang_ids * len(ngrams.grams) + ngrams.codes, return_counts=True
        )
        lang_ids, codes = np.divmod(pairs, len(ngrams.grams))
        return {
            "lang": languages.dictionary.take(lang_ids),
            "gram": pack_binary(
                ngrams.grams[codes].ravel(), 4 * order * np.arange(len(codes) + 1)
            ),
            "n": counts,
        }

    def fit_model(key: tuple, group: pa.Table) -> pa.Table:
        grams = (
            unpack_binary(group["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, order)
        )
        model = CharModel(grams, group["n"].to_numpy())
        return pa.table({"lang": [key[0].as_py()], "model": [cloudpickle.dumps(model)]})

    return (
        map_texts(
            train_df, count_ngrams, "lang string, gram binary, n long", _SLICE_BYTES
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .applyInArrow(fit_model, "lang string, model binary")
    )


def _calibrate(
    identifier: LanguageIdentifier, held_out_df: DataFrame
) -> LanguageIdentifier:
    """Estimate rejection thresholds and standard deviations from held-out cross-entropies."""
    identifier_bc = share(held_out_df.sparkSession, identifier)

    def compute_entropies(batch: pa.RecordBatch) -> Columns:
        entropy, n_chars = identifier_bc.value.cross_entropies(batch["text"])
        text_idx, model_idx = (index.ravel() for index in np.indices(entropy.shape))
        return {
            "lang": batch["lang"].take(text_idx),
            "model": model_idx,
            "bits": entropy.ravel(),
            "n": n_chars[text_idx],
        }

    summary = (
        map_texts(
            held_out_df,
            compute_entropies,
            "lang string, model int, bits double, n long",
            _SLICE_BYTES,
        )
        .groupBy("model", "lang")
        .agg(
            count("*").alias("n_texts"),
            expr("sum(n * bits) / sum(n) AS mean"),
            expr("avg(n * bits * bits) - pow(avg(n * bits), 2) / avg(n) AS variance"),
        )
        .toArrow()
        .to_pandas()
    )
    thresholds = identifier.limits.copy()
    std_devs = identifier.spreads.copy()
    for model_idx, stats in summary.groupby("model"):
        is_own_lang = stats.lang == identifier.languages[model_idx]
        for own_stats in stats[
            is_own_lang & (stats.n_texts >= _CALIBRATION_TEXTS)
        ].itertuples():
            # Apply a floor so the threshold is not too tight when another language is very
            # similar, or when there is no other language.
            other_mean = np.fmax(stats["mean"][~is_own_lang].min(), 2 * own_stats.mean)
            thresholds[model_idx] = (own_stats.mean + other_mean) / 2
            std_devs[model_idx] = np.sqrt(max(own_stats.variance, 1.0))
    return replace(identifier, limits=thresholds, spreads=std_devs)
