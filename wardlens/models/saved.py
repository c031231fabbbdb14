"""Shared storage format for linear models and neural networks: standardization, then dense layers.

Each model is one row of the ``saved_models`` table and includes its preprocessing parameters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode, when

from wardlens.functions.arithmetic import predicted_class, sigmoid
from wardlens.functions.expressions import to_double_array, name_at
from wardlens.functions.matrices import matrix_from_lists, matrix_to_lists
from wardlens.sources.storage import materialize
from wardlens.sources.tables import SCHEMAS, literal_table

# Number of models loaded and sent to the executors for each scan of the input.
MODELS_PER_SCAN = 256

# Clip inputs well below the float limit so that sums cannot overflow and produce inf - inf.
_MAX_INPUT_MAGNITUDE = 1e280


@dataclass(frozen=True)
class SavedModel:
    """A model of ``(weights, bias)`` layers, where ``weights[i, j]`` connects input j to unit i."""

    name: str
    task: str
    features: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray
    layers: tuple[tuple[np.ndarray, np.ndarray], ...]

    def output(self, values: np.ndarray, columns: Sequence[str]) -> np.ndarray:
        """Return the final layer's output for each row of raw ``values``; NaNs are mean-imputed."""
        values = values.take([columns.index(name) for name in self.features], axis=1)
        with np.errstate(over="ignore"):
            activations = ((values - self.means) / self.scales).clip(
                -_MAX_INPUT_MAGNITUDE, _MAX_INPUT_MAGNITUDE
            )
        activations[np.isnan(activations)] = 0.0
        *hidden_layers, (weights, bias) = self.layers
        for hidden_weights, hidden_bias in hidden_layers:
            activations = activations @ hidden_weights.T
            activations += hidden_bias
            np.maximum(activations, 0.0, out=activations)
        return np.einsum("ij,j->i", activations, weights[0]) + bias[0]


def load_models(models_df: DataFrame) -> list[SavedModel]:
    """Load all models from a DataFrame with the ``saved_models`` schema."""
    return list(_iter_models(models_df))


def _iter_models(models_df: DataFrame) -> Iterator[SavedModel]:
    return (
        SavedModel(
            row.model,
            row.task,
            tuple(entry.feature for entry in row.inputs),
            np.array([entry.mean for entry in row.inputs]),
            np.array([entry.std for entry in row.inputs]),
            tuple(
                (np.array(layer.weights), np.array(layer.bias)) for layer in row.layers
            ),
        )
        for row in models_df.toLocalIterator()
    )


def load_model(models_df: DataFrame, name: str) -> SavedModel:
    """Load a model by name, raising ``LookupError`` if it does not exist."""
    for model in load_models(models_df.filter(col("model") == name)):
        return model
    raise LookupError(f"There is no saved model named {name!r}.")


def models_to_df(spark: SparkSession, models: Iterable[SavedModel]) -> DataFrame:
    """Convert models to a DataFrame with the ``saved_models`` schema."""
    rows = [
        (
            model.name,
            model.task,
            list(zip(model.features, model.means, model.scales, strict=True)),
            [(weights.tolist(), bias.tolist()) for weights, bias in model.layers],
        )
        for model in models
    ]
    return literal_table(spark, rows, SCHEMAS["saved_models"])


def compute_outputs(
    df: DataFrame, models: Sequence[SavedModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``model_no`` and the raw ``output`` per model and row, in one scan."""
    features = list(dict.fromkeys(name for model in models for name in model.features))

    @arrow_udf("array<double>")
    def apply_models(vectors: pa.Array) -> pa.Array:
        values = matrix_from_lists(vectors)
        outputs = np.empty((len(vectors), len(models)))
        for model_no, model in enumerate(models):
            outputs[:, model_no] = model.output(values, features)
        return matrix_to_lists(outputs)

    model_outputs = posexplode(apply_models(to_double_array(features)))
    return df.select(*keep_cols, model_outputs.alias("model_no", "output"))


def predict(
    df: DataFrame, models: Sequence[SavedModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one prediction per model and input row, in one scan.

    For regression, ``prediction`` is the raw output. For classification, it is a probability and
    ``predicted_class`` is also set.
    """
    output = col("output")
    is_classifier = (
        name_at((model.task for model in models), "model_no") == "classification"
    )
    return compute_outputs(df, models, keep_cols).select(
        name_at((model.name for model in models), "model_no").alias("model"),
        *keep_cols,
        when(is_classifier, sigmoid(output)).otherwise(output).alias("prediction"),
        when(is_classifier, predicted_class(sigmoid(output))).alias("predicted_class"),
    )


def predict_with_all(
    df: DataFrame, models_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Run :func:`predict` with every model in ``models_df``, in batches of ``MODELS_PER_SCAN``."""
    models = _iter_models(models_df)
    prediction_dfs = []
    batch = list(islice(models, MODELS_PER_SCAN))
    while next_batch := list(islice(models, MODELS_PER_SCAN)):
        prediction_dfs.append(materialize(predict(df, batch, keep_cols)))
        batch = next_batch
    return reduce(DataFrame.union, prediction_dfs, predict(df, batch, keep_cols))
