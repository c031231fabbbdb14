"""Preprocessing steps as ``pyspark.ml`` stages that can be chained with any MLlib model.

A ``Pipeline`` of these stages learns its statistics only from the training data and can be saved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from wardlens.operators.filling import fill_within_patient
from wardlens.operators.preparation import PreprocessingParams, with_missing_flags
from wardlens.schema import FEATURES


class _FeatureStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: Sequence[str] = FEATURES) -> None:
        super().__init__()
        self._set(inputCols=list(inputCols))


class _PreparedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    statistics = Param(
        Params._dummy(), "statistics", "each feature's counts, fill value and scale"
    )

    def __init__(self, preprocessing: PreprocessingParams | None = None) -> None:
        super().__init__()
        if preprocessing:
            self._set(statistics=preprocessing.as_rows())

    @property
    def preparation(self) -> PreprocessingParams:
        """The preprocessing parameters fitted on the training data."""
        return PreprocessingParams.from_rows(self.getOrDefault(self.statistics))


class MissingFlags(_FeatureStage, Transformer):
    """Append a 0/1 ``<name>_missing`` column for every input column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_missing_flags(dataset, self.getInputCols())


class MeanFillModel(_PreparedModel):
    """A fitted :class:`MeanFill`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preparation.fill(dataset)


class MeanFill(_FeatureStage, Estimator):
    """Impute missing values in the input columns with the training means."""

    def _fit(self, dataset: DataFrame) -> MeanFillModel:
        return MeanFillModel(PreprocessingParams.fit(dataset, self.getInputCols()))


class PatientFillModel(_PreparedModel):
    """A fitted :class:`PatientFill`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preprocessing = self.preparation
        return preprocessing.fill(
            fill_within_patient(dataset, preprocessing.features, backward=True)
        )


class PatientFill(_FeatureStage, Estimator):
    """Forward-fill then backward-fill per patient, and impute the rest with the training mean."""

    def _fit(self, dataset: DataFrame) -> PatientFillModel:
        return PatientFillModel(PreprocessingParams.fit(dataset, self.getInputCols()))


class StandardizeModel(_PreparedModel):
    """A fitted :class:`Standardize`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preparation.standardize(dataset)


class Standardize(_FeatureStage, Estimator):
    """Mean-impute the input columns and scale them to zero mean and unit variance."""

    def _fit(self, dataset: DataFrame) -> StandardizeModel:
        return StandardizeModel(PreprocessingParams.fit(dataset, self.getInputCols()))
