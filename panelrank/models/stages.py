"""``pyspark.ml`` pipeline stages for the boosted model and the daily ranking.

The stages work with MLlib's tuners and evaluators, and are saved and loaded with their ``Pipeline``
or ``PipelineModel``. They expect panel data: one row per ``trade_date`` and ``securities_code``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelrank.columns import LABEL, PREDICTION, RANK
from panelrank.models.bins import SharedBins, feature_value
from panelrank.models.boosting import boost
from panelrank.models.model import BoostedModel, ModelPurpose
from panelrank.models.presets import PRIMARY_FINAL, Preset
from panelrank.operators.bars import labelled
from panelrank.operators.ranking import rank_by_score

_STAGE_PURPOSE = ModelPurpose("stage")

# Maps each Preset field to its Param name.
_PRESET_PARAMS = {
    "name": "presetName",
    "round_limit": "maxIter",
    "learning_rate": "stepSize",
    "max_leaves": "maxLeaves",
    "patience": "patience",
    "metric": "metricName",
    "set_aside_share": "setAsideShare",
    "feature_share": "featureShare",
    "min_leaf_rows": "minLeafRows",
    "min_gain": "minGain",
    "max_bins": "maxBins",
    "seed": "seed",
}
_INT = TypeConverters.toInt
_FLOAT = TypeConverters.toFloat
_TEXT = TypeConverters.toString


class _BoostingParams(
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasValidationIndicatorCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
):
    presetName = Param(
        Params._dummy(), "presetName", "the model's name in reports", _TEXT
    )
    maxLeaves = Param(Params._dummy(), "maxLeaves", "the most leaves of a tree", _INT)
    patience = Param(
        Params._dummy(), "patience", "idle rounds that end a fit; 0 for none", _INT
    )
    metricName = Param(
        Params._dummy(), "metricName", "what stops a fit: rmse or pearson", _TEXT
    )
    setAsideShare = Param(
        Params._dummy(), "setAsideShare", "share drawn for validation", _FLOAT
    )
    featureShare = Param(
        Params._dummy(), "featureShare", "share of features per node", _FLOAT
    )
    minLeafRows = Param(
        Params._dummy(), "minLeafRows", "the fewest rows in a leaf", _INT
    )
    minGain = Param(
        Params._dummy(), "minGain", "the least variance that a split removes", _FLOAT
    )
    maxBins = Param(
        Params._dummy(), "maxBins", "bins per feature, the gap's included", _INT
    )
    progressDir = Param(
        Params._dummy(), "progressDir", "where a stopped fit resumes from", _TEXT
    )


class BoostedRegressor(
    Estimator, _BoostingParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits boosted trees to numeric ``inputCols``; no vector assembly or imputation is needed.

    Params default to the preset and can be overridden by keyword. Rows without a finite label are
    ignored. Rows where ``validationIndicatorCol`` is true are used only to select the best round.
    """

    def __init__(self, preset: Preset = PRIMARY_FINAL, **params: object) -> None:
        super().__init__()
        defaults = {
            _PRESET_PARAMS[field]: value or 0 for field, value in asdict(preset).items()
        }
        self._setDefault(
            labelCol=LABEL, predictionCol=PREDICTION, progressDir="", **defaults
        )
        self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, "BoostedRegressionModel"]]:
        """Yield ``(index, model)`` per param map, reusing bins across fits with equal binning."""
        estimator, bins = self.copy(), SharedBins()
        # Unlike a generator, a map can be advanced by several threads at once.
        return map(
            lambda i: (i, estimator.copy(paramMaps[i])._fit(dataset, bins)),
            range(len(paramMaps)),
        )

    def _preset(self) -> Preset:
        fields = {
            field: self.getOrDefault(param) for field, param in _PRESET_PARAMS.items()
        }
        disabled = {
            field: None
            for field in ("patience", "set_aside_share")
            if not fields[field]
        }
        return Preset(**fields | disabled)

    def _fit(
        self, dataset: DataFrame, bins: SharedBins | None = None
    ) -> "BoostedRegressionModel":
        if LABEL in self.getInputCols():
            raise ValueError(
                f"the label takes the name {LABEL} in a fit; rename that input"
            )
        train_df = labelled(
            dataset.withColumn(LABEL, feature_value(self.getLabelCol()))
        )
        valid_df = None
        if self.isDefined(self.validationIndicatorCol):
            is_validation = col(self.getValidationIndicatorCol()).eqNullSafe(True)
            train_df, valid_df = train_df.filter(~is_validation), train_df.filter(
                is_validation
            )
        preset = self._preset()
        folder = self.getOrDefault(self.progressDir)
        fit = boost(
            train_df,
            self.getInputCols(),
            preset,
            valid_df,
            folder=folder,
            shared_bins=bins,
        )
        return self._copyValues(BoostedRegressionModel(fit.model)._resetUid(self.uid))


class BoostedRegressionModel(Model, _BoostingParams, MLReadable, MLWritable):
    """Adds a finite ``predictionCol`` to every row. Can also wrap a model trained by a job."""

    def __init__(self, model: BoostedModel) -> None:
        super().__init__()
        self.model = model
        self._setDefault(inputCols=list(model.features), predictionCol=PREDICTION)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.predict(dataset, self.getPredictionCol())


class DailyRanker(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Ranks each date's rows from 0 by descending ``inputCol``, nulls last, ties broken by code."""

    def __init__(self, **params: str) -> None:
        super().__init__()
        self._setDefault(inputCol=PREDICTION, outputCol=RANK)
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return rank_by_score(dataset, self.getInputCol(), self.getOutputCol())


class _ModelWriter(MLWriter):
    def __init__(self, stage: BoostedRegressionModel) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        self._stage.model.save(self.sparkSession, path, _STAGE_PURPOSE)


class _ModelReader(MLReader):
    def load(self, path: str) -> BoostedRegressionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        features = (metadata["defaultParamMap"] | metadata["paramMap"])["inputCols"]
        model = BoostedModel.load(self.sparkSession, path, features, _STAGE_PURPOSE)
        stage = BoostedRegressionModel(model)._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
