"""Feature engineering and scaling for the six raw input columns."""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from spindlewatch.functions.physics import (
    engineered_features,
    model_features,
    numeric_features,
)
from spindlewatch.functions.quality import is_complete
from spindlewatch.models.persistence import PersistableStage
from spindlewatch.operators.reshape import alias_columns, make_struct
from spindlewatch.schema import (
    ENGINEERED_FEATURES,
    FEATURES,
    IDENTIFIERS,
    INPUTS,
    LABEL,
    MODES,
    require_columns,
)


class FeatureEngineer(Transformer, PersistableStage):
    """Adds the four physics features and drops columns that would cause target leakage.

    The label is always dropped. Identifiers and failure modes are dropped unless ``keepIdentifiers`` is set.
    """

    keepIdentifiers = Param(
        Params._dummy(),
        "keepIdentifiers",
        "keep identifiers and failure modes",
        TypeConverters.toBoolean,
    )

    def __init__(self, *, keepIdentifiers: bool = False):
        super().__init__()
        self._set(keepIdentifiers=keepIdentifiers)

    def output_columns(
        self, input_columns: tuple[str, ...] | list[str] = INPUTS
    ) -> list[str]:
        """Return the column names that ``transform`` produces for the given input columns."""
        leakage_cols = (
            (LABEL,)
            if self.getOrDefault("keepIdentifiers")
            else (LABEL, *IDENTIFIERS, *MODES)
        )
        return [
            name
            for name in dict.fromkeys((*input_columns, *ENGINEERED_FEATURES))
            if name not in leakage_cols
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        engineered_df = require_columns(dataset, INPUTS, "feature input").withColumns(
            engineered_features()
        )
        return engineered_df.drop(
            *set(engineered_df.columns).difference(self.output_columns(dataset.columns))
        )


def engineer_features(df: DataFrame, keep_identifiers: bool = False) -> DataFrame:
    """Apply ``FeatureEngineer``. Convenience wrapper for use with ``DataFrame.transform``."""
    return FeatureEngineer(keepIdentifiers=keep_identifiers).transform(df)


class PreprocessorModel(Model, PersistableStage):
    """Adds ``features``, a struct of the twelve model features, leaving the input columns unchanged."""

    feature_names = FEATURES
    scales = Param(
        Params._dummy(), "scales", "mean and deviation of each standardised feature"
    )

    def __init__(self, *, scales: dict[str, list[float | None]] | None = None):
        super().__init__()
        self._set(scales=scales or {})

    def standardise(self, name: str, value: Column) -> Column:
        """Return a feature's z-score using its fitted statistics, or the original value if it has none."""
        scales = self.getOrDefault("scales")
        if name not in scales:
            return value
        mean, stddev = scales[name]
        return (value - lit(mean)) / lit(stddev)

    def features(self) -> dict[str, Column]:
        """Return the twelve feature expressions in model order, keyed by name."""
        return {
            name: self.standardise(name, value)
            for name, value in model_features().items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return require_columns(dataset, INPUTS, "feature input").withColumn(
            "features", make_struct(**self.features())
        )


class Preprocessor(Estimator, PersistableStage):
    """Fits a ``PreprocessorModel``: unscaled for tree models or, with ``standardise``, scaled for linear models.

    Scaling uses the population standard deviation, whereas Spark's ``StandardScaler`` uses the sample estimate.
    """

    standardise = Param(
        Params._dummy(),
        "standardise",
        "scale the numeric features",
        TypeConverters.toBoolean,
    )

    def __init__(self, *, standardise: bool = False):
        super().__init__()
        self._set(standardise=standardise)

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        require_columns(dataset, INPUTS, "feature input")
        if not self.getOrDefault("standardise"):
            return PreprocessorModel()
        features_df = dataset.filter(is_complete()).select(
            *alias_columns(**numeric_features())
        )
        scale_exprs = {
            name: f"if(min({name}) = max({name}), array(min({name}), 1D), array(avg({name}), stddev_pop({name})))"
            for name in features_df.columns
        }
        return PreprocessorModel(
            scales=features_df.agg(*alias_columns(**scale_exprs)).first().asDict()
        )


def feature_matrix(
    df: DataFrame, preprocessor: PreprocessorModel, keep: list[str]
) -> DataFrame:
    """Return the ``keep`` columns followed by the twelve feature columns in model order."""
    return preprocessor.transform(df).select(*keep, "features.*")
