"""Feature engineering and training data preparation jobs."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.functions.quality import is_complete
from spindlewatch.models.preprocessing import (
    Preprocessor,
    PreprocessorModel,
    engineer_features,
    feature_matrix,
)
from spindlewatch.operators import preparation
from spindlewatch.operators.sampling import FOLDS, SEED, TEST_SHARE, stratify
from spindlewatch.operators.validation import distinct_valid_records
from spindlewatch.plans.steps import publish_preparation, split_telemetry
from spindlewatch.schema import INPUTS, LABEL, TELEMETRY_COLUMNS
from spindlewatch.session import run_concurrently
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.storage import scratch_scope
from spindlewatch.sources.tables import read_feed, read_telemetry


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_identifiers: bool = False,
) -> DataFrame:
    """Add the four physics features to every reading and drop the columns that would leak the label.

    Writes ``features`` if ``output_dir`` is given.
    """
    telemetry = read_telemetry(spark, data_dir, required=INPUTS)
    projected_df = telemetry.select(
        *(name for name in TELEMETRY_COLUMNS if name in telemetry.columns)
    )
    features = engineer_features(projected_df, keep_identifiers)
    return (
        OutputFolder(spark, output_dir).write_table("features", features)
        if output_dir
        else features
    )


@scratch_scope()
def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the usable readings into train and test sets, stratified by label, and summarise both.

    Writes ``train`` and ``test`` (input and label columns only), the ``split_report``, and the two
    preprocessors, which are fitted on the training set only.
    """
    output = OutputFolder(spark, output_dir)
    split = split_telemetry(spark, data_dir, test_share, seed)
    (report, _), *_ = run_concurrently(
        spark,
        lambda: publish_preparation(split, output),
        lambda: output.write_table("train", split.train.select(*INPUTS, LABEL)),
        lambda: output.write_table("test", split.test.select(*INPUTS, LABEL)),
    )
    return preparation.split_sizes(report)


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Randomly assign each labelled reading to train or test, with exact class counts."""
    labels = read_telemetry(spark, data_dir).select("udi", LABEL)
    return stratify(labels, test_share, folds=1, seed=seed).rows.select(
        "udi", LABEL, "split_name"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign the labelled readings to folds whose class counts differ by at most one."""
    labels = read_telemetry(spark, data_dir).select("udi", LABEL)
    return stratify(labels, test_share=0, folds=folds, seed=seed).rows.select(
        "udi", LABEL, "fold_no"
    )


def tree_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve unscaled features of each complete reading, in the order the tree models expect."""
    complete_df = read_telemetry(spark, data_dir).filter(is_complete())
    return feature_matrix(complete_df, PreprocessorModel(), keep=["udi", LABEL])


def scaled_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the feed's features using means and standard deviations fitted on historical telemetry only.

    Saves the ``scaled_preprocessor``, then reloads and applies it.
    """
    fitted = Preprocessor(standardise=True).fit(read_telemetry(spark, data_dir))
    reloaded = PreprocessorModel.load(
        OutputFolder(spark, output_dir).write_model("scaled_preprocessor", fitted)
    )
    return feature_matrix(
        distinct_valid_records(read_feed(spark, data_dir)), reloaded, keep=["record_id"]
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training weights that compensate for class imbalance."""
    return preparation.class_weights(
        preparation.trainable_rows(read_telemetry(spark, data_dir))
    )
