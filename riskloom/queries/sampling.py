"""Sampling, train/test split, cross-validation fold and SMOTE oversampling queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.datasets import Dataset
from riskloom.models.training import training_set
from riskloom.operators import sampling
from riskloom.operators.examples import pick_examples
from riskloom.operators.profiling import compute_class_balance
from riskloom.operators.smote import Smote
from riskloom.plans.score_reports import CANDIDATE_KEY
from riskloom.queries import inputs
from riskloom.runtime import checkpoint, get_output_path
from riskloom.sources.tables import write_table

CHART_SAMPLE_ROWS = 50_000
TRAINING_SAMPLE_ROWS = 60_000
EXPLANATION_SAMPLE_ROWS = 4_000


def capped_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible uniform sample of exactly 50,000 cleaned purchases for charts and previews."""
    purchases_df = checkpoint(
        inputs.load_cleaned_purchases(spark, folder).select(
            "row_id", "class", "time_since_signup_hours"
        )
    )
    return sampling.sample_fixed_size(purchases_df, CHART_SAMPLE_ROWS)


def stratified_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each training set to exactly 60,000 rows, preserving class proportions."""
    return inputs.analyse_per_dataset(
        spark,
        lambda dataset: sampling.stratified_downsample(
            _load_training_labels(spark, folder, dataset), TRAINING_SAMPLE_ROWS
        ),
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each training set 80/20 into train and test rows, with exact per-class counts."""
    return inputs.analyse_per_dataset(
        spark,
        lambda dataset: sampling.stratified_split(
            _load_training_labels(spark, folder, dataset)
        ),
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the rows of each training set to five shuffled folds, stratified by class."""
    return inputs.analyse_per_dataset(
        spark,
        lambda dataset: sampling.assign_stratified_folds(
            _load_training_labels(spark, folder, dataset)
        ),
    )


def sample_with_required(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 4,000 holdout predictions per model to explain, always including the rows from ``pick_examples``."""
    holdout_df = checkpoint(inputs.load_scores(spark, folder).filter("fold = 0"))
    examples_df = pick_examples(holdout_df, CANDIDATE_KEY, ["row_id", "score_id"])
    sample_df = sampling.sample_with_required(
        holdout_df, examples_df, EXPLANATION_SAMPLE_ROWS, CANDIDATE_KEY, "score_id"
    )
    return sample_df.select("score_id", *CANDIDATE_KEY, "row_id", "required")


def smote_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class purchase."""
    return Smote.for_purchases(
        inputs.load_cleaned_purchases(spark, folder)
    ).neighbours()


def approx_smote_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five same-class neighbours of each minority-class purchase using a cheaper, approximate search."""
    return Smote.for_purchases(inputs.load_cleaned_purchases(spark, folder)).neighbours(
        exact=False
    )


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Oversample purchases, write the balanced table and its class distribution, and return the synthetic rows."""
    output_path = get_output_path(spark, "smote_oversample")
    balanced_df = write_table(
        Smote.for_purchases(
            inputs.load_cleaned_purchases(spark, folder)
        ).balanced_rows(),
        output_path,
        "balanced",
    )
    write_table(compute_class_balance(balanced_df), output_path, "class_shares")
    return balanced_df.filter("synthetic_no IS NOT NULL").drop("row_id")


def _load_training_labels(
    spark: SparkSession, folder: str, dataset: Dataset
) -> DataFrame:
    return checkpoint(
        training_set(inputs.load_dataset(spark, folder, dataset), dataset).select(
            "row_id", "class"
        )
    )
