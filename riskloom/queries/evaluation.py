"""Model evaluation queries over the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import examples, metrics, thresholds
from riskloom.plans import score_reports
from riskloom.plans.score_reports import CANDIDATE_KEY, FOLD_KEY
from riskloom.queries import inputs
from riskloom.runtime import get_output_path
from riskloom.sources.tables import read_table, write_json_table


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, F1 and average precision for each model and fold."""
    return metrics.classification_metrics(inputs.load_scores(spark, folder), FOLD_KEY)


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's full precision-recall curve from its cross-validation scores."""
    return metrics.precision_recall_curve(
        _load_validation_scores(spark, folder), CANDIDATE_KEY
    )


def select_best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise cross-validation metrics per parameter set, flagging each model's best by average precision."""
    fold_metrics_df = metrics.classification_metrics(
        _load_validation_scores(spark, folder), FOLD_KEY
    )
    return score_reports.summarise_candidates(fold_metrics_df)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the alert threshold that maximises each model's cross-validation F1, and evaluate it on the holdout set."""
    return thresholds.find_best_f1_threshold(
        inputs.load_scores(spark, folder), CANDIDATE_KEY, held_out=F.col("fold") == 0
    )


def least_cost_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the alert threshold that minimises each model's total cost of reviews and missed fraud."""
    raw_dfs = read_table(spark, folder, "shop_purchases"), inputs.load_card_payments(
        spark, folder
    )
    scores_with_amounts_df = score_reports.with_fraud_amounts(
        _load_validation_scores(spark, folder), *raw_dfs
    )
    return thresholds.find_min_cost_threshold(scores_with_amounts_df, CANDIDATE_KEY)


def metrics_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each purchase model's cross-validation classification metrics by country."""
    purchases_df = inputs.load_enriched_purchases(spark, folder)
    metrics_df = score_reports.compute_metrics_by_segment(
        _load_validation_scores(spark, folder), purchases_df, "country"
    )
    return metrics_df.drop("positive_support", "negative_support")


def pick_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Select a true positive, a false positive and a false negative from each model's holdout set."""
    holdout_df = inputs.load_scores(spark, folder).filter("fold = 0")
    examples_df = examples.pick_examples(
        holdout_df, CANDIDATE_KEY, ["row_id", "score_id"]
    )
    return examples_df.select(
        *CANDIDATE_KEY,
        "example",
        "score_id",
        "row_id",
        "actual",
        "prediction",
        "score",
        "is_fallback"
    )


def approx_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's average precision to within 0.005, without ranking all its scores."""
    return metrics.estimate_average_precision(
        _load_validation_scores(spark, folder), CANDIDATE_KEY
    )


def export_metrics_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nested model comparison report as JSON, then read it back and return it flattened."""
    report_df = score_reports.build_nested_report(inputs.load_scores(spark, folder))
    written_df = write_json_table(
        report_df, get_output_path(spark, "export_metrics_json"), "model_metrics"
    )
    return score_reports.flatten_report(written_df)


def _load_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.load_scores(spark, folder).filter("fold > 0")
