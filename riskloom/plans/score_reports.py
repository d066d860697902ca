"""Model evaluation reports built from the score log.

In the log, fold 0 is the hold-out set and the other folds come from cross-validation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.datasets import CARDS, PURCHASES
from riskloom.operators.joins import lookup_join
from riskloom.operators.metrics import (
    FOLD_SUMMARY_COLUMNS,
    classification_metrics,
    mark_best_candidate,
    summarize_folds,
)
from riskloom.operators.stacking import union_with_label
from riskloom.runtime import checkpoint

MODEL_KEY = ("dataset", "model")
CANDIDATE_KEY = (*MODEL_KEY, "candidate")
FOLD_KEY = (*CANDIDATE_KEY, "fold")


def summarise_candidates(fold_metrics: DataFrame) -> DataFrame:
    """Summarise cross-validation metrics per candidate and flag each model's best candidate."""
    return mark_best_candidate(
        summarize_folds(fold_metrics.filter("fold > 0"), CANDIDATE_KEY), MODEL_KEY
    )


def build_nested_report(scores: DataFrame) -> DataFrame:
    """Return one row per dataset and model, with ``test``, ``cross_validation`` and ``best_params`` structs.

    ``test`` is null without a hold-out set, and ``best_params`` is null if there is only one candidate.
    """
    metrics = checkpoint(classification_metrics(scores, FOLD_KEY))
    candidate_count = F.count("*").over(Window.partitionBy(*MODEL_KEY))
    best = (
        summarise_candidates(metrics)
        .withColumn("rivals", candidate_count)
        .filter("is_best")
    )
    test_struct = F.struct(
        "f1",
        "average_precision",
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
        "positive_support",
        "negative_support",
    )
    test_metrics = metrics.filter("fold = 0").select(
        *CANDIDATE_KEY, test_struct.alias("test")
    )
    return best.join(test_metrics, list(CANDIDATE_KEY), "left").select(
        *MODEL_KEY,
        "test",
        F.struct(*FOLD_SUMMARY_COLUMNS).alias("cross_validation"),
        F.when(F.col("rivals") > 1, F.struct("candidate")).alias("best_params"),
    )


def flatten_report(report: DataFrame) -> DataFrame:
    return report.selectExpr(
        *MODEL_KEY,
        "test.f1",
        "test.average_precision",
        "test.confusion_matrix[0][0] AS tn",
        "test.confusion_matrix[0][1] AS fp",
        "test.confusion_matrix[1][0] AS fn",
        "test.confusion_matrix[1][1] AS tp",
        "test.positive_support",
        "test.negative_support",
        "cross_validation.*",
        "best_params.candidate AS best_candidate",
    )


def with_fraud_amounts(
    scores: DataFrame, purchases: DataFrame, cards: DataFrame
) -> DataFrame:
    """Add the raw transaction ``amount`` to each fraud row. Non-fraud rows incur no loss, so they skip the join."""
    amounts = {
        PURCHASES.name: purchases.selectExpr("row_id", "purchase_value AS amount"),
        CARDS.name: cards.select("row_id", "amount"),
    }
    frauds = lookup_join(
        scores.filter("actual = 1"),
        union_with_label(amounts, "dataset"),
        ["dataset", "row_id"],
    )
    return frauds.unionByName(scores.filter("actual = 0"), allowMissingColumns=True)


def compute_metrics_by_segment(
    scores: DataFrame, enriched: DataFrame, segment_col: str
) -> DataFrame:
    """Compute classification metrics per purchase model, candidate and value of ``segment_col``."""
    purchase_scores = scores.filter(F.col("dataset") == PURCHASES.name).select(
        "row_id", "model", "candidate", "actual", "score"
    )
    segmented_scores = lookup_join(
        purchase_scores,
        enriched.select("row_id", segment_col).dropna(),
        ["row_id"],
        "inner",
    )
    return classification_metrics(segmented_scores, ["model", "candidate", segment_col])
