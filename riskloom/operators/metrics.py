"""Evaluation metrics for fraud scores, computed for any number of models and folds at once.

Score DataFrames have an ``actual`` label of 0 or 1, a ``score`` from 0 to 1, and the grouping
columns ``by``, such as model and fold. Fraud is the positive class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import ratio_or_zero
from riskloom.operators.ordered import OrderedGroups, group_sum, running_sum
from riskloom.runtime import store

# Fraud is predicted for scores strictly above this threshold.
DECISION_THRESHOLD = 0.5

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRIC_COLUMNS = (
    *CONFUSION_COLUMNS,
    "positive_support",
    "negative_support",
    "f1",
    "average_precision",
)
FOLD_SUMMARY_COLUMNS = (
    "f1_mean",
    "f1_std",
    "average_precision_mean",
    "average_precision_std",
)

BINS_PER_LOGIT = 256


def is_usable_score() -> Column:
    return F.expr("actual IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)")


def usable_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the deduplicated log entries that have both a label and a score."""
    return score_log_df.filter(is_usable_score()).distinct()


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the F1 score of the fraud class, or 0 where it is undefined."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def confusion_counts(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1. Also supports streaming DataFrames."""
    predicted_fraud = f"score > {DECISION_THRESHOLD}D"
    counts_df = scores_df.groupBy(*by).agg(
        F.expr(f"count_if(actual = 0 AND NOT {predicted_fraud}) AS tn"),
        F.expr(f"count_if(actual = 0 AND {predicted_fraud}) AS fp"),
        F.expr(f"count_if(actual = 1 AND NOT {predicted_fraud}) AS fn"),
        F.expr(f"count_if(actual = 1 AND {predicted_fraud}) AS tp"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts_df.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": f1_score(tp, fp, fn),
        }
    )


def threshold_steps(
    scores_df: DataFrame, by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return one row per group and distinct score, with sums of each measure.

    ``<name>_at`` is the sum at that score, ``<name>`` is the cumulative sum at or above it, and
    ``<name>_all`` is the group total. The measures ``tp`` and ``fp`` count fraudulent and
    legitimate entries and are always included.
    """
    measures = {"tp": F.col("actual"), "fp": 1 - F.col("actual"), **measures}
    per_score_df = scores_df.groupBy(*by, "score").agg(
        *(F.sum(value).alias(f"{name}_at") for name, value in measures.items())
    )
    sums = {}
    for name in measures:
        sums[name], sums[f"{name}_all"] = running_sum(F.col(f"{name}_at")), group_sum(
            F.col(f"{name}_at")
        )
    return OrderedGroups(per_score_df, by, ["score"], descending=True).with_columns(
        **sums
    )


def classification_metrics(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, class supports, F1 and average precision.

    Average precision weights the precision at each distinct score by the increase in recall, without
    interpolation. Spark's ``areaUnderPR`` interpolates, so its result differs.
    """
    predicted_fraud = f"score > {DECISION_THRESHOLD}D"
    totals_df = (
        threshold_steps(scores_df, by)
        .groupBy(*by)
        .agg(
            F.expr(
                f"coalesce(sum(tp_at) FILTER (WHERE {predicted_fraud}), 0) AS caught"
            ),
            F.expr(
                f"coalesce(sum(fp_at) FILTER (WHERE {predicted_fraud}), 0) AS false_alarms"
            ),
            F.expr("coalesce(sum(tp_at), 0) AS positive_support"),
            F.expr("coalesce(sum(fp_at), 0) AS negative_support"),
            F.expr(
                "coalesce(try_divide(sum(tp_at * (tp / (tp + fp))), sum(tp_at)), 0) AS average_precision"
            ),
        )
    )
    tp, fp = F.col("caught"), F.col("false_alarms")
    fn = F.col("positive_support") - tp
    metrics = {
        "tn": F.col("negative_support") - fp,
        "fp": fp,
        "fn": fn,
        "tp": tp,
        "f1": f1_score(tp, fp, fn),
    }
    return totals_df.withColumns(metrics).select(*by, *METRIC_COLUMNS)


def precision_recall_curve(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall using each distinct score as an inclusive threshold."""
    return threshold_steps(scores_df, by).select(
        *by,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.expr("tp / (tp + fp) AS precision"),
        ratio_or_zero(F.col("tp"), F.col("tp_all")).alias("recall"),
    )


def estimate_average_precision(
    scores_df: DataFrame, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Estimate average precision to within ``tolerance`` from a histogram of the scores.

    Bins use a logit scale, and their number is bounded by the range of doubles. The best- and
    worst-case orderings within each bin bound the true value. Groups whose scores are too tightly
    clustered for these bounds to meet the tolerance fall back to the exact computation.
    """
    logit = "ln(score + 1e-300) - ln(1 - score + 1e-300)"
    bins_df = scores_df.groupBy(
        *by, F.expr(f"floor(({logit}) * {BINS_PER_LOGIT}) AS bin")
    ).agg(
        F.count("*").alias("entries"),
        F.sum("actual").alias("frauds"),
        F.expr("min(score) = max(score) AS tied"),
    )
    window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    bins_df = bins_df.withColumns(
        {
            "flagged": F.sum("entries").over(window),
            "caught": F.sum("frauds").over(window),
        }
    )

    tied_precision = "caught / flagged"
    max_precision = "try_divide(caught, flagged - entries + frauds)"
    min_precision = "(caught - frauds + 1) / (flagged - frauds + 1)"
    error_bound = f"if(tied, 0, greatest({max_precision} - {tied_precision}, {tied_precision} - {min_precision}))"
    estimates_df = store(
        bins_df.groupBy(*by).agg(
            F.sum("entries").alias("entries"),
            F.sum("frauds").alias("frauds"),
            F.expr(
                f"coalesce(try_divide(sum(frauds * ({tied_precision})), sum(frauds)), 0) AS estimate"
            ),
            F.expr(
                f"sum(frauds * {error_bound}) <= {tolerance} * sum(frauds) AS settled"
            ),
        )
    ).frame

    within_tolerance_df = estimates_df.filter("settled").drop("settled")
    fallback_groups_df = estimates_df.filter("NOT settled")
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    fallback_scores_df = scores_df.withColumn("_group", F.struct(*by)).join(
        store(fallback_groups_df.select(F.struct(*by).alias("_group"))).for_join(),
        "_group",
        "semi",
    )
    exact_df = classification_metrics(fallback_scores_df, by)
    return within_tolerance_df.union(
        exact_df.select(
            *by,
            F.expr("positive_support + negative_support"),
            "positive_support",
            "average_precision",
        )
    )


def summarize_folds(fold_metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and population standard deviation of F1 and average precision across folds."""
    agg_exprs = [F.expr("int(count(1)) AS folds")]
    for metric in ("f1", "average_precision"):
        agg_exprs.append(F.expr(f"avg({metric}) AS {metric}_mean"))
        agg_exprs.append(
            F.expr(
                f"if(stddev_pop({metric}) < 1e-12, 0, stddev_pop({metric})) AS {metric}_std"
            )
        )
    return fold_metrics_df.groupBy(*by).agg(*agg_exprs)


def mark_best_candidate(summaries_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add an ``is_best`` flag for each group's ``candidate`` with the highest mean average precision.

    Means are rounded to nine decimal places, and ties are broken by ascending ``candidate``.
    """
    window = Window.partitionBy(*by).orderBy(
        F.round("average_precision_mean", 9).desc(), "candidate"
    )
    return summaries_df.withColumn("is_best", F.row_number().over(window) == 1)
