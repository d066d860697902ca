"""Alert threshold selection. Every distinct score is evaluated as a candidate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.metrics import DECISION_THRESHOLD, f1_score, threshold_steps

REVIEW_COST = 5.0


def find_best_f1_threshold(
    scores: DataFrame, by: Sequence[str], held_out: Column
) -> DataFrame:
    """Find the threshold that maximises F1 outside the hold-out set, and evaluate it on the hold-out set.

    Ties go to the highest threshold. Rows marked ``held_out`` give ``test_f1`` at the selected
    threshold and ``test_f1_default`` at the default one; both are null if there are no such rows.
    """
    is_fraud = F.col("actual")
    is_test = held_out.cast("int")
    steps = threshold_steps(
        scores, by, test_tp=is_test * is_fraud, test_fp=is_test * (1 - is_fraud)
    )

    def compute_test_f1(tp: Column, fp: Column) -> Column:
        return F.when(
            F.expr("test_tp_all + test_fp_all > 0"),
            f1_score(tp, fp, F.col("test_tp_all") - tp),
        )

    cv_tp = F.col("tp") - F.col("test_tp")
    candidate = F.struct(
        f1_score(
            cv_tp,
            F.col("fp") - F.col("test_fp"),
            F.expr("tp_all - test_tp_all") - cv_tp,
        ).alias("cv_f1"),
        F.col("score").alias("threshold"),
        compute_test_f1(F.col("test_tp"), F.col("test_fp")).alias("test_f1"),
    )
    is_candidate = F.expr("tp_at + fp_at > test_tp_at + test_fp_at")
    best = steps.groupBy(*by, "test_tp_all", "test_fp_all").agg(
        F.max(F.when(is_candidate, candidate)).alias("best"),
        F.expr(f"sum(if(score > {DECISION_THRESHOLD}D, test_tp_at, 0)) AS default_tp"),
        F.expr(f"sum(if(score > {DECISION_THRESHOLD}D, test_fp_at, 0)) AS default_fp"),
    )
    default_f1 = compute_test_f1(F.col("default_tp"), F.col("default_fp")).alias(
        "test_f1_default"
    )
    return best.filter("best IS NOT NULL").select(
        *by, "best.threshold", "best.cv_f1", "best.test_f1", default_f1
    )


def find_min_cost_threshold(
    scores: DataFrame, by: Sequence[str], review_cost: float = REVIEW_COST
) -> DataFrame:
    """Find the threshold that minimises review costs plus the ``amount`` lost to missed frauds.

    Raising no alerts is also a candidate, represented by a null threshold. Costs are compared to
    the cent, and ties go to the candidate with fewer alerts. Missing amounts are treated as 0.
    """
    steps = threshold_steps(
        scores, by, saved=F.expr("actual * coalesce(nanvl(amount, NULL), 0)")
    )

    def build_candidate(
        threshold: Column, alerts: Column, missed_frauds: Column, fraud_loss: Column
    ) -> Column:
        cost = review_cost * alerts + fraud_loss
        return F.struct(
            F.round(cost, 2).alias("rounded_cost"),
            alerts.cast("bigint").alias("alerts"),
            threshold.cast("double").alias("threshold"),
            missed_frauds.alias("missed_frauds"),
            cost.alias("total_cost"),
        )

    alert_candidate = build_candidate(
        F.col("score"),
        F.expr("tp + fp"),
        F.expr("tp_all - tp"),
        F.expr("saved_all - saved"),
    )
    no_alert_candidate = build_candidate(
        F.lit(None), F.lit(0), F.sum("tp_at"), F.sum("saved_at")
    )
    default_review_cost = F.when(
        F.col("score") > DECISION_THRESHOLD, review_cost * F.expr("tp_at + fp_at")
    )
    best = steps.groupBy(*by).agg(
        F.least(F.min(alert_candidate), no_alert_candidate).alias("best"),
        F.sum(default_review_cost.otherwise(F.col("saved_at"))).alias("default_cost"),
    )
    return best.select(
        *by,
        "best.threshold",
        "best.alerts",
        "best.missed_frauds",
        "best.total_cost",
        "default_cost",
    )
