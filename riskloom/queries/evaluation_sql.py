"""DuckDB reference SQL for the exact ``evaluation`` queries."""

from riskloom.queries.cleaning_sql import no_nan
from riskloom.queries.geolocation_sql import ENRICHED_PURCHASES

USABLE_SCORES = f"SELECT DISTINCT * FROM score_log WHERE actual IS NOT NULL AND {no_nan('score')} IS NOT NULL"

_VALIDATION_SCORES = f"{USABLE_SCORES} AND fold > 0"
_HELD_OUT_SCORES = f"{USABLE_SCORES} AND fold = 0"
_CANDIDATE_KEY = "dataset, model, candidate"


def _f1_sql(alert_condition: str) -> str:
    true_positives = f"count(*) FILTER (actual = 1 AND {alert_condition})"
    return f"coalesce(2 * {true_positives} / nullif(count(*) FILTER ({alert_condition}) + sum(actual), 0), 0)"


def build_metrics_sql(scores_sql: str, group_by: str) -> str:
    """Build SQL for per-group classification metrics.

    Average precision is the mean of the precision at each positive row's score.
    """
    return f"""
    SELECT {group_by},
        count(*) FILTER (actual = 0 AND score <= 0.5) AS tn, count(*) FILTER (actual = 0 AND score > 0.5) AS fp,
        count(*) FILTER (actual = 1 AND score <= 0.5) AS fn, count(*) FILTER (actual = 1 AND score > 0.5) AS tp,
        tp + fn AS positive_support, tn + fp AS negative_support, {_f1_sql("score > 0.5")} AS f1,
        coalesce(avg(precision_here) FILTER (actual = 1), 0) AS average_precision
    FROM (SELECT *, avg(actual) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision_here FROM ({scores_sql}))
    GROUP BY {group_by}"""


def build_examples_sql(scores_sql: str, group_by: str, order_by: str) -> str:
    return f"""
    WITH entries AS MATERIALIZED (SELECT *, (score > 0.5)::INT AS predicted FROM ({scores_sql})),
    kinds(example, label, verdict, direction) AS (
        VALUES ('true_positive', 1, 1, -1), ('false_positive', 0, 1, -1), ('false_negative', 1, 0, 1)),
    own AS (
        SELECT example, entries.* FROM entries JOIN kinds ON actual = label OR example = 'true_positive'
        QUALIFY row_number() OVER (PARTITION BY {group_by}, example
            ORDER BY CASE WHEN actual = label AND predicted = verdict THEN -2 ELSE direction * score END, {order_by}) = 1)
    SELECT kinds.example, own.* EXCLUDE (example), actual <> label OR predicted <> verdict AS is_fallback
    FROM kinds JOIN own ON own.example IN (kinds.example, 'true_positive')
    QUALIFY row_number() OVER (PARTITION BY {group_by}, kinds.example ORDER BY own.example <> kinds.example) = 1"""


CLASSIFICATION_METRICS = build_metrics_sql(USABLE_SCORES, f"{_CANDIDATE_KEY}, fold")
POOLED_METRICS = build_metrics_sql(_VALIDATION_SCORES, _CANDIDATE_KEY)

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT {_CANDIDATE_KEY}, score AS threshold, (sum(actual) OVER flagged)::BIGINT AS tp,
    (sum(1 - actual) OVER flagged)::BIGINT AS fp, tp / (tp + fp) AS precision,
    coalesce(tp / nullif(sum(actual) OVER (PARTITION BY {_CANDIDATE_KEY}), 0), 0) AS recall
FROM ({_VALIDATION_SCORES}) WINDOW flagged AS (PARTITION BY {_CANDIDATE_KEY} ORDER BY score DESC)"""

CANDIDATE_SUMMARIES = f"""
SELECT {_CANDIDATE_KEY}, count(*)::INT AS folds, avg(f1) AS f1_mean,
    CASE WHEN stddev_pop(f1) < 1e-12 THEN 0 ELSE stddev_pop(f1) END AS f1_std,
    avg(average_precision) AS average_precision_mean,
    CASE WHEN stddev_pop(average_precision) < 1e-12 THEN 0 ELSE stddev_pop(average_precision) END
        AS average_precision_std,
    row_number() OVER (PARTITION BY dataset, model ORDER BY round(avg(average_precision), 9) DESC, candidate) = 1
        AS is_best
FROM ({CLASSIFICATION_METRICS}) WHERE fold > 0 GROUP BY {_CANDIDATE_KEY}"""

BEST_F1_THRESHOLDS = f"""
WITH curve AS (
    SELECT *, 2 * tp / (tp + fp + max(tp) OVER (PARTITION BY {_CANDIDATE_KEY})) AS cv_f1 FROM ({PRECISION_RECALL_CURVE})),
best AS (
    SELECT * FROM curve QUALIFY row_number() OVER (PARTITION BY {_CANDIDATE_KEY} ORDER BY cv_f1 DESC, threshold DESC) = 1)
SELECT {_CANDIDATE_KEY}, threshold, cv_f1, CASE WHEN count(score) > 0 THEN {_f1_sql("score >= threshold")} END AS test_f1,
    CASE WHEN count(score) > 0 THEN {_f1_sql("score > 0.5")} END AS test_f1_default
FROM best LEFT JOIN ({_HELD_OUT_SCORES}) USING ({_CANDIDATE_KEY}) GROUP BY {_CANDIDATE_KEY}, threshold, cv_f1"""

LEAST_COST_THRESHOLDS = f"""
WITH priced AS MATERIALIZED (
    SELECT {_CANDIDATE_KEY}, score, actual, actual * coalesce({no_nan("amount")}, 0) AS loss
    FROM ({_VALIDATION_SCORES}) LEFT JOIN (
        SELECT 'fraud_data' AS dataset, row_id, purchase_value AS amount FROM shop_purchases
        UNION ALL SELECT 'creditcard', row_id, amount FROM card_payments) USING (dataset, row_id)),
options AS (
    SELECT {_CANDIDATE_KEY}, score AS threshold, count(*) OVER (PARTITION BY {_CANDIDATE_KEY} ORDER BY score DESC) AS alerts,
        coalesce(sum(actual) OVER below, 0) AS missed, 5 * alerts + coalesce(sum(loss) OVER below, 0) AS total_cost
    FROM priced WINDOW below AS (PARTITION BY {_CANDIDATE_KEY} ORDER BY score RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
    UNION ALL SELECT {_CANDIDATE_KEY}, NULL, 0, sum(actual), sum(loss) FROM priced GROUP BY {_CANDIDATE_KEY})
SELECT {_CANDIDATE_KEY}, threshold, alerts, missed::BIGINT AS missed_frauds, total_cost, default_cost
FROM options JOIN (
    SELECT {_CANDIDATE_KEY}, sum(CASE WHEN score > 0.5 THEN 5 ELSE loss END) AS default_cost FROM priced GROUP BY ALL
) USING ({_CANDIDATE_KEY})
QUALIFY row_number() OVER (PARTITION BY {_CANDIDATE_KEY} ORDER BY round(total_cost, 2), alerts) = 1"""

_SCORES_WITH_COUNTRY = f"""
SELECT * FROM ({_VALIDATION_SCORES}) JOIN ({ENRICHED_PURCHASES}) USING (row_id)
WHERE dataset = 'fraud_data' AND country IS NOT NULL"""

METRICS_BY_COUNTRY = f"""
SELECT * EXCLUDE (positive_support, negative_support)
FROM ({build_metrics_sql(_SCORES_WITH_COUNTRY, "model, candidate, country")})"""

PICKED_EXAMPLES = f"""
SELECT {_CANDIDATE_KEY}, example, score_id, row_id, actual, predicted AS prediction, score, is_fallback
FROM ({build_examples_sql(_HELD_OUT_SCORES, _CANDIDATE_KEY, "row_id, score_id")})"""

MODEL_COMPARISON = f"""
SELECT dataset, model, f1, average_precision, tn, fp, fn, tp, positive_support, negative_support,
    f1_mean, f1_std, average_precision_mean, average_precision_std,
    CASE WHEN count(*) OVER (PARTITION BY dataset, model) > 1 THEN candidate END AS best_candidate
FROM ({CANDIDATE_SUMMARIES}) LEFT JOIN (SELECT * FROM ({CLASSIFICATION_METRICS}) WHERE fold = 0) USING ({_CANDIDATE_KEY})
QUALIFY is_best"""
