"""DuckDB reference SQL for the ``scoring`` queries."""

from riskloom.datasets import CARDS, PURCHASES, Dataset
from riskloom.queries.cleaning_sql import no_nan
from riskloom.queries.evaluation_sql import build_examples_sql
from riskloom.queries.geolocation_sql import ENRICHED_PURCHASES


def _unpivot_inputs_sql(table: str, dataset: Dataset) -> str:
    projections = [
        f"'{name}' AS input_column, ({no_nan(name)})::DOUBLE AS x, NULL AS level"
        for name in dataset.numeric
    ]
    projections += [
        f"'{name}', NULL, nullif({name}, '')" for name in dataset.categorical
    ]
    id_columns = f"'{dataset.name}' AS dataset, row_id, class"
    return " UNION ALL ".join(
        f"SELECT {id_columns}, {projection} FROM {table}" for projection in projections
    )


_WITH_ENCODED_ROWS = f"""
WITH RECURSIVE enriched AS MATERIALIZED ({ENRICHED_PURCHASES}),
encoded AS MATERIALIZED (
    SELECT dataset, row_id, class, feature_id, feature, coefficient,
        coalesce(CASE kind WHEN 'numeric' THEN (x - center) / spread ELSE (level = category)::DOUBLE END, if_missing)
            AS feature_value
    FROM ({_unpivot_inputs_sql("enriched", PURCHASES)} UNION ALL {_unpivot_inputs_sql("card_payments", CARDS)})
        JOIN model_features USING (dataset, input_column))"""

LOGISTIC_SCORES = f"""{_WITH_ENCODED_ROWS}
SELECT dataset, row_id, class, 1 / (1 + exp(-(z + coefficient))) AS probability,
    (z + coefficient > 0)::INT AS prediction
FROM (SELECT dataset, row_id, class, sum(coefficient * feature_value) AS z FROM encoded GROUP BY ALL)
    JOIN (SELECT * FROM model_features WHERE kind = 'intercept') USING (dataset)"""

_WITH_PATHS = f"""{_WITH_ENCODED_ROWS},
nodes AS MATERIALIZED (
    SELECT *, feature_id + threshold + left_id + right_id IS NULL AS is_leaf,
        fraud_weight / (legit_weight + fraud_weight) AS fraud_share,
        count(DISTINCT tree_id) OVER (PARTITION BY dataset) AS trees
    FROM forest_nodes),
visits(dataset, row_id, class, tree_id, node_id, parent_id) AS MATERIALIZED (
    SELECT dataset, row_id, class, tree_id, node_id, NULL::BIGINT
    FROM (SELECT DISTINCT dataset, row_id, class FROM encoded) JOIN nodes USING (dataset) WHERE depth = 0
    UNION ALL
    SELECT v.dataset, v.row_id, v.class, v.tree_id,
        CASE WHEN feature_value <= threshold THEN left_id ELSE right_id END, v.node_id
    FROM visits v JOIN nodes n ON n.node_id = v.node_id AND NOT is_leaf
        JOIN encoded e ON e.row_id = v.row_id AND e.feature_id = n.feature_id),
endings AS MATERIALIZED (
    SELECT v.dataset, row_id, class, v.tree_id, fraud_share FROM visits v JOIN nodes USING (node_id) WHERE is_leaf),
scores AS (
    SELECT dataset, row_id, class, avg(fraud_share) AS probability, (round(probability, 9) > 0.5)::INT AS prediction
    FROM endings GROUP BY dataset, row_id, class),
expectations AS MATERIALIZED (
    SELECT node_id, dataset, tree_id, coalesce(passing, 0) AS background_rows,
        CASE WHEN is_leaf THEN fraud_share ELSE coalesce(outcome, 0) END AS expected_value,
        avg(CASE WHEN depth = 0 THEN expected_value END) OVER (PARTITION BY dataset) AS base_value
    FROM nodes LEFT JOIN (
        SELECT node_id, count(*) AS passing, favg(fraud_share) AS outcome
        FROM visits JOIN endings USING (dataset, row_id, tree_id) GROUP BY node_id) USING (node_id)),
credits AS (
    SELECT row_id, feature_id, sum((child.expected_value - parent.expected_value) / trees) AS credit
    FROM visits JOIN expectations child USING (node_id) JOIN expectations parent ON parent.node_id = parent_id
        JOIN nodes ON nodes.node_id = parent_id
    GROUP BY row_id, feature_id),
explained AS MATERIALIZED (
    SELECT dataset, row_id, feature_id, feature, feature_value, credit IS NOT NULL AS on_path,
        CASE WHEN abs(credit) >= 1e-12 THEN credit ELSE 0 END AS attribution,
        row_number() OVER (PARTITION BY dataset, row_id ORDER BY round(abs(attribution), 9) DESC, feature_id)::INT
            AS rank
    FROM encoded LEFT JOIN credits USING (row_id, feature_id)),
magnitudes AS (
    SELECT dataset, feature_id, feature, avg(abs(attribution)) AS mean_abs_attribution,
        row_number() OVER (PARTITION BY dataset ORDER BY round(avg(abs(attribution)), 9) DESC, feature_id)::INT
            AS attribution_rank
    FROM explained GROUP BY dataset, feature_id, feature)"""

FOREST_SCORES = f"{_WITH_PATHS} SELECT * FROM scores"

NODE_EXPECTATIONS = f"{_WITH_PATHS} SELECT * FROM expectations"

PATH_ATTRIBUTIONS = f"""{_WITH_PATHS}
SELECT dataset, row_id, feature, feature_value, attribution FROM explained WHERE on_path"""

IMPORTANCE_COMPARISON = f"""{_WITH_PATHS},
impure AS (SELECT *, 2 * legit_weight * fraud_share AS impurity FROM nodes),
gains AS (
    SELECT n.dataset, n.tree_id, n.feature_id, n.impurity - l.impurity - r.impurity AS gain,
        sum(gain) OVER (PARTITION BY n.dataset, n.tree_id) AS total
    FROM impure n JOIN impure l ON l.node_id = n.left_id JOIN impure r ON r.node_id = n.right_id
    WHERE NOT n.is_leaf QUALIFY total > 0),
gini AS (
    SELECT feature_id, sum(gain / total / counted) AS importance
    FROM (SELECT *, count(DISTINCT tree_id) OVER (PARTITION BY dataset) AS counted FROM gains) GROUP BY feature_id)
SELECT dataset, feature, coalesce(importance, 0) AS gini_importance, mean_abs_attribution,
    row_number() OVER (PARTITION BY dataset ORDER BY round(gini_importance, 9) DESC, feature_id)::INT AS gini_rank,
    attribution_rank
FROM magnitudes LEFT JOIN gini USING (feature_id) QUALIFY least(gini_rank, attribution_rank) <= 10"""

TOP_CONTRIBUTORS = f"""{_WITH_PATHS}
SELECT row_id, rank, feature, feature_value, attribution FROM explained WHERE dataset = 'fraud_data' AND rank <= 5"""

ATTRIBUTION_DISTRIBUTION = f"""{_WITH_PATHS}
SELECT row_id, attribution_rank AS feature_rank, feature, feature_value, attribution
FROM explained JOIN magnitudes USING (dataset, feature_id, feature)
WHERE dataset = 'creditcard' AND attribution_rank <= 20"""

FORCE_BREAKDOWN = f"""{_WITH_PATHS}
SELECT dataset, row_id, row_number() OVER steps::INT AS step, feature, feature_value, attribution,
    base_value + sum(attribution) OVER steps - attribution AS value_before,
    base_value + sum(attribution) OVER steps AS value_after
FROM explained JOIN scores USING (dataset, row_id)
    JOIN (SELECT DISTINCT dataset, base_value FROM expectations) USING (dataset)
WHERE prediction = 1 AND attribution <> 0 WINDOW steps AS (PARTITION BY dataset, row_id ORDER BY rank)"""

_LABELLED_SCORES = "SELECT *, class AS actual, round(probability, 9) AS score FROM scores WHERE class IS NOT NULL"

EXPLAINED_EXAMPLES = f"""{_WITH_PATHS}
SELECT dataset, example, rank, row_id, actual, prediction, probability, is_fallback, feature, feature_value, attribution
FROM ({build_examples_sql(_LABELLED_SCORES, "dataset", "row_id")}) JOIN explained USING (dataset, row_id) WHERE rank <= 5"""

MONTHLY_DRIFT = f"""{_WITH_PATHS},
cells AS MATERIALIZED (
    SELECT strftime(purchase_day, '%Y-%m') AS month, month = min(month) OVER () AS in_baseline,
        input_column AS variable, x, level
    FROM ({_unpivot_inputs_sql("enriched", PURCHASES)} UNION ALL
        SELECT dataset, row_id, class, 'probability', round(probability, 9), NULL FROM scores)
        JOIN enriched USING (row_id)
    WHERE dataset = 'fraud_data' AND purchase_day IS NOT NULL),
baseline AS (SELECT variable, list(x ORDER BY x) AS xs FROM cells WHERE in_baseline AND x IS NOT NULL GROUP BY ALL),
cuts AS (SELECT variable, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM baseline),
shares AS (
    SELECT *, sum(n) OVER (PARTITION BY month, variable) AS total, n / total AS share FROM (
        SELECT month, in_baseline, variable, count(*) AS n,
            CASE WHEN x IS NULL THEN coalesce(level, '')
                ELSE coalesce(len([cut FOR cut IN cuts IF cut < x]), 0)::TEXT END AS bin
        FROM cells LEFT JOIN cuts USING (variable) GROUP BY ALL)),
pairs AS (
    SELECT month, variable, bin, total, coalesce(share, 0) AS own, usual,
        greatest(own, 1e-4) AS p, greatest(coalesce(usual, 0), 1e-4) AS q
    FROM (SELECT DISTINCT month, variable FROM shares WHERE NOT in_baseline)
        JOIN (SELECT variable, bin, max(share) FILTER (in_baseline) AS usual FROM shares GROUP BY ALL) USING (variable)
        LEFT JOIN shares USING (month, variable, bin))
SELECT month, variable, max(total)::BIGINT AS purchases, sum(own * (bin = '')::INT) AS missing_share,
    sum(own * (usual IS NULL)::INT) AS unseen_share, sum((p - q) * ln(p / q)) AS psi
FROM pairs GROUP BY month, variable"""
