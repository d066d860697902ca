"""DuckDB reference SQL for the ``encoding`` queries."""

from riskloom.datasets import CARDS, PURCHASES, Dataset
from riskloom.queries.cleaning_sql import CLEAN_PURCHASES, no_nan
from riskloom.queries.geolocation_sql import ENRICHED_PURCHASES


def _training_set_sql(table: str, dataset: Dataset) -> str:
    not_missing_conditions = [f"{no_nan(name)} IS NOT NULL" for name in dataset.numeric]
    not_missing_conditions += [f"{name} <> ''" for name in dataset.categorical]
    return f"""
    SELECT row_id, {", ".join(dataset.inputs)}, class,
        count(*) OVER () / (count(DISTINCT class) OVER () * count(*) OVER (PARTITION BY class)) AS weight
    FROM {table} WHERE class IS NOT NULL AND {" AND ".join(not_missing_conditions)}"""


def _unpivot_numeric_sql(table: str, dataset: Dataset) -> str:
    return " UNION ALL ".join(
        f"SELECT row_id, {index} AS place, '{name}' AS input, ({no_nan(name)})::DOUBLE AS x FROM {table}"
        for index, name in enumerate(dataset.numeric)
    )


def _levels(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT row_id, {index} AS place, '{name}' AS input, {name} AS level FROM {table}"
        for index, name in enumerate(columns)
    )


def _scaler_stats_sql(dataset: Dataset) -> str:
    return f"""
    SELECT place AS feature_index, 'numeric__' || input AS feature, input, median(x) AS median, favg(x) AS center,
        CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS spread
    FROM ({_unpivot_numeric_sql("training", dataset)}) GROUP BY place, input"""


def _standardise_sql(table: str, dataset: Dataset) -> str:
    return f"""
    SELECT row_id, feature_index, feature, (coalesce(x, median) - center) / spread AS value
    FROM ({_unpivot_numeric_sql(table, dataset)}) JOIN scales USING (input)"""


PURCHASE_TRAINING_SET = _training_set_sql(f"({ENRICHED_PURCHASES})", PURCHASES)
CARD_TRAINING_SET = _training_set_sql("card_payments", CARDS)

PURCHASE_INDICATORS = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_PURCHASES})
SELECT row_id, dense_rank() OVER (ORDER BY place, level) - 1 AS feature_index, input || '_' || level AS feature
FROM (SELECT * FROM ({_levels("cleaned", ("source", "device_id", "browser"))})
      QUALIFY level > min(level) OVER (PARTITION BY place))"""

_WITH_PURCHASE_ENCODER = f"""
WITH enriched AS MATERIALIZED ({ENRICHED_PURCHASES}),
training AS MATERIALIZED ({_training_set_sql("enriched", PURCHASES)}),
scales AS ({_scaler_stats_sql(PURCHASES)}),
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY place, level) + {len(PURCHASES.numeric) - 1})::INT AS feature_index,
        'categorical__' || input || '_' || level AS feature, input, level, count(*) AS level_rows,
        row_number() OVER (PARTITION BY input ORDER BY count(*) DESC, level) = 1 AS is_mode
    FROM ({_levels("training", PURCHASES.categorical)}) GROUP BY place, input, level),
modes AS (SELECT input, level AS commonest FROM vocabulary WHERE is_mode)"""

PURCHASE_ENCODER = f"""{_WITH_PURCHASE_ENCODER}
SELECT * EXCLUDE (input) FROM scales UNION ALL BY NAME SELECT * EXCLUDE (input, level) FROM vocabulary"""

_NULLABLE_INPUT_EXPRS = {name: f"{name}::DOUBLE" for name in PURCHASES.numeric} | {
    name: f"nullif({name}, '')" for name in PURCHASES.categorical
}
_FILL_VALUE_SOURCES = dict.fromkeys(
    PURCHASES.numeric, "median FROM scales"
) | dict.fromkeys(PURCHASES.categorical, "commonest FROM modes")
_IMPUTE_EXPRS = [
    f"coalesce({_NULLABLE_INPUT_EXPRS[name]}, (SELECT {_FILL_VALUE_SOURCES[name]} WHERE input = '{name}')) AS {name}"
    for name in _FILL_VALUE_SOURCES
]

IMPUTED_PURCHASES = f"""{_WITH_PURCHASE_ENCODER}
SELECT row_id, {", ".join(_IMPUTE_EXPRS)}, {" + ".join(f"({expr} IS NULL)::INT" for expr in _NULLABLE_INPUT_EXPRS.values())} AS filled
FROM enriched"""

ENCODED_PURCHASES = f"""{_WITH_PURCHASE_ENCODER}
{_standardise_sql("enriched", PURCHASES)}
UNION ALL
SELECT row_id, feature_index, feature, 1
FROM (SELECT row_id, input, coalesce(nullif(level, ''), commonest) AS level
      FROM ({_levels("enriched", PURCHASES.categorical)}) JOIN modes USING (input))
    JOIN vocabulary USING (input, level)"""

ENCODED_CARDS = f"""
WITH training AS MATERIALIZED ({CARD_TRAINING_SET}), scales AS ({_scaler_stats_sql(CARDS)})
{_standardise_sql("card_payments", CARDS)}"""
