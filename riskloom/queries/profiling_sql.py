"""DuckDB reference SQL for the exact ``profiling`` queries."""

from riskloom.queries.cleaning_sql import CLEAN_PURCHASES, no_nan
from riskloom.queries.geolocation_sql import ENRICHED_PURCHASES

CLASS_BALANCE = f"""
SELECT dataset, class, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM (SELECT 'fraud_data' AS dataset, class FROM ({CLEAN_PURCHASES})
      UNION ALL SELECT 'creditcard', class FROM card_payments)
WHERE class IS NOT NULL GROUP BY dataset, class"""

TOP_FRAUD_COUNTRIES = f"""
SELECT row_number() OVER (ORDER BY fraud_rate DESC, country)::INT AS rank, *
FROM (SELECT country, count(*) AS labelled, count(*) FILTER (class = 1) AS frauds, frauds / labelled AS fraud_rate
      FROM ({ENRICHED_PURCHASES}) WHERE country IS NOT NULL AND class IS NOT NULL GROUP BY country)
QUALIFY rank <= 10"""

FRAUD_RATE_BY_SEGMENT = f"""
SELECT dimension, segment, count(*) AS purchases, count(class) AS labelled, count(*) FILTER (class = 1) AS frauds,
    frauds / nullif(labelled, 0) AS fraud_rate
FROM (SELECT class, country, source, browser, sex, day_of_week, hour_of_day::TEXT AS hour_of_day,
             purchase_day::TEXT AS purchase_day FROM ({ENRICHED_PURCHASES}))
    UNPIVOT (segment FOR dimension IN (country, source, browser, sex, day_of_week, hour_of_day, purchase_day))
GROUP BY dimension, segment"""

SIGNUP_DELAY_MEDIAN = f"""
SELECT class, count(*) AS row_count, avg((time_since_signup_hours IS NULL)::INT) AS missing_share,
    median(time_since_signup_hours) AS median_hours
FROM ({CLEAN_PURCHASES}) WHERE class IS NOT NULL GROUP BY class"""

SIGNUP_DELAY_DENSITY = f"""
WITH delays AS MATERIALIZED (
    SELECT class, time_since_signup_hours AS x FROM ({CLEAN_PURCHASES}) WHERE class IS NOT NULL AND x IS NOT NULL),
spans AS (
    SELECT class, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) - 3 * h AS low, max(x) + 3 * h AS high
    FROM delays GROUP BY class HAVING min(x) < max(x)),
grid AS (
    SELECT class, h, point::INT AS point, low + (high - low) * point / 199 AS hours FROM spans, range(200) r(point)),
curve AS (
    SELECT class, point, hours, h, avg(exp(-pow((hours - x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS estimate
    FROM grid JOIN delays USING (class) GROUP BY class, point, hours, h)
SELECT class, point, hours, CASE WHEN estimate < 1e-15 THEN 0 ELSE estimate END AS density, h AS bandwidth FROM curve"""

CARD_AMOUNT_BOX_STATS = f"""
WITH amounts AS (SELECT class, amount FROM card_payments WHERE class IS NOT NULL AND {no_nan("amount")} IS NOT NULL),
boxes AS (
    SELECT class, quantile_cont(amount, 0.25) AS q1, median(amount) AS median, quantile_cont(amount, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 6) AS low, round(q3 + 1.5 * (q3 - q1), 6) AS high
    FROM amounts GROUP BY class)
SELECT class, count(*) AS row_count, q1, median, q3, least(min(amount) FILTER (amount >= low), q1) AS whisker_low,
    greatest(max(amount) FILTER (amount <= high), q3) AS whisker_high,
    count(*) FILTER (amount NOT BETWEEN low AND high) AS outliers
FROM amounts JOIN boxes USING (class) GROUP BY class, q1, median, q3"""
