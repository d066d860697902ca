"""DuckDB reference SQL for the ``behaviour`` queries."""

from riskloom.queries.cleaning_sql import CLEAN_PURCHASES
from riskloom.queries.geolocation_sql import ENRICHED_PURCHASES

_TIMESTAMPED_PURCHASES = f"SELECT * FROM ({CLEAN_PURCHASES}) WHERE user_id IS NOT NULL AND purchase_time IS NOT NULL"

PURCHASE_GAPS = f"""
SELECT row_id, user_id, purchase_time, lag(row_id) OVER history AS previous_row_id,
    (epoch_us(purchase_time) - epoch_us(lag(purchase_time) OVER history)) / 1e6 AS gap_seconds,
    coalesce(gap_seconds < 86400, false) AS within_24h
FROM ({_TIMESTAMPED_PURCHASES}) WINDOW history AS (PARTITION BY user_id ORDER BY purchase_time, row_id)"""

USER_FEATURES = f"""
SELECT user_id, min(signup_time) AS signup_time, min(purchase_time) AS first_purchase,
    max(purchase_time) AS last_purchase, count(purchase_time) AS purchases, avg(purchase_value) AS avg_purchase_value,
    median(purchase_value) AS median_purchase_value, coalesce(sum(purchase_value), 0) AS total_purchase_value,
    avg(time_since_signup_hours) AS avg_time_since_signup_hours, avg((source = 'mobile')::INT) AS share_mobile,
    avg((source = 'ads')::INT) AS share_ads, avg((source = 'seo')::INT) AS share_seo,
    count(DISTINCT device_id) AS unique_devices, count(DISTINCT browser) AS unique_browsers,
    avg(hour_of_day) AS avg_hour,
    CASE WHEN purchases > 0 THEN greatest(max(purchase_day) - min(purchase_day), 1) END::INT AS active_days,
    purchases / active_days AS transactions_per_day, count(*) FILTER (within_24h) / count(*) AS velocity_24h
FROM ({CLEAN_PURCHASES}) LEFT JOIN (SELECT row_id, within_24h FROM ({PURCHASE_GAPS})) USING (row_id)
WHERE user_id IS NOT NULL GROUP BY user_id"""

VELOCITY_IN_ADDRESS_ORDER = f"""
SELECT user_id, count(*) FILTER (epoch_us(purchase_time) - epoch_us(previous) < 86400e6) / count(*) AS velocity_24h
FROM (SELECT *, lag(purchase_time) OVER (PARTITION BY user_id ORDER BY ip_int, row_id) AS previous
      FROM ({ENRICHED_PURCHASES}))
WHERE user_id IS NOT NULL GROUP BY user_id"""

PURCHASES_WITH_USER_FEATURES = f"""
SELECT row_id, user_id, purchase_value, class, purchases, avg_purchase_value, median_purchase_value, unique_devices,
    transactions_per_day, velocity_24h, purchase_value / nullif(median_purchase_value, 0) AS value_to_median
FROM ({CLEAN_PURCHASES}) LEFT JOIN ({USER_FEATURES}) USING (user_id)"""

USER_HISTORY_FEATURES = f"""
WITH timed AS MATERIALIZED ({_TIMESTAMPED_PURCHASES})
SELECT this.row_id, this.user_id, count(earlier.row_id) AS prior_purchases,
    avg(earlier.purchase_value) AS prior_avg_value, count(DISTINCT earlier.device_id) AS prior_devices,
    count(*) FILTER (earlier.purchase_time > this.purchase_time - INTERVAL 24 HOURS) AS purchases_24h,
    coalesce(sum(earlier.purchase_value) FILTER (earlier.purchase_time > this.purchase_time - INTERVAL 24 HOURS), 0)
        AS value_24h
FROM timed this LEFT JOIN timed earlier
    ON earlier.user_id = this.user_id AND earlier.purchase_time < this.purchase_time
GROUP BY ALL"""

LAST_FRAUD_ON_DEVICE = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_PURCHASES})
SELECT this.row_id, fraud.row_id AS fraud_row_id, fraud.user_id AS fraud_user_id,
    (epoch_us(this.purchase_time) - epoch_us(fraud.purchase_time)) / 3.6e9 AS hours_since_fraud
FROM cleaned this LEFT JOIN (SELECT * FROM cleaned WHERE class = 1) fraud
    ON fraud.device_id = this.device_id AND fraud.purchase_time < this.purchase_time
QUALIFY row_number() OVER (PARTITION BY this.row_id ORDER BY fraud.purchase_time DESC, fraud.row_id DESC) = 1"""

SHARED_DEVICE_PROFILE = f"""
SELECT device_id, count(DISTINCT user_id) AS users, count(*) AS purchases,
    count(DISTINCT nullif(country, 'Unknown')) AS countries, min(purchase_time) AS first_purchase,
    max(purchase_time) AS last_purchase, avg(time_since_signup_hours) AS avg_time_since_signup_hours,
    avg(class) AS fraud_rate
FROM ({ENRICHED_PURCHASES}) WHERE device_id IS NOT NULL GROUP BY device_id HAVING users >= 2"""

ACCOUNT_RINGS = f"""
WITH RECURSIVE cleaned AS MATERIALIZED (SELECT * FROM ({CLEAN_PURCHASES}) WHERE user_id IS NOT NULL),
used AS (SELECT DISTINCT user_id, device_id FROM cleaned WHERE device_id <> ''),
links AS MATERIALIZED (SELECT DISTINCT a.user_id, b.user_id AS other FROM used a JOIN used b USING (device_id)),
reached(origin, user_id) AS (
    SELECT user_id, user_id FROM cleaned
    UNION SELECT origin, other FROM reached JOIN links USING (user_id) WHERE other > origin),
members AS (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id)
SELECT * FROM members JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(*) AS ring_purchases,
        count(*) FILTER (class = 1) AS ring_frauds
    FROM cleaned JOIN members USING (user_id) GROUP BY ring_id) USING (ring_id)"""
