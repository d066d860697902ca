"""DuckDB reference SQL for the data profile produced by ``jobs.prepare_and_profile``."""

from riskloom.queries.geolocation_sql import ENRICHED_PURCHASES
from riskloom.queries.profiling_sql import (
    CLASS_BALANCE,
    SIGNUP_DELAY_MEDIAN,
    TOP_FRAUD_COUNTRIES,
)

DATA_PROFILE = f"""
WITH enriched AS MATERIALIZED ({ENRICHED_PURCHASES})
SELECT 'fraud_shape' AS metric, 'rows' AS item, count(*)::DOUBLE AS value FROM enriched
UNION ALL SELECT 'credit_shape', 'rows', count(*) FROM card_payments
UNION ALL SELECT 'user_features_shape', 'rows', count(DISTINCT user_id) FROM enriched
UNION ALL VALUES ('fraud_shape', 'columns', 19), ('credit_shape', 'columns', 31), ('user_features_shape', 'columns', 18)
UNION ALL SELECT 'time_since_signup_missing_share', 'all', avg((time_since_signup_hours IS NULL)::INT) FROM enriched
UNION ALL SELECT 'median_time_since_signup_by_class', class::TEXT, median_hours FROM ({SIGNUP_DELAY_MEDIAN})
UNION ALL SELECT CASE dataset WHEN 'fraud_data' THEN 'fraud' ELSE 'credit' END || '_class_distribution', class::TEXT,
    share FROM ({CLASS_BALANCE})
UNION ALL SELECT 'smote_distribution', class::TEXT, 1 / count(*) OVER () FROM enriched
    WHERE class + time_since_signup_hours + hour_of_day + purchase_value IS NOT NULL GROUP BY class
UNION ALL SELECT 'top_countries_by_fraud_rate', country, fraud_rate FROM ({TOP_FRAUD_COUNTRIES}) WHERE rank <= 5"""
