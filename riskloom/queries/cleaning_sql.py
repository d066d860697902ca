"""DuckDB reference SQL for the ``cleaning`` queries. Timestamps are in UTC."""

from riskloom.sources.schemas import CARD_MEASURES, INPUT_TABLES

IPV4_PATTERN = (
    r"((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
CSV_NULL_VALUES = "('', 'NA', 'N/A', 'NaN', 'null', 'NULL', 'None')"


def no_nan(column: str) -> str:
    """Build SQL that replaces NaN with NULL.

    Compares as text, because DuckDB evaluates ``isnan`` from Parquet statistics, which exclude NaN.
    """
    return f"CASE WHEN {column}::TEXT NOT LIKE '%nan' THEN {column} END"


def _parse_timestamp_sql(column: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    offset_minutes = rf"""CASE WHEN regexp_matches({column}, '[+-]\d\d:\d\d$')
        THEN try_cast({column}[-6] || '1' AS INT) * (try_cast({column}[-5:-4] AS INT) * 60 + try_cast({column}[-2:] AS INT))
        ELSE 0 END"""
    return rf"""CASE WHEN regexp_full_match({column}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)?') AND {column} NOT LIKE '0000%'
        THEN try_cast(regexp_extract({column}, '^{datetime_pattern}') AS TIMESTAMP) - to_minutes({offset_minutes}) END"""


def _normalise_text_sql(column: str) -> str:
    whitespace_pattern = r"[\pZ\t-\r\x{85}]+"
    return f"lower(regexp_replace({column}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g'))"


PARSED_PURCHASES = f"""
SELECT * REPLACE (
    {_parse_timestamp_sql("signup_time")} AS signup_time,
    {_parse_timestamp_sql("purchase_time")} AS purchase_time,
    {no_nan("purchase_value")} AS purchase_value)
FROM shop_purchases"""

_DEDUP_COLUMNS = ", ".join(
    name for name in INPUT_TABLES["shop_purchases"].names if name != "row_id"
)

CLEAN_PURCHASES = f"""
SELECT row_id, user_id, signup_time, purchase_time, purchase_value, lower(device_id) AS device_id,
    {_normalise_text_sql("source")} AS source, {_normalise_text_sql("browser")} AS browser, {_normalise_text_sql("sex")} AS sex, age, ip_address, class,
    (epoch_us(purchase_time) - epoch_us(signup_time)) / 3.6e9 AS time_since_signup_hours,
    hour(purchase_time)::INT AS hour_of_day, dayname(purchase_time) AS day_of_week, purchase_time::DATE AS purchase_day
FROM (SELECT min(row_id) AS row_id, {_DEDUP_COLUMNS} FROM ({PARSED_PURCHASES}) GROUP BY ALL)"""

REPEATED_ROW_GROUPS = f"""
SELECT 'fraud_data' AS dataset, min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies, class
FROM ({PARSED_PURCHASES}) GROUP BY {_DEDUP_COLUMNS} HAVING count(*) > 1
UNION ALL
SELECT 'creditcard', min(row_id), max(row_id), count(*), class
FROM card_payments GROUP BY {", ".join(map(no_nan, CARD_MEASURES))}, class HAVING count(*) > 1"""

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        {len(set(INPUT_TABLES[table].names) - {"row_id"})} AS column_count,
        count(*) - count({no_nan(field.name) if field.dataType.typeName() == "double" else field.name}) AS missing,
        missing / nullif(row_count, 0) AS missing_share
    FROM {table}"""
    for table in ("shop_purchases", "ip_ranges", "card_payments")
    for field in INPUT_TABLES[table]
    if field.name != "row_id"
)

PURCHASE_QUALITY_FINDINGS = f"""
WITH parsed AS (SELECT *, min(row_id) OVER (PARTITION BY {_DEDUP_COLUMNS}) AS kept FROM ({PARSED_PURCHASES}))
SELECT row_id, finding, bad_text, kept_row_id
FROM shop_purchases raw JOIN parsed USING (row_id), LATERAL (VALUES
    ('unreadable_signup_time', raw.signup_time IS NOT NULL AND parsed.signup_time IS NULL, raw.signup_time, NULL),
    ('unreadable_purchase_time', raw.purchase_time IS NOT NULL AND parsed.purchase_time IS NULL,
        raw.purchase_time, NULL),
    ('purchase_before_signup', parsed.purchase_time < parsed.signup_time, NULL, NULL),
    ('unreadable_address', NOT regexp_full_match(raw.ip_address, '{IPV4_PATTERN}'), raw.ip_address, NULL),
    ('missing_user', raw.user_id IS NULL, NULL, NULL),
    ('missing_label', raw.class IS NULL, NULL, NULL),
    ('repeat', raw.row_id > kept, NULL, kept)) checks(finding, applies, bad_text, kept_row_id)
WHERE applies"""

SPLIT_CSV_LINES = f"""
SELECT file_name, line_no, line_text,
    CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
FROM purchase_csv_lines"""

CSV_COLUMN_TYPES = rf"""
WITH lines AS ({SPLIT_CSV_LINES}),
header AS (
    SELECT file_name, line_text, len(fields) AS width, unnest(fields) AS column_name,
        generate_subscripts(fields, 1)::INT AS column_position
    FROM lines WHERE line_no = 1),
cells AS (
    SELECT header.file_name, column_position, column_name, lines.fields[column_position] AS cell
    FROM header LEFT JOIN lines ON lines.file_name = header.file_name AND len(lines.fields) = width
        AND lines.line_text NOT IN ('', header.line_text))
SELECT file_name, column_position, column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
         WHEN bool_or(cell NOT IN {CSV_NULL_VALUES} AND NOT regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'string'
         WHEN bool_and(regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
         ELSE 'double' END AS inferred_type,
    count(cell) AS records, count(*) FILTER (cell IN {CSV_NULL_VALUES}) AS missing
FROM cells GROUP BY file_name, column_position, column_name"""
