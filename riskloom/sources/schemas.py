"""Schemas for the input tables and the intermediate tables shared between jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME, _DATE = TimestampType(), DateType()


def _schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from ``base``, with ``columns`` overriding existing types or appending new fields."""
    column_types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


SHOP_PURCHASES = _schema(
    row_id=_LONG,
    user_id=_LONG,
    signup_time=_TEXT,
    purchase_time=_TEXT,
    purchase_value=_DOUBLE,
    device_id=_TEXT,
    source=_TEXT,
    browser=_TEXT,
    sex=_TEXT,
    age=_LONG,
    ip_address=_TEXT,
).add("class", _INT)

IP_RANGES = _schema(
    lower_bound_ip_address=_TEXT, upper_bound_ip_address=_TEXT, country=_TEXT
)

CARD_MEASURES = ("time_seconds", *(f"v{number}" for number in range(1, 29)), "amount")
CARD_PAYMENTS = _schema(row_id=_LONG, **dict.fromkeys(CARD_MEASURES, _DOUBLE)).add(
    "class", _INT
)

PURCHASE_CSV_LINES = _schema(
    line_id=_LONG, file_name=_TEXT, line_no=_INT, line_text=_TEXT
)

SCORE_LOG = _schema(
    score_id=_LONG,
    dataset=_TEXT,
    model=_TEXT,
    candidate=_INT,
    fold=_INT,
    row_id=_LONG,
    actual=_INT,
    score=_DOUBLE,
)

LABEL_TIMES = _schema(row_id=_LONG, known_at=_TEXT)

MODEL_FEATURES = _schema(
    feature_id=_LONG,
    dataset=_TEXT,
    feature=_TEXT,
    kind=_TEXT,
    input_column=_TEXT,
    category=_TEXT,
    center=_DOUBLE,
    spread=_DOUBLE,
    if_missing=_DOUBLE,
    coefficient=_DOUBLE,
)

FOREST_NODES = _schema(
    node_id=_LONG,
    dataset=_TEXT,
    tree_id=_LONG,
    depth=_INT,
    feature_id=_LONG,
    threshold=_DOUBLE,
    left_id=_LONG,
    right_id=_LONG,
    legit_weight=_DOUBLE,
    fraud_weight=_DOUBLE,
)

INPUT_TABLES = {
    "shop_purchases": SHOP_PURCHASES,
    "ip_ranges": IP_RANGES,
    "card_payments": CARD_PAYMENTS,
    "purchase_csv_lines": PURCHASE_CSV_LINES,
    "score_log": SCORE_LOG,
    "label_times": LABEL_TIMES,
    "model_features": MODEL_FEATURES,
    "forest_nodes": FOREST_NODES,
}

CLEAN_PURCHASES = _schema(
    SHOP_PURCHASES,
    signup_time=_TIME,
    purchase_time=_TIME,
    time_since_signup_hours=_DOUBLE,
    hour_of_day=_INT,
    day_of_week=_TEXT,
    purchase_day=_DATE,
)

ENRICHED_PURCHASES = _schema(
    CLEAN_PURCHASES,
    ip_int=_LONG,
    lower_bound_ip_int=_LONG,
    upper_bound_ip_int=_LONG,
    country=_TEXT,
)

USER_FEATURES = _schema(
    user_id=_LONG,
    signup_time=_TIME,
    first_purchase=_TIME,
    last_purchase=_TIME,
    purchases=_LONG,
    avg_purchase_value=_DOUBLE,
    median_purchase_value=_DOUBLE,
    total_purchase_value=_DOUBLE,
    avg_time_since_signup_hours=_DOUBLE,
    share_mobile=_DOUBLE,
    share_ads=_DOUBLE,
    share_seo=_DOUBLE,
    unique_devices=_LONG,
    unique_browsers=_LONG,
    avg_hour=_DOUBLE,
    active_days=_INT,
    transactions_per_day=_DOUBLE,
    velocity_24h=_DOUBLE,
)
