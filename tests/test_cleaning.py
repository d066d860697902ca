from datetime import date

from pyspark.sql import functions as F

from riskloom.operators import cleaning
from riskloom.runtime import create_small_dataframe
from tests.support import column, make_raw_purchases, collect_records

NAN = float("nan")

NEAR_DUPLICATES = [
    {},
    {"purchase_time": "2024-01-02T04:00:00-08:00"},
    {"source": "seo"},
    {"purchase_value": NAN},
    {"purchase_value": None},
    {"purchase_value": 0.0},
    {"purchase_value": -0.0},
    {"signup_time": "pending"},
    {"signup_time": None},
    {"source": None, "browser": ""},
    {"source": "", "browser": None},
]


def test_deduplicates_after_parsing_and_before_normalising(spark):
    cleaned_df = cleaning.clean_purchases(make_raw_purchases(spark, NEAR_DUPLICATES))
    assert column(cleaned_df, "row_id") == [1, 3, 4, 6, 8, 10, 11]


def test_fingerprints_match_only_for_duplicates(spark):
    parsed_df = cleaning.parse_purchases(make_raw_purchases(spark, NEAR_DUPLICATES))
    deduplicated_df = parsed_df.groupBy(cleaning.fingerprint(parsed_df.schema)).agg(
        F.min("row_id").alias("row_id")
    )
    assert column(deduplicated_df, "row_id") == [1, 3, 4, 6, 8, 10, 11]


def test_cleaning_derives_features_and_preserves_extra_columns(spark):
    raw_df = make_raw_purchases(
        spark,
        [{"signup_time": "2024-01-02 13:30:00", "device_id": " AB ", "sex": "\tF"}],
    )
    (row,) = collect_records(
        cleaning.clean_purchases(raw_df.withColumn("coupon", F.lit("X")))
    )
    assert (row["device_id"], row["sex"], row["coupon"]) == (" ab ", "f", "X")
    assert (row["time_since_signup_hours"], row["hour_of_day"]) == (-1.5, 12)
    assert (row["day_of_week"], row["purchase_day"]) == ("Tuesday", date(2024, 1, 2))


def test_drop_incomplete_removes_rows_with_null_nan_or_empty_values(spark):
    rows = [(1, 1.0, "a"), (2, NAN, "a"), (3, None, "a"), (4, 1.0, ""), (5, 0.0, " ")]
    df = create_small_dataframe(spark, rows, "row_id int, number double, text string")
    assert column(cleaning.drop_incomplete(df), "row_id") == [1, 5]
    assert column(cleaning.drop_incomplete(df, ["text"]), "row_id") == [1, 2, 3, 5]


def test_reports_multiple_quality_findings_per_row(spark, either_limits):
    # Synthetic purchases, deliberately corrupted.
    malformed = {"purchase_time": "########", "ip_address": "hidden", "user_id": None}
    before_signup = {
        "purchase_time": "2023-01-01 00:00:00",
        "ip_address": None,
        "class": None,
    }
    findings_df = cleaning.quality_findings(
        make_raw_purchases(spark, [malformed, before_signup] + [{}] * 100)
    )
    actual = collect_records(
        findings_df.select("row_id", "finding", "bad_text", "kept_row_id"),
        "row_id",
        "finding",
    )
    assert [tuple(row.values()) for row in actual] == [
        (1, "missing_user", None, None),
        (1, "unreadable_address", "hidden", None),
        (1, "unreadable_purchase_time", "########", None),
        (2, "missing_label", None, None),
        (2, "purchase_before_signup", None, None),
        *((row_id, "repeat", None, 3) for row_id in range(4, 103)),
    ]
