"""Generate a copy of the sample tables with hot keys, many ties and boundary values."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import INPUT_TABLES

# Synthetic test values, deliberately unusual or malformed. The first value in each list is a hot key.
EDGE_CASE_VALUES = {
    "shop_purchases": {
        "user_id": [42, None, 0, -(2**63), 2**63 - 1],
        "signup_time": [
            "2024-01-01 00:00:00",
            None,
            "1969-12-31 23:59:59.5",
            "2024-02-30 00:00:00",
        ],
        "purchase_time": [
            "2024-03-01 12:00:00",
            None,
            "2024-03-02 12:00:00",
            "2024-03-01T23:45:00+11:45",
            "1582-10-10 00:00:00",
            "9999-12-31 23:59:59.999999",
        ],
        "purchase_value": [9.99, None, float("nan"), 0.0, -0.0, -3.5, 1e9],
        "device_id": ["KIOSK", None, "", " ", "kiosk", "😀", "￮"],
        "source": ["Ads", None, "", " ", "it's", 'a"b,c\nd', "NULL"],
        "browser": ["Glimmet", None, "", "back\\", "`.`"],
        "age": [30, None, -1, 10**6],
        "ip_address": [
            "240.0.0.1",
            None,
            "",
            "0.0.0.0",
            "255.255.255.255",
            "::",
            "4294967295.9",
        ],
        "class": [1, None],
    },
    "ip_ranges": {
        "lower_bound_ip_address": ["240.0.0.0", None, "0.0.0.1", "::1"],
        "country": ["Hotland", None, "", "Unknown", "😀", "￮"],
    },
    "card_payments": {
        "amount": [1.0, None, float("nan"), -2.0],
        "v1": [0.0, -0.0, None],
        "class": [0, None],
    },
    "score_log": {
        "row_id": [5_000_000_000, -1],
        "score": [0.5, None, float("nan"), 0.0, 1.0],
        "actual": [1, None],
    },
}


def write_edge_case_copy(source_dir, target_dir):
    rng = random.Random(8)
    for table_name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = table.to_pylist()[: 3_000 if table_name == "ip_ranges" else None]
        for row in rows:
            for column, (hot_key, *other_values) in EDGE_CASE_VALUES.get(
                table_name, {}
            ).items():
                row[column] = rng.choices(
                    [row[column], hot_key, rng.choice(other_values)], [6, 3, 1]
                )[0]
        if table_name == "shop_purchases":
            rows += [rows[5] | {"row_id": -i} for i in range(len(rows) // 2)]
        if table_name == "score_log":
            rows = list({row["score_id"]: row for row in rows}.values()) * 2
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{table_name}.parquet",
        )
