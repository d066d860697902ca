"""Helpers for building small inputs and comparing results."""

from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa

from riskloom.runtime import create_small_dataframe
from riskloom.sources.schemas import INPUT_TABLES, IP_RANGES, SHOP_PURCHASES

# Synthetic baseline purchase; tests override individual columns.
DEFAULT_PURCHASE = {
    "user_id": 1,
    "signup_time": "2024-01-01 00:00:00",
    "purchase_time": "2024-01-02 12:00:00",
    "purchase_value": 10.0,
    "device_id": "DEVICE",
    "source": "SEO",
    "browser": "Glimmet",
    "sex": "F",
    "age": 30,
    "ip_address": "10.0.0.1",
    "class": 0,
}


def make_raw_purchases(spark, overrides):
    """Build one raw purchase per dict of DEFAULT_PURCHASE overrides, with row IDs starting at 1."""
    rows = [
        {"row_id": row_id, **DEFAULT_PURCHASE, **override}
        for row_id, override in enumerate(overrides, start=1)
    ]
    return create_small_dataframe(
        spark,
        [[row[name] for name in SHOP_PURCHASES.names] for row in rows],
        SHOP_PURCHASES,
    )


def make_ip_ranges(spark, ranges):
    return create_small_dataframe(spark, ranges, IP_RANGES)


def collect_records(df, *order):
    """Collect the rows as dicts, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order]) if order else table
    ).to_pylist()


def column(df, name, order="row_id"):
    return [record[name] for record in collect_records(df, order)]


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a relative tolerance."""
    actual, expected = (
        _normalise_for_comparison(table) for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=tolerance, atol=1e-13, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                f"{name} differs: {next(pair for pair in pairs if pair[0][name] != pair[1][name])}"
            )


def _normalise_for_comparison(data):
    table = data if isinstance(data, pa.Table) else data.toArrow()
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.schema.names, dtypes)))
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def fail(*_, **__):
    raise OSError("stopped for the test")
