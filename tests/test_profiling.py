import numpy as np
import pytest

from riskloom.operators import profiling
from riskloom.queries import profiling as queries
from riskloom.queries.cleaning_sql import CLEAN_PURCHASES
from riskloom.queries.geolocation_sql import ENRICHED_PURCHASES
from riskloom.runtime import create_small_dataframe
from tests.support import column, collect_records, run_sql


def make_values_by_class(spark, values_by_class):
    pairs = [
        (label, value) for label, values in values_by_class.items() for value in values
    ]
    return create_small_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "row_id int, class int, value double",
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    box_stats, outliers = profiling.compute_box_plot_stats(
        make_values_by_class(spark, {0: [1, 2, 3, 10, None, float("nan")], None: [5]}),
        "value",
    )
    assert [tuple(row.values()) for row in collect_records(box_stats)] == [
        (0, 4, 1.75, 2.5, 4.75, 1.0, 4.75, 1)
    ]
    assert column(outliers, "value") == [10]


def test_density_matches_exact_gaussian_kde(spark):
    values = np.append(np.random.default_rng(6).normal(size=3_000), 500.0)
    df = make_values_by_class(spark, {0: values.tolist(), 1: [7.0, 7.0, None]})
    curve = collect_records(profiling.estimate_density_by_class(df, "value"), "point")

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    density = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert {row["class"] for row in curve} == {0}
    np.testing.assert_allclose(
        [row["density"] for row in curve],
        np.where(density < 1e-15, 0, density),
        rtol=1e-9,
    )


def test_median_by_class_includes_class_with_only_nulls(spark):
    actual = collect_records(
        profiling.compute_median_by_class(
            make_values_by_class(spark, {0: [1, None, 4], 1: [None]}), "value"
        ),
        "class",
    )
    assert [tuple(row.values()) for row in actual] == [
        (0, 3, 1 / 3, 2.5),
        (1, 1, 1.0, None),
    ]


def test_empty_table_profile_reports_counts_without_ratios(spark):
    empty_df = make_values_by_class(spark, {})
    assert [
        tuple(row.values())[1:]
        for row in collect_records(profiling.count_missing_values(empty_df))
    ] == [(0, 3, 0, None)] * 3
    assert profiling.compute_class_balance(empty_df).count() == 0


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_tables):
    estimates = collect_records(queries.approx_class_quantiles(spark, medium_tables))
    assert len(estimates) == 3 * 2 * len(queries.PERCENTILES)
    purchases, cards = (
        run_sql(sql, medium_tables).to_pandas()
        for sql in (CLEAN_PURCHASES, "FROM card_payments")
    )
    for row in estimates:
        table = cards if row["measure"] == "amount" else purchases
        values = table[table["class"] == row["class"]][row["measure"]].dropna()
        assert len(values) == row["row_count"]
        assert (values < row["estimate"]).sum() <= (
            row["percentile"] / 100 + 0.001
        ) * len(values) + 1
        assert (values <= row["estimate"]).sum() >= (
            row["percentile"] / 100 - 0.001
        ) * len(values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, medium_tables):
    exact_counts = run_sql(
        f"""SELECT country, period, count(*) AS purchases, count(DISTINCT user_id) AS users,
            count(DISTINCT device_id) AS devices, count(DISTINCT nullif(ip_int, -1)) AS addresses
        FROM (SELECT *, unnest([strftime(purchase_day, '%Y-%m'), 'all']) AS period FROM ({ENRICHED_PURCHASES}))
        WHERE country IS NOT NULL AND purchase_day IS NOT NULL GROUP BY ALL ORDER BY country, period""",
        medium_tables,
    )
    estimates = collect_records(
        queries.approx_distinct_by_country(spark, medium_tables), "country", "period"
    )
    for estimate, expected in zip(estimates, exact_counts.to_pylist(), strict=True):
        for name in ("country", "period", "purchases"):
            assert estimate.pop(name) == expected.pop(name)
        assert estimate == pytest.approx(expected, rel=0.05, abs=3)
