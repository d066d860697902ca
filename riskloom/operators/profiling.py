"""Table and class summary statistics, and the data for the exploratory charts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskloom.functions.numbers import nan_to_null
from riskloom.functions.times import month_label
from riskloom.operators.ordered import get_top_n
from riskloom.operators.quantiles import OrderStatistics
from riskloom.runtime import checkpoint, collect_bounded, create_small_dataframe, store

MAX_CLASSES = 1000

WHISKER_IQR_MULTIPLIER = 1.5

DENSITY_POINTS = 200
# The density grid extends this many bandwidths beyond the data range.
DENSITY_MARGIN = 3
DENSITY_FLOOR = 1e-15
# Beyond this many bandwidths the Gaussian kernel is under 1e-42, far below DENSITY_FLOOR.
KERNEL_CUTOFF = 14

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

_CLASS_MEDIAN_SCHEMA = "class int, median double"
_CLASS_QUARTILES_SCHEMA = "class int, q1 double, median double, q3 double"


def count_missing_values(rows: DataFrame) -> DataFrame:
    """Return one row per column with the table's shape and the count and share of null or NaN values."""
    missing_exprs = []
    for field in rows.schema:
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        value_expr = f"nanvl(`{field.name}`, NULL)" if is_float else f"`{field.name}`"
        missing_exprs.append(f"count(1) - count({value_expr}) AS `{field.name}`")
    counts = rows.selectExpr("count(1) AS _rows", *missing_exprs).unpivot(
        "_rows", None, "column_name", "missing"
    )
    return counts.selectExpr(
        "column_name",
        "_rows AS row_count",
        f"{len(rows.columns)} AS column_count",
        "missing",
        "try_divide(missing, _rows) AS missing_share",
    )


def with_share(counts: DataFrame, count_col: str) -> DataFrame:
    """Add each row's ``share`` of the total to a table with one row per class or outcome."""
    collected = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("rows"),
        F.sum(count_col).alias("total"),
    )
    with_total = collected.select(F.inline("rows"), "total")
    return with_total.select(
        *counts.columns, (F.col(count_col) / F.col("total")).alias("share")
    )


def class_sizes(rows: DataFrame, label: str = "class") -> dict[int, int]:
    """Return the row count of each non-null class."""
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count()
    return dict(
        sorted(
            (record[label], record["count"])
            for record in collect_bounded(counts, MAX_CLASSES, "classes")
        )
    )


def compute_class_balance(rows: DataFrame, label: str = "class") -> DataFrame:
    """Return each class's row count and share of all labelled rows."""
    counts = (
        rows.filter(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count("*").alias("row_count"))
    )
    return with_share(counts, "row_count")


def compute_fraud_rates(
    rows: DataFrame, by: Sequence[str], label: str = "class"
) -> DataFrame:
    """Return the total, labelled and fraud counts and the fraud rate per group. Supports streaming DataFrames."""
    counts = rows.groupBy(*by).agg(
        F.count("*").alias("purchases"),
        F.count(label).alias("labelled"),
        F.count_if(F.col(label) == 1).alias("frauds"),
    )
    return counts.withColumn("fraud_rate", F.try_divide("frauds", "labelled"))


def get_top_fraud_groups(rows: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` values of ``key`` by fraud rate, with no minimum group size."""
    rates = compute_fraud_rates(rows.dropna(subset=[key, "class"]), [key]).drop(
        "purchases"
    )
    return get_top_n(rates, [-F.col("fraud_rate"), key], n)


def compute_fraud_rate_by_segment(
    rows: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the fraud rate for every value of each dimension in a single pass."""
    as_strings = rows.select(
        "class", *(F.col(name).cast("string") for name in dimensions)
    )
    segments = as_strings.unpivot(
        "class", list(dimensions), "dimension", "segment"
    ).filter("segment IS NOT NULL")
    return compute_fraud_rates(segments, ["dimension", "segment"])


def compute_median_by_class(rows: DataFrame, value_col: str) -> DataFrame:
    """Return each class's row count, share of missing values and exact ``median`` of the non-missing values."""
    values = checkpoint(
        rows.filter("class IS NOT NULL").select(
            "class", _to_double_or_null(value_col).alias("value")
        )
    )
    medians = OrderStatistics(values, ["class"], F.col("value")).quantiles([0.5])
    medians_df = create_small_dataframe(
        rows.sparkSession,
        [(*group, *median) for group, median in medians.items()],
        _CLASS_MEDIAN_SCHEMA,
    )
    counts = values.groupBy("class").agg(
        F.count("*").alias("row_count"),
        F.expr("avg(int(value IS NULL)) AS missing_share"),
    )
    return counts.join(F.broadcast(medians_df), "class", "left")


def _to_double_or_null(column: str) -> Column:
    return nan_to_null(F.col(column).cast("double"))


def compute_box_plot_stats(
    rows: DataFrame, value_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-class statistics (exact quartiles, whiskers, outlier count) and the outlier rows."""
    values = rows.select(
        "row_id", "class", _to_double_or_null(value_col).alias(value_col)
    ).dropna()
    quartiles = OrderStatistics(values, ["class"], F.col(value_col)).quantiles(
        [0.25, 0.5, 0.75]
    )
    quartiles_df = create_small_dataframe(
        rows.sparkSession,
        [(*group, *qs) for group, qs in quartiles.items()],
        _CLASS_QUARTILES_SCHEMA,
    )
    fences = quartiles_df.selectExpr(
        "*",
        f"round(q1 - {WHISKER_IQR_MULTIPLIER} * (q3 - q1), 6) AS low_fence",
        f"round(q3 + {WHISKER_IQR_MULTIPLIER} * (q3 - q1), 6) AS high_fence",
    )
    value = F.col(value_col)
    too_low = value < F.col("low_fence")
    too_high = value > F.col("high_fence")
    with_fences = values.join(F.broadcast(fences), "class")
    stats = with_fences.groupBy("class", "q1", "median", "q3").agg(
        F.count("*").alias("row_count"),
        F.least(F.min(F.when(~too_low, value)), "q1").alias("whisker_low"),
        F.greatest(F.max(F.when(~too_high, value)), "q3").alias("whisker_high"),
        F.count_if(too_low | too_high).alias("outliers"),
    )
    return (
        stats.select(
            "class",
            "row_count",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "outliers",
        ),
        with_fences.filter(too_low | too_high).select("row_id", "class", value_col),
    )


def estimate_density_by_class(
    rows: DataFrame, value_col: str, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of ``value_col`` per class, using Scott's bandwidth.

    Every row contributes, but only to the grid points within the kernel cutoff. The bandwidth
    shrinks as a class grows, so the cost per row decreases with table size. Classes with fewer
    than two distinct values are omitted.
    """
    values = checkpoint(
        rows.select("class", _to_double_or_null(value_col).alias("x")).dropna()
    )
    class_stats = values.groupBy("class").agg(
        F.count("*").alias("n"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.expr("stddev_samp(x) * pow(count(1), -0.2D) AS bandwidth"),
    )
    grids = store(
        class_stats.filter("low < high").selectExpr(
            "class",
            "n",
            "bandwidth",
            f"low - {DENSITY_MARGIN} * bandwidth AS start",
            f"(high - low + {2 * DENSITY_MARGIN} * bandwidth) / {num_points - 1} AS step",
        )
    )
    first_point = (
        f"greatest(floor((x - {KERNEL_CUTOFF} * bandwidth - start) / step), 0)"
    )
    last_point = f"least(ceil((x + {KERNEL_CUTOFF} * bandwidth - start) / step), {num_points - 1})"
    kernel_sums = (
        values.join(grids.for_join(), "class")
        .selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point"
        )
        .selectExpr("class", "point", "(start + point * step - x) / bandwidth AS z")
        .groupBy("class", "point")
        .agg(F.expr("sum(exp(-z * z / 2)) AS mass"))
    )
    grid_points = grids.frame.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point"
    )
    density = F.col("mass") / (F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi))
    return grid_points.join(kernel_sums, ["class", "point"], "left").select(
        "class",
        "point",
        F.expr("start + point * step").alias(value_col),
        F.when(density >= DENSITY_FLOOR, density).otherwise(0.0).alias("density"),
        "bandwidth",
    )


def estimate_class_quantiles(
    rows: DataFrame, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Approximate per-class percentiles of each measure in a single pass, with a rank error of at most 0.01%."""
    values = rows.select(
        "class", *(_to_double_or_null(name).alias(name) for name in measures)
    )
    estimates = (
        values.unpivot("class", list(measures), "measure", "value")
        .dropna()
        .groupBy("measure", "class")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(
                "value", [percentile / 100 for percentile in percentiles], 10_000
            ).alias("estimate"),
        )
    )
    exploded = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "estimate")
    )
    return estimates.select("measure", "class", "row_count", exploded).select(
        "measure", "class", "percentile", "row_count", "estimate"
    )


def estimate_distinct_by_country(enriched: DataFrame) -> DataFrame:
    """Estimate distinct users, devices and IP addresses per country and month, and for ``all`` months.

    The total merges the monthly HyperLogLog sketches, so the purchases are scanned only once.
    """
    distinct_exprs = {
        "users": "user_id",
        "devices": "device_id",
        "addresses": "nullif(ip_int, -1)",
    }
    monthly = (
        enriched.dropna(subset=["country", "purchase_day"])
        .groupBy("country", F.trunc("purchase_day", "month").alias("month"))
        .agg(
            F.count("*").alias("purchases"),
            # Hash the values first, because the sketch would otherwise skip empty strings.
            *(
                F.expr(
                    f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {SKETCH_BITS}) AS {name}"
                )
                for name, expr in distinct_exprs.items()
            ),
        )
    )
    return (
        monthly.withColumn(
            "period", F.explode(F.array(month_label(F.col("month")), F.lit("all")))
        )
        .groupBy("country", "period")
        .agg(
            F.sum("purchases").alias("purchases"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_exprs
            ),
        )
    )
