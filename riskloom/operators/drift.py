"""Column drift relative to the first period, measured by the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import array_literal, sql_double
from riskloom.operators.quantiles import OrderStatistics
from riskloom.runtime import checkpoint

BINS = 10
# Lower bound on a bin's share, which keeps the PSI finite for empty bins.
MIN_SHARE = 0.0001


def drift_by_period(
    df: DataFrame,
    period_column: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Compute ``rows``, ``missing_share``, ``unseen_share`` and ``psi`` per ``variable`` and non-baseline period.

    The earliest period is the baseline, and rows with a null period are dropped. Each categorical value
    is its own bin, and numeric values are binned at the baseline's exact deciles. Null, NaN and empty
    strings share the missing bin. A bin is unseen if it has no baseline rows.
    """
    numeric_exprs = [f"nanvl(double(`{name}`), NULL)" for name in numeric_columns]
    categorical_exprs = [
        f"nullif(string(`{name}`), '')" for name in categorical_columns
    ]
    df = checkpoint(
        df.filter(F.col(period_column).isNotNull()).selectExpr(
            f"`{period_column}` AS period",
            f"cast(array({', '.join(numeric_exprs)}) AS array<double>) AS numbers",
            f"cast(array({', '.join(categorical_exprs)}) AS array<string>) AS texts",
        )
    )
    in_baseline = F.col("period") == F.lit(df.agg(F.min("period")).first()[0])
    bin_edges = _deciles(df.filter(in_baseline))
    bins = F.concat(
        F.array(
            *(
                _bin_label(f"numbers[{i}]", bin_edges.get((i,), []))
                for i in range(len(numeric_columns))
            )
        ),
        "texts",
    )
    binned_df = df.select("period", F.posexplode(bins).alias("at", "bin"))
    counts_df = checkpoint(binned_df.groupBy("period", "at", "bin").count())

    period_sizes_df = (
        counts_df.filter("at = 0").groupBy("period").agg(F.sum("count").alias("rows"))
    )
    shares_df = counts_df.join(period_sizes_df, "period").withColumns(
        {"share": F.expr("count / rows"), "key": F.struct("at", "bin")}
    )
    baseline_df = shares_df.filter(in_baseline).select(
        "key", F.col("share").alias("usual")
    )
    # Start from the PSI of a period in which every baseline bin is empty, then correct for the populated bins.
    empty_bin_term = _psi_term(F.lit(0.0), F.col("usual"))
    empty_psi_df = baseline_df.groupBy(F.col("key.at").alias("at")).agg(
        F.sum(empty_bin_term).alias("all_absent")
    )
    comparison_df = (
        shares_df.filter(~in_baseline)
        .join(baseline_df, "key", "left")
        .groupBy("period", "at", "rows")
        .agg(
            F.expr("sum(if(bin IS NULL, count, 0)) / rows AS missing_share"),
            F.expr("sum(if(usual IS NULL, count, 0)) / rows AS unseen_share"),
            F.sum(_psi_term(F.col("share"), F.col("usual")) - empty_bin_term).alias(
                "correction"
            ),
        )
    )
    return comparison_df.join(empty_psi_df, "at").select(
        F.col("period").alias(period_column),
        F.get(
            array_literal([*numeric_columns, *categorical_columns], "string"), "at"
        ).alias("variable"),
        "rows",
        "missing_share",
        "unseen_share",
        F.expr("greatest(all_absent + correction, 0) AS psi"),
    )


def _deciles(baseline_df: DataFrame) -> dict[tuple, list[float]]:
    stats = OrderStatistics(
        baseline_df.select(F.posexplode("numbers")), ["pos"], F.col("col")
    )
    return stats.at(
        {
            key: [-(-k * size // BINS) - 1 for k in range(1, BINS)]
            for key, size in stats.sizes.items()
        }
    )


def _bin_label(value_sql: str, bin_edges: Sequence[float]) -> Column:
    bin_index_sql = " + ".join(
        [
            f"if({value_sql} IS NULL, NULL, 0)",
            *(f"int({sql_double(edge)} < {value_sql})" for edge in bin_edges),
        ]
    )
    return F.expr(f"string({bin_index_sql})")


def _psi_term(share: Column, baseline_share: Column) -> Column:
    share, baseline_share = (
        F.greatest(value, F.lit(MIN_SHARE)) for value in (share, baseline_share)
    )
    return (share - baseline_share) * F.ln(share / baseline_share)
