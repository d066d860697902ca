"""Resample a corpus to match target token shares along several dimensions at once.

Documents are aggregated into cells, one per combination of source, language and topic. Iterative
proportional fitting (raking) scales the cells' token counts until every margin meets its targets, and
each document is then sampled at its cell's rate. Everything here is a Spark SQL expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import uniform_fraction
from riskloom.llm.frames import (
    ROW,
    passthrough_struct,
    skew_join,
    checkpoint_with_stats,
    text_or_empty,
    split_words,
)
from riskloom.runtime import (
    SEED,
    SLICE_ROWS_KEY,
    CheckpointedFrame,
    get_int_setting,
    create_small_dataframe,
)

# Keywords used to assign a coarse topic when a corpus has no topic labels.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright"),
    "software": ("token", "password", "function", "://"),
    "contact": ("@", "Phone", "+1 ("),
}

_SWEEPS_PER_JOB = 6
_MAX_SCALING_FACTOR = 1e9


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column.

    If ``weights`` is given, shares are proportional to it and unlisted values get zero. Otherwise a value's
    weight is its token count raised to ``exponent``: 1 preserves the shares and 0 makes them uniform.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0


DEFAULT_MARGINS = (
    Margin("source", exponent=0.5),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.9),
)


@dataclass(frozen=True)
class Calibration:
    """The ``documents``, ``tokens`` and ``rate`` of each ``cell``. ``miss`` is the maximum relative error of any target."""

    margins: Sequence[Margin]
    cells: CheckpointedFrame
    miss: float


def keyword_topic(
    text: str = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or 'general' if none matches."""
    topic_matches = [
        F.when(reduce(or_, map(F.col(text).contains, words)), topic)
        for topic, words in keywords.items()
    ]
    return F.coalesce(*topic_matches, F.lit("general"))


def word_count(text: str = "text") -> Column:
    return F.size(split_words(text_or_empty(text))).cast("long")


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin] = DEFAULT_MARGINS,
    budget: float = 0.5,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_sweeps: int = 120,
) -> Calibration:
    """Fit sampling rates that yield ``budget`` times the ``n_tokens`` of ``docs``, distributed according to ``margins``.

    Rates are capped at ``max_rate``; above 1, documents may be repeated. If the cap or an empty cell makes a
    target infeasible, fitting stops when the rates converge, and ``miss`` reports the remaining relative error.
    Null is treated as a regular value, weights for absent values are ignored, and null or negative token
    counts are treated as 0. Empty input produces no cells.
    """
    level_cols = [f"level_{index}" for index in range(len(margins))]
    token_sum = F.sum(F.greatest(F.col("n_tokens"), F.lit(0))).alias("tokens")
    cell_counts = checkpoint_with_stats(
        docs.groupBy(_cell(margins)).agg(F.count("*").alias("documents"), token_sum)
    )
    target_tokens = budget * (cell_counts.frame.agg(F.sum("tokens")).first()[0] or 0)
    zero_rate_df = cell_counts.frame.withColumn("rate", F.lit(0.0))
    if not target_tokens:
        return Calibration(margins, checkpoint_with_stats(zero_rate_df), 0.0)
    fits_one_partition = cell_counts.rows <= get_int_setting(
        docs.sparkSession, SLICE_ROWS_KEY
    )

    def with_marginal_sum(
        cells_df: DataFrame, level_col: str, value: Column, output_col: str
    ) -> DataFrame:
        """Add the sum of ``value`` over the cells of each level. Small inputs are coalesced to avoid a shuffle."""
        if fits_one_partition:
            return cells_df.coalesce(1).withColumn(
                output_col, F.sum(value).over(Window.partitionBy(level_col))
            )
        cells_df = checkpoint_with_stats(cells_df).frame
        sums = checkpoint_with_stats(
            cells_df.groupBy(level_col).agg(
                F.sum(value).alias(output_col), F.count("*").alias("cells")
            )
        )
        return skew_join(cells_df.drop(output_col), sums, level_col, "cells").drop(
            "cells"
        )

    cells_df = _with_targets(
        cell_counts.frame.filter("tokens > 0"), margins, level_cols, target_tokens
    )
    cells_df = cells_df.withColumn("factor", F.lit(float(budget)))
    rate = F.least(F.col("factor"), F.lit(float(max_rate)))
    expected_tokens = F.col("tokens") * rate
    for _ in range(0, max(max_sweeps, 1), _SWEEPS_PER_JOB):
        cells_df = cells_df.withColumn("rate_before", rate)
        for level_col in level_cols * _SWEEPS_PER_JOB:
            correction = F.coalesce(
                F.try_divide(f"{level_col}_target", "fitted"), F.lit(0.0)
            )
            updated_factor = F.least(
                F.col("factor") * correction, F.lit(_MAX_SCALING_FACTOR)
            )
            cells_df = with_marginal_sum(
                cells_df, level_col, expected_tokens, "fitted"
            ).withColumn("factor", updated_factor)
        for level_col in level_cols:
            cells_df = with_marginal_sum(
                cells_df, level_col, expected_tokens, f"{level_col}_fitted"
            )
        cells_df = checkpoint_with_stats(cells_df).frame
        relative_errors = [
            F.abs(F.try_divide(f"{level_col}_fitted", f"{level_col}_target") - 1)
            for level_col in level_cols
        ]
        rate_change = F.abs(rate - F.col("rate_before"))
        max_error, max_change = cells_df.agg(
            F.max(F.greatest(*relative_errors, F.lit(0.0))), F.max(rate_change)
        ).first()
        if max_error <= tolerance or max_change <= tolerance * budget / 10:
            break
    rates_df = cells_df.select(
        *cell_counts.frame.columns, F.round(rate, 12).alias("rate")
    )
    return Calibration(
        margins,
        checkpoint_with_stats(rates_df.union(zero_rate_df.filter("tokens = 0"))),
        max_error,
    )


def sample_documents(
    docs: DataFrame, calibration: Calibration, seed: int = SEED
) -> DataFrame:
    """Sample each row ``rate`` times on average, adding its ``rate`` and a zero-based ``copy`` index.

    The random draw depends only on the seed and ``doc_id``, so rows with the same id, including null, get
    the same draw. Texts of any length pass through unchanged. Rows in cells without tokens are never
    sampled. Other columns are preserved unless their names collide with an output column, and empty
    input returns an empty result.
    """
    random_draw = uniform_fraction("doc_id", "mixing", seed).alias("luck")
    keyed_df = docs.select(
        passthrough_struct(docs, ["rate", "copy"]),
        _cell(calibration.margins),
        random_draw,
    )
    copies = F.array_repeat(
        F.lit(0), F.floor(F.col("rate") + F.col("luck")).cast("int")
    )
    with_rates_df = skew_join(keyed_df, calibration.cells, "cell", "documents")
    return with_rates_df.select(ROW, "rate", F.posexplode(copies)).selectExpr(
        f"{ROW}.*", "rate", "pos AS copy"
    )


def _cell(margins: Sequence[Margin]) -> Column:
    return F.struct(
        *(
            F.col(margin.column).cast("string").alias(margin.column)
            for margin in margins
        )
    ).alias("cell")


def _with_targets(
    cells_df: DataFrame,
    margins: Sequence[Margin],
    level_cols: Sequence[str],
    total: float,
) -> DataFrame:
    """Add each cell's level and that level's token target for every margin. Levels are structs for null-safe joins."""
    for margin, level_col in zip(margins, level_cols):
        cells_df = cells_df.withColumn(
            level_col, F.struct(F.col("cell")[margin.column].alias("value"))
        )
        level_totals_df = cells_df.groupBy(level_col).agg(
            F.sum("tokens").alias("available"), F.count("*").alias("cells")
        )
        if margin.weights is None:
            weighted_levels = level_totals_df.withColumn(
                "weight", F.pow("available", F.lit(margin.exponent))
            )
        else:
            weight_rows = [
                ({"value": value}, float(weight))
                for value, weight in margin.weights.items()
            ]
            weights_df = create_small_dataframe(
                cells_df.sparkSession,
                weight_rows,
                f"{level_col} struct<value: string>, weight double",
            )
            weighted_levels = level_totals_df.join(
                weights_df, level_col, "left"
            ).fillna({"weight": 0.0})
        weighted_levels = checkpoint_with_stats(weighted_levels)
        scale = total / (weighted_levels.frame.agg(F.sum("weight")).first()[0] or 1)
        target = (scale * F.col("weight")).alias(f"{level_col}_target")
        cells_df = skew_join(cells_df, weighted_levels, level_col, "cells").select(
            *cells_df.columns, target
        )
    return checkpoint_with_stats(cells_df).frame
