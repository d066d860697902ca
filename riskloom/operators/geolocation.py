"""IP geolocation: country lookups against a table of IP ranges.

Each address is checked against a single range: the one with the greatest lower bound at or below it,
with ties broken by greatest upper bound, then greatest country. The country is ``Unknown`` if the
address is unparseable or above that range, and null if the address is below every range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once
from riskloom.functions.ip import ip_to_int, ip_to_key, is_ipv4
from riskloom.operators.cleaning import clean_purchases
from riskloom.operators.joins import Buckets, FloorLookup
from riskloom.operators.ordered import (
    OrderedGroups,
    last_before,
    max_before,
    running_row_number,
)
from riskloom.operators.profiling import with_share
from riskloom.runtime import run_concurrently

UNKNOWN = "Unknown"
UNREADABLE = -1

_RANGE_ORDER = ["lower_bound_ip_int", "upper_bound_ip_int", "country"]

# One bucket per /16 network. Integer columns may hold out-of-range values, which are clamped to the nearest bucket.
_NETWORK_BUCKETS = Buckets(
    lambda ip_int: F.least(
        F.greatest(F.shiftright(ip_int, 16), F.lit(0)), F.lit(65_535)
    ),
    65_535,
)


def _parse_address(df: DataFrame, ip_column: str, accept_numeric: bool) -> Column:
    return ip_to_int(F.col(ip_column), df.schema[ip_column].dataType, accept_numeric)


def numeric_ranges(ranges_df: DataFrame, accept_numeric: bool = False) -> DataFrame:
    """Convert range bounds to integers, keeping only ranges whose bounds are both valid IPv4 addresses."""
    return _parse_ranges(
        ranges_df,
        lower_bound_ip_int=_parse_address(
            ranges_df, "lower_bound_ip_address", accept_numeric
        ),
        upper_bound_ip_int=_parse_address(
            ranges_df, "upper_bound_ip_address", accept_numeric
        ),
    )


def _parse_ranges(ranges_df: DataFrame, **bounds: Column) -> DataFrame:
    parsed_bounds = evaluate_once(
        *(bound.alias(name) for name, bound in bounds.items())
    )
    return ranges_df.select(parsed_bounds, "country").dropna(subset=list(bounds))


class CountryLookup:
    """An IPv4-to-country lookup, built once and reused across DataFrames or streaming micro-batches."""

    def __init__(self, ranges_df: DataFrame, accept_numeric: bool = False):
        self._accept_numeric = accept_numeric
        self._ranges = FloorLookup(
            numeric_ranges(ranges_df, accept_numeric),
            "lower_bound_ip_int",
            _NETWORK_BUCKETS,
        )

    def locate(self, df: DataFrame, ip_column: str = "ip_address") -> DataFrame:
        """Add or replace ``ip_int`` (-1 if unparseable), the bounds of the matched range and ``country``."""
        df = df.drop("lower_bound_ip_int", "upper_bound_ip_int", "country")
        keyed_df = df.withColumn(
            "ip_int",
            F.coalesce(
                _parse_address(df, ip_column, self._accept_numeric), F.lit(UNREADABLE)
            ),
        )
        country = F.expr(
            f"if(ip_int < 0 OR ip_int > upper_bound_ip_int, '{UNKNOWN}', country)"
        )
        return self._ranges.join(keyed_df, "ip_int").withColumn("country", country)


def enrich_purchases(
    raw_df: DataFrame, ranges_df: DataFrame, accept_numeric: bool = False
) -> DataFrame:
    """Clean raw purchases and enrich each with its country."""
    country_lookup, cleaned_df = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: CountryLookup(ranges_df, accept_numeric),
            lambda: clean_purchases(raw_df),
        ],
    )
    return country_lookup.locate(cleaned_df)


def audit_ranges(ranges_df: DataFrame) -> DataFrame:
    """Number the parseable ranges in lookup order and flag superseded, inverted and overlapping ones."""
    lower = F.col("lower_bound_ip_int")
    upper = F.col("upper_bound_ip_int")
    with_next_df = OrderedGroups(
        numeric_ranges(ranges_df), [], _RANGE_ORDER, descending=True
    ).with_columns(next_lower=last_before(lower))
    flagged_df = with_next_df.select(
        *_RANGE_ORDER, (~lower.eqNullSafe(F.col("next_lower"))).alias("in_effect")
    )
    numbered_df = OrderedGroups(
        flagged_df, [], [*_RANGE_ORDER, "in_effect"]
    ).with_columns(sort_position=running_row_number(), reach=max_before(upper))
    return numbered_df.select(
        "sort_position",
        *_RANGE_ORDER,
        "in_effect",
        (lower > upper).alias("inverted"),
        F.coalesce(F.col("reach") >= lower, F.lit(False)).alias("overlaps_earlier"),
    )


def address_keys(df: DataFrame, ip_column: str = "ip_address") -> DataFrame:
    """Return the address family, 128-bit key and row count of each distinct IP string."""
    address = F.col(ip_column)
    counts_df = (
        df.filter(address.isNotNull())
        .groupBy(ip_column)
        .agg(F.count("*").alias("row_count"))
    )
    family = (
        F.when(F.isnull("ip_key"), "invalid")
        .when(is_ipv4(address), "ipv4")
        .otherwise("ipv6")
    )
    return counts_df.withColumn("ip_key", ip_to_key(address)).select(
        ip_column, family.alias("family"), "ip_key", "row_count"
    )


def locate_dual_stack(
    df: DataFrame, ranges_df: DataFrame, ip_column: str = "ip_address"
) -> DataFrame:
    """Add ``ip_key``, the matched range's keys and ``country`` for both IPv4 and IPv6 addresses."""
    keyed_ranges_df = _parse_ranges(
        ranges_df,
        lower_key=ip_to_key(F.col("lower_bound_ip_address")),
        upper_key=ip_to_key(F.col("upper_bound_ip_address")),
    )
    lookup = FloorLookup(keyed_ranges_df, "lower_key")
    matched_df = lookup.join(
        df.withColumn("ip_key", ip_to_key(F.col(ip_column))), "ip_key"
    )
    return matched_df.withColumn(
        "country",
        F.expr(f"if(ip_key IS NULL OR ip_key > upper_key, '{UNKNOWN}', country)"),
    )


def compare_numeric_reading(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Compare each row's country under strict IP parsing with its country when plain numbers are accepted."""
    strict_lookup, lenient_lookup = run_concurrently(
        df.sparkSession,
        [
            lambda: CountryLookup(ranges_df),
            lambda: CountryLookup(ranges_df, accept_numeric=True),
        ],
    )
    strict_df = strict_lookup.locate(df).selectExpr(
        "row_id", "ip_address", "country AS strict_country"
    )
    return lenient_lookup.locate(strict_df).selectExpr(
        "row_id",
        "ip_int",
        "country",
        "strict_country",
        "NOT country <=> strict_country AS changed",
    )


def lookup_coverage(purchases_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Count purchases by country lookup outcome.

    An address is ``shadowed`` if it is above its matched range but within an earlier, wider one,
    that is, if it doesn't exceed the maximum upper bound of the ranges preceding the matched one.
    """
    with_max_upper_df = OrderedGroups(
        numeric_ranges(ranges_df), [], _RANGE_ORDER
    ).with_columns(earlier_reach=max_before(F.col("upper_bound_ip_int")))
    keyed_df = purchases_df.withColumn(
        "ip_int", _parse_address(purchases_df, "ip_address", accept_numeric=False)
    )
    outcome = F.expr("""CASE WHEN ip_int IS NULL THEN 'unreadable'
                WHEN lower_bound_ip_int IS NULL THEN 'below_all'
                WHEN ip_int <= upper_bound_ip_int THEN if(country IS NULL, 'no_country', 'matched')
                WHEN ip_int <= earlier_reach THEN 'shadowed'
                ELSE 'uncovered' END""")
    counts_df = (
        FloorLookup(with_max_upper_df, "lower_bound_ip_int", _NETWORK_BUCKETS)
        .join(keyed_df, "ip_int")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("ip_int").alias("addresses"),
            F.expr("count_if(class = 1) AS frauds"),
        )
    )
    return with_share(counts_df, "purchases")
