"""Tests for physical plan properties that affect scalability on a cluster."""

import re
from itertools import pairwise

import pytest

from riskloom.operators.cleaning import clean_purchases
from riskloom.operators.geolocation import CountryLookup
from riskloom.queries import evaluation, geolocation
from riskloom.runtime import checkpoint
from riskloom.sources.tables import read_table
from tests.support import get_physical_plan


def find_plan_antipatterns(plans):
    """Find Cartesian or nested loop joins, row-wise Python UDFs, and single-partition shuffles not fed by a partial aggregate."""
    plan_text = "\n".join(plans)
    single_partition_inputs = [
        child
        for line, child in pairwise(plan_text.splitlines())
        if "Exchange SinglePartition" in line
    ]
    slow_operators = re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text
    )
    return slow_operators + [
        "SinglePartition" for line in single_partition_inputs if "partial_" not in line
    ]


def test_detects_antipatterns_upstream_of_checkpoint(spark, stored_plans):
    df = spark.range(0, 4, 1, 2)
    checkpoint(
        df.crossJoin(df.toDF("other")).selectExpr("rank() OVER (ORDER BY id + other)")
    )
    assert find_plan_antipatterns(stored_plans) == ["NestedLoopJoin", "SinglePartition"]


def test_cleaning_shuffles_once_after_partial_aggregate(spark, small_tables):
    plan = get_physical_plan(
        clean_purchases(read_table(spark, small_tables, "shop_purchases"))
    )
    assert plan.count("Exchange") == 1 and "partial_min" in plan


def test_country_lookup_does_not_shuffle_purchases(spark, small_tables):
    lookup = CountryLookup(read_table(spark, small_tables, "ip_ranges"))
    plan = get_physical_plan(
        lookup.locate(read_table(spark, small_tables, "shop_purchases"))
    )
    assert "Exchange" not in plan[: plan.index("BroadcastExchange")]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    assert "ReadSchema: struct<ip_address:string>" in get_physical_plan(
        geolocation.ip_address_keys(spark, small_tables)
    )
    assert "EqualTo(fold,0)" in get_physical_plan(
        evaluation.pick_examples(spark, small_tables)
    )
