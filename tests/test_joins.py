import random

import pytest

from riskloom.operators.joins import FloorLookup, asof_join, lookup_join
from riskloom.runtime import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan, collect_records


def make_random_rows(seed, count):
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", "cold", None]),
            rng.choice([None, *range(-5, 200, 3)]),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force_search(spark, either_limits, strict):
    left = make_random_rows(1, 400)
    right = make_random_rows(2, 60)
    joined = asof_join(
        create_small_dataframe(spark, left, "row_id int, key string, time int"),
        create_small_dataframe(spark, right, "offer int, key string, since int"),
        "time",
        "since",
        ["key"],
        strict,
    )

    def find_match(key, time):
        candidates = [
            (since, offer)
            for offer, right_key, since in right
            if None not in (key, time, since) and key == right_key
        ]
        return max(
            ((since, offer) for since, offer in candidates if since + strict <= time),
            default=(None, None),
        )

    assert [
        (row["since"], row["offer"]) for row in collect_records(joined, "row_id")
    ] == [find_match(*row[1:]) for row in left]


@pytest.mark.parametrize("table_rows", [0, 1, 500])
def test_floor_lookup_matches_brute_force_search(spark, either_limits, table_rows):
    left = make_random_rows(3, 300)
    right = [(offer, since) for offer, _, since in make_random_rows(4, table_rows)]
    lookup = FloorLookup(
        create_small_dataframe(spark, right, "offer int, since int"), "since"
    )
    joined = lookup.join(
        create_small_dataframe(spark, left, "row_id int, key string, time int"), "time"
    )

    def find_match(time):
        candidates = [
            (since, offer)
            for offer, since in right
            if None not in (time, since) and since <= time
        ]
        return max(candidates, default=(None, None))

    assert [
        (row["since"], row["offer"]) for row in collect_records(joined, "row_id")
    ] == [find_match(row[2]) for row in left]


def test_floor_lookup_broadcasts_only_within_threshold(spark, request):
    lookup_df = spark.range(100).selectExpr("id AS since", "-id AS offer")
    plan = get_physical_plan(
        FloorLookup(lookup_df, "since").join(spark.range(10**9), "id")
    )
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    request.getfixturevalue("tight_limits")
    assert not FloorLookup(lookup_df, "since").is_broadcast


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    left = spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    )
    right = spark.range(2_000).selectExpr("id % 1500 AS key", "id AS partner")
    joined = lookup_join(left, right, ["key"], how)
    assert "_salt" in get_physical_plan(joined)
    assert_same_rows(joined, left.join(right, "key", how))
