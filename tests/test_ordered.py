import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ordered
from riskloom.runtime import create_small_dataframe
from tests.support import column, get_physical_plan, collect_records, settings


@pytest.fixture(scope="module")
def events():
    rng = random.Random(2)
    return [
        {
            "row_id": row_id,
            "key": rng.choice(["hot", "hot", None, str(rng.randrange(50))]),
            "time": rng.choice([None, 7, rng.randrange(100)]),
            "value": rng.choice([None] * 4 + [rng.randrange(-50, 50)]),
        }
        for row_id in range(1500)
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_python_reference(
    spark, either_limits, events, descending
):
    df = create_small_dataframe(
        spark,
        [row.values() for row in events],
        "row_id int, key string, time int, value int",
    )
    value = F.col("value")
    actual = ordered.OrderedGroups(
        df, ["key"], ["time", "row_id"], descending
    ).with_columns(
        place=ordered.running_row_number(),
        running=ordered.running_sum(value),
        total=ordered.group_sum(value),
        highest=ordered.max_before(value),
        previous=ordered.last_before(value),
    )

    def get_non_null_values(rows):
        return [row["value"] for row in rows if row["value"] is not None]

    expected = []
    sorted_events = sorted(
        events,
        key=lambda row: (-1 if row["time"] is None else row["time"], row["row_id"]),
    )
    for key in {row["key"] for row in events}:
        group = [
            row
            for row in (sorted_events[::-1] if descending else sorted_events)
            if row["key"] == key
        ]
        for index, row in enumerate(group):
            preceding = get_non_null_values(group[:index])
            cumulative = get_non_null_values(group[: index + 1])
            aggregates = {
                "place": index + 1,
                "running": sum(cumulative) if cumulative else None,
                "total": (
                    sum(get_non_null_values(group))
                    if get_non_null_values(group)
                    else None
                ),
                "highest": max(preceding, default=None),
                "previous": preceding[-1] if preceding else None,
            }
            expected.append(row | aggregates)
    assert collect_records(actual, "row_id") == sorted(
        expected, key=lambda row: row["row_id"]
    )


def test_skewed_group_is_split_across_tasks_despite_tied_timestamps(
    spark, tight_limits
):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "0 AS time"
    )
    sliced = (
        ordered.OrderedGroups(df, ["key"], ["time", "id"]).slices().filter("key = -1")
    )
    slice_sizes = [
        row["count"] for row in sliced.groupBy(ordered.SLICE_COLUMN).count().collect()
    ]
    assert sum(slice_sizes) == 10_000
    assert max(slice_sizes) < 3_500


def test_physical_plan_stays_small_with_thousands_of_slices(spark, tight_limits):
    with settings(spark, {"spark.sql.shuffle.partitions": 4_000}):
        numbered = ordered.add_row_numbers(spark.range(200_000), ["id"], "place")
        assert len(get_physical_plan(numbered)) < 50_000
        assert numbered.filter("place != id + 1").count() == 0


def test_row_numbers_are_consecutive(spark, either_limits):
    df = spark.range(500).selectExpr("id AS row_id", "id % 7 AS score")
    expected = sorted(range(500), key=lambda row_id: (-(row_id % 7), row_id))
    numbered = ordered.add_row_numbers(df, [-F.col("score"), "row_id"], "place")
    assert column(numbered, "row_id", order="place") == expected
    assert column(numbered, "place", order="place") == list(range(1, 501))


def test_top_n_breaks_ties_by_secondary_sort_keys(spark):
    df = create_small_dataframe(
        spark,
        [("b", 2), ("a", 2), ("Z", 2), ("c", 3), ("d", 1)],
        "name string, score int",
    )
    assert column(
        ordered.get_top_n(df, [-F.col("score"), "name"], 3), "name", order="rank"
    ) == ["c", "Z", "a"]
    assert ordered.get_top_n(df.limit(0), ["name"], 3).count() == 0
