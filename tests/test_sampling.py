from collections import Counter

import pytest

from riskloom.operators import sampling
from riskloom.queries import sampling as queries
from riskloom.queries.encoding_sql import CARD_TRAINING_SET, PURCHASE_TRAINING_SET
from riskloom.queries.evaluation_sql import PICKED_EXAMPLES
from tests.support import column, get_physical_plan, collect_records, run_sql


def labelled(spark, row_count, fraud_count):
    return spark.range(row_count).selectExpr(
        "id AS row_id", f"int(id < {fraud_count}) AS class"
    )


def sizes(df, *group_cols):
    return {
        tuple(row[:-1]): row[-1] for row in df.groupBy(*group_cols).count().collect()
    }


@pytest.mark.parametrize(
    ("rows", "frauds", "kept", "held_out"),
    [(151_112, 14_151, 5_619, 1_124), (284_807, 492, 104, 21)],
)
def test_quotas_use_largest_remainder_method(spark, rows, frauds, kept, held_out):
    sample = sampling.stratified_downsample(labelled(spark, rows, frauds), 60_000)
    assert sizes(sampling.stratified_split(sample), "class", "split") == {
        (1, "test"): held_out,
        (1, "train"): kept - held_out,
        (0, "test"): 12_000 - held_out,
        (0, "train"): 48_000 - (kept - held_out),
    }


def test_quota_remainder_ties_are_broken_by_class_order():
    assert sampling.allocate_proportional_quotas({(1,): 5, (None,): 5, (0,): 5}, 4) == {
        (0,): 2,
        (1,): 1,
        (None,): 1,
    }


@pytest.mark.parametrize("rows", [0, 1, 6, 11])
def test_split_rounds_test_size_up(spark, rows):
    assert sampling.stratified_split(labelled(spark, rows, 1)).filter(
        "split = 'test'"
    ).count() == -(-rows // 5)


@pytest.mark.parametrize(("rows", "frauds"), [(1_003, 91), (9, 2), (3, 0)])
def test_fold_sizes_match_round_robin_assignment(spark, rows, frauds):
    labels = [0] * (rows - frauds) + [1] * frauds
    expected = Counter((label, index % 5 + 1) for index, label in enumerate(labels))
    assert (
        sizes(
            sampling.assign_stratified_folds(labelled(spark, rows, frauds)),
            "class",
            "fold",
        )
        == expected
    )


def test_fixed_size_sample_is_exact_uniform_and_avoids_shuffle(spark):
    sample = sampling.sample_fixed_size(labelled(spark, 1_000_000, 0), 50_000)
    decile_counts = sizes(sample.selectExpr("row_id div 100000 AS tenth"), "tenth")
    assert sum(decile_counts.values()) == 50_000
    assert all(abs(count - 5_000) < 5 * 67 for count in decile_counts.values())
    assert "Exchange" not in get_physical_plan(sample)
    assert sampling.sample_fixed_size(labelled(spark, 10, 0), 10).count() == 10
    assert sampling.sample_fixed_size(labelled(spark, 10, 0), 0).count() == 0


def test_fold_assignment_depends_on_seed_not_partitioning(spark):
    df = labelled(spark, 2_000, 200)
    folds = column(sampling.assign_stratified_folds(df), "fold")
    assert (
        column(
            sampling.assign_stratified_folds(
                df.repartition(3).sortWithinPartitions("class")
            ),
            "fold",
        )
        == folds
    )
    assert column(sampling.assign_stratified_folds(df, seed=7), "fold") != folds


def test_split_is_independent_of_fold_assignment(spark):
    assigned_df = sampling.assign_stratified_folds(
        sampling.stratified_split(labelled(spark, 10_000, 1_000))
    )
    assert all(
        abs(count - 400) < 90
        for count in sizes(assigned_df.filter("split = 'test'"), "fold").values()
    )


def test_sample_always_includes_required_rows(spark, either_limits):
    required = spark.range(8).selectExpr("(id % 4) * 10 AS row_id")
    sample = sampling.sample_with_required(
        labelled(spark, 1_000, 15), required, 20, by=["class"]
    )
    assert sizes(sample, "class", "required") == {
        (0, True): 2,
        (0, False): 18,
        (1, True): 2,
        (1, False): 13,
    }
    assert column(
        sampling.sample_with_required(labelled(spark, 1_000, 15), required, 3), "row_id"
    ) == [0, 10, 20, 30]


@pytest.mark.parametrize(
    "query",
    [queries.stratified_split, queries.stratified_folds, queries.stratified_downsample],
)
def test_every_training_row_of_both_datasets_is_assigned(spark, small_tables, query):
    training_sql = {
        "fraud_data": PURCHASE_TRAINING_SET,
        "creditcard": CARD_TRAINING_SET,
    }
    row_ids = {
        name: run_sql(sql, small_tables)["row_id"].to_pylist()
        for name, sql in training_sql.items()
    }
    expected = [(name, row_id) for name in row_ids for row_id in row_ids[name]]
    assert sorted(
        (row["dataset"], row["row_id"])
        for row in collect_records(query(spark, small_tables))
    ) == sorted(expected)


def test_explanation_sample_marks_selected_examples_as_required(spark, small_tables):
    required = queries.sample_with_required(spark, small_tables).filter("required")
    example_ids = run_sql(PICKED_EXAMPLES, small_tables)["score_id"].to_pylist()
    assert column(required, "score_id", order="score_id") == sorted(set(example_ids))
