import json

import pytest

from riskloom.operators.sampling import assign_stratified_folds, stratified_split
from riskloom.runtime import create_small_dataframe
from riskloom.sources import files, ingest, tables
from riskloom.sources.schemas import CARD_PAYMENTS
from tests.support import column, get_physical_plan, collect_records, settings


def test_write_json_table_preserves_null_fields(spark, tmp_path):
    df = (
        spark.range(1)
        .selectExpr("id", "named_struct('f1', 0.1D + 0.2D, 'depth', int(NULL)) AS test")
        .coalesce(1)
    )
    assert collect_records(
        tables.write_json_table(df, str(tmp_path), "report")
    ) == collect_records(df)
    (part_file,) = (tmp_path / "report").glob("part-*")
    assert json.loads(part_file.read_text()) == {
        "id": 0,
        "test": {"f1": 0.1 + 0.2, "depth": None},
    }


def test_truncated_json_document_reads_as_none(spark, tmp_path):
    files.write_json_document(spark, f"{tmp_path}/whole.json", {"Žarnovia": None})
    assert files.read_json_document(spark, f"{tmp_path}/whole.json") == {
        "Žarnovia": None
    }
    # Synthetic JSON document, deliberately truncated.
    (tmp_path / "cut.json").write_text('{"finished": ["pre')
    assert files.read_json_document(spark, f"{tmp_path}/cut.json") is None


def test_error_lists_all_missing_raw_inputs(spark, tmp_path):
    (tmp_path / "ip_ranges.csv").write_text(
        "lower_bound_ip_address,upper_bound_ip_address,country\n"
    )
    with pytest.raises(FileNotFoundError, match="shop_purchases, card_payments"):
        tables.read_raw_inputs(
            spark, str(tmp_path), ["shop_purchases", "ip_ranges", "card_payments"]
        )


def test_read_table_rejects_parquet_with_missing_columns(spark, tmp_path):
    ranges = spark.range(1).selectExpr(
        "'1' AS lower_bound_ip_address", "'A' AS country"
    )
    ranges.write.partitionBy("country").parquet(f"{tmp_path}/ip_ranges.parquet")
    with pytest.raises(ValueError, match="lacks the columns upper_bound_ip_address$"):
        tables.read_table(spark, str(tmp_path), "ip_ranges")


@pytest.mark.parametrize(
    ("rows", "parts", "spread"),
    [(300_000, 1, True), (300_000, 16, False), (10, 1, False)],
)
def test_repartitions_only_large_tables_with_few_row_groups(
    spark, tmp_path, rows, parts, spread
):
    spark.range(0, rows, 1, parts).selectExpr("xxhash64(id) AS row_id").write.parquet(
        f"{tmp_path}/a table"
    )
    plan = get_physical_plan(
        tables.repartition_if_unsplittable(spark.read.parquet(f"{tmp_path}/a table"))
    )
    assert ("Exchange" in plan) == (
        spread and spark.sparkContext.defaultParallelism >= 4
    )


def test_csv_reader_maps_columns_by_header_and_assigns_row_ids(spark, tmp_path):
    header = ",".join(
        ["Class", "Time", *(f"V{number}" for number in range(1, 29)), "Amount"]
    )
    payment = ",".join(['"1.0"', "5", *["0.5"] * 28, "NA"])
    (tmp_path / "export.csv").write_text("\n".join([header, payment, payment]))
    (cards,) = tables.read_raw_inputs(
        spark, str(tmp_path), ["card_payments"], {"card_payments": "export.csv"}
    )
    assert cards.columns == CARD_PAYMENTS.names
    actual = collect_records(
        cards.select("row_id", "class", "time_seconds", "amount"), "row_id"
    )
    assert [tuple(row.values()) for row in actual] == [
        (1, 1, 5.0, None),
        (2, 1, 5.0, None),
    ]


def test_csv_row_ids_split_folds_and_extra_columns_are_independent_of_partitioning(
    spark, tmp_path
):
    (tmp_path / "card_payments.csv").mkdir()
    header = ",".join([*CARD_PAYMENTS.names[1:], "Shop"])
    for name, numbers in (
        ("b", range(101, 400)),
        ("a", range(1, 101)),
        ("c", range(400, 451)),
    ):
        lines = [
            ",".join(
                [str(number), *["0.5"] * 29, str(int(number % 7 == 0)), f"s{number}"]
            )
            for number in numbers
        ]
        (tmp_path / "card_payments.csv" / f"{name}.csv").write_text(
            "\n".join([header, *lines])
        )

    def read_with_partition_size(max_partition_bytes):
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            (cards,) = tables.read_raw_inputs(spark, str(tmp_path), ["card_payments"])
        return collect_records(
            assign_stratified_folds(
                stratified_split(cards.select("row_id", "class", "Shop"))
            ),
            "row_id",
        )

    actual = read_with_partition_size(2**27)
    assert [(row["row_id"], row["Shop"]) for row in actual] == [
        (number, f"s{number}") for number in range(1, 451)
    ]
    assert read_with_partition_size(7_000) == actual


def test_ingest_quarantines_malformed_records(spark, tmp_path, either_limits):
    # Synthetic records, deliberately corrupted.
    lines = [
        "age,coupon,source",
        '29.0,x," a,""b"""',
        "",
        "NA,,null",
        "29.5,x,y",
        "age,coupon,source",
        "1,2",
        '1,2,"3',
    ]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "one.csv").write_text("\n".join(lines))
    (tmp_path / "raw" / "two.csv").write_text("source\nsource\n")
    actual = collect_records(
        ingest.ingest_csv_folder(spark, f"{tmp_path}/raw", f"{tmp_path}/out"),
        "file_name",
        "status",
        "age",
    )

    assert [
        (row["file_name"], row["status"], row["age"], row["source"]) for row in actual
    ] == [
        *[("one.csv", "bad_number", None, None)] * 2,
        *[("one.csv", "bad_shape", None, None)] * 2,
        ("one.csv", "ok", 29, ' a,"b"'),
        ("one.csv", "ok", None, None),
        ("two.csv", "ok", None, "source"),
    ]
    assert column(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "line_text", order="line_text"
    ) == sorted(lines[4:])


def test_ingest_detects_header_when_file_spans_partitions(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "long.csv").write_text(
        "\n".join(["user_id", *map(str, range(3_000))])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        actual = ingest.ingest_csv_folder(spark, f"{tmp_path}/raw", f"{tmp_path}/out")
    assert column(actual, "user_id", order="user_id") == list(range(3_000))


def test_ingest_error_identifies_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest.ingest_csv_folder(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")


def test_column_types_are_inferred_from_all_records(spark):
    lines_by_file = {
        "a": ["w,huge,gappy,blank,padded", f'"1",{2**63},1,,1', "-2,1,NA,, 1", "3"],
        "b": ["lonely"],
    }
    lines = [
        (name, line_no, text)
        for name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    actual = ingest.infer_column_types(
        create_small_dataframe(
            spark, lines, "file_name string, line_no int, line_text string"
        )
    )
    assert [
        tuple(row.values())[2:]
        for row in collect_records(actual, "file_name", "column_position")
    ] == [
        ("w", "bigint", 2, 0),
        ("huge", "double", 2, 0),
        ("gappy", "double", 2, 1),
        ("blank", "double", 2, 2),
        ("padded", "string", 2, 0),
        ("lonely", "string", 0, 0),
    ]
