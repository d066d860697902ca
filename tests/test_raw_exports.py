"""Tests for jobs that read third-party CSV exports. All test data, including malformed lines, is synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from riskloom.datasets import CARDS, ForestParams
from riskloom.plans import raw_exports
from tests.support import column, get_physical_plan, collect_records


def train_from_csv_lines(spark, tmp_path, lines, label_col):
    (tmp_path / "cards.csv").write_text("\n".join(lines))
    raw_exports.store_card_export(
        spark, f"{tmp_path}/cards.csv", f"{tmp_path}/processed"
    )
    dataset = replace(CARDS, forest=ForestParams(10, 3, 1))
    return raw_exports.train_on_all_columns(
        spark, f"{tmp_path}/processed", str(tmp_path), label_col, dataset
    )


def test_training_uses_all_columns_except_label(spark, tmp_path):
    lines = [
        "1,1,NA",
        *(f"{number % 7},{int(number > 79)},{number}" for number in range(100)),
    ]
    noise, signal = collect_records(
        train_from_csv_lines(spark, tmp_path, ["Noise,Fraud,Signal", *lines], "Fraud"),
        "feature_index",
    )
    assert (noise["feature"], signal["feature"]) == (
        "numeric__Noise",
        "numeric__Signal",
    )
    assert (signal["training_rows"], signal["center"]) == pytest.approx((100, 49.5))
    assert (
        signal["coefficient"] > 1
        and signal["gini_importance"] > noise["gini_importance"]
    )


def test_errors_identify_missing_label_and_non_numeric_column(spark, tmp_path):
    lines = ["Amount,Till,Class", "1,north,0", "2,south,1"]
    with pytest.raises(ValueError, match="label column Fraud"):
        train_from_csv_lines(spark, tmp_path, lines, "Fraud")
    with pytest.raises(PySparkException, match="column Till is not numeric"):
        train_from_csv_lines(spark, tmp_path, lines, "Class")


def test_csv_scans_cap_codegen_method_size_at_jit_limit(spark, tmp_path, monkeypatch):
    method_limits = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        if "FileScan csv" in get_physical_plan(df):
            method_limits.append(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    lines = [
        "Amount,Class",
        "NA,1",
        *(f"{number},{int(number > 29)}" for number in range(40)),
    ]
    assert (
        train_from_csv_lines(spark, tmp_path, lines, "Class").first().training_rows
        == 40
    )
    assert method_limits == ["8000", "8000"]
