"""Jobs for CSV exports from external tools, which have no row IDs and may contain extra columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.datasets import CARDS, Dataset
from riskloom.models.forest import fit_forest
from riskloom.models.logistic import fit_logistic
from riskloom.models.training import prepare_training, training_set, with_all_columns
from riskloom.operators.geolocation import enrich_purchases
from riskloom.operators.sampling import stratified_downsample
from riskloom.operators.users import user_features
from riskloom.plans import layout
from riskloom.plans.preparation import RAW_INPUTS
from riskloom.runtime import (
    checkpoint,
    checkpoint_wide,
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
)
from riskloom.sources.csv_tables import read_external_csv, with_file_position
from riskloom.sources.ingest import HEADER, numbered_records
from riskloom.sources.schemas import ENRICHED_PURCHASES
from riskloom.sources.tables import find_raw_inputs, read_raw, write_table


def process_csv_exports(spark: SparkSession, raw_dir: str, processed_dir: str) -> None:
    """Write the three processed tables from ``shop_purchases.csv``, ``ip_ranges.csv`` and ``card_payments.csv``.

    Each input may be a directory. Purchase files may have different headers, and their malformed lines go
    to ``<processed_dir>/quarantine``. Their extra columns are kept as strings and included in deduplication.
    The enriched purchases are stored sorted by IP address. Nothing is written if an input is missing.
    """
    paths = find_raw_inputs(
        spark, raw_dir, RAW_INPUTS, {name: f"{name}.csv" for name in RAW_INPUTS}
    )
    (purchases, rejected), ip_ranges, cards = run_concurrently(
        spark,
        [
            partial(
                numbered_records,
                spark,
                paths["shop_purchases"],
                reserved=ENRICHED_PURCHASES.names,
            ),
            partial(read_raw, spark, paths["ip_ranges"], "ip_ranges", multi_line=True),
            partial(read_raw, spark, paths["card_payments"], "card_payments"),
        ],
    )
    enriched = write_table(
        enrich_purchases(purchases, ip_ranges),
        new_scratch_path(spark, "exports"),
        "enriched",
    )
    with layout.Preparation(spark, processed_dir) as writer:
        write_tasks = [
            partial(
                writer.write, enriched, layout.ENRICHED_TABLE, layout.ADDRESS_ORDER
            ),
            lambda: writer.write(user_features(enriched), layout.USER_TABLE),
            partial(writer.write, cards, layout.CARD_TABLE),
            partial(write_table, rejected, processed_dir, "quarantine"),
        ]
        run_concurrently(spark, write_tasks)


def read_processed_purchases(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the enriched purchases with ``sort_position`` (storage order) and a map of non-null ``extras``."""
    (purchases,) = layout.read_tables(spark, processed_dir, [layout.ENRICHED_TABLE])
    extra_fields = [
        field
        for field in purchases.schema
        if field.name not in ENRICHED_PURCHASES.names
    ]
    names = F.array(
        *(F.lit(field.metadata.get(HEADER, field.name)) for field in extra_fields)
    )
    values = F.array(
        *(F.col(f"`{field.name}`").cast("string") for field in extra_fields)
    )
    values_by_name = F.map_from_arrays(names, values).cast("map<string, string>")
    extras = F.map_filter(values_by_name, lambda _, value: value.isNotNull())
    numbered = with_file_position(purchases, "_position")
    return numbered.select(
        F.col("_position").alias("sort_position"),
        *ENRICHED_PURCHASES.names,
        extras.alias("extras"),
    )


def store_card_export(spark: SparkSession, path: str, processed_dir: str) -> None:
    """Store every row and column of a card export as raw strings, adding ``row_id`` if it is missing."""
    cards = read_external_csv(spark, path, StructType())
    with layout.Preparation(spark, processed_dir) as writer:
        writer.write(
            cards if "row_id" in cards.columns else with_file_position(cards, "row_id"),
            layout.CARD_TABLE,
        )


def train_on_all_columns(
    spark: SparkSession,
    processed_dir: str,
    output_dir: str,
    label: str,
    dataset: Dataset = CARDS,
    max_rows: int | None = None,
) -> DataFrame:
    """Fit both models on all stored card columns except ``label``, and return per-feature statistics.

    Rows with any missing value are dropped. If set, ``max_rows`` limits training to a stratified sample
    of that size. The models are saved as ``logistic`` and ``forest`` in ``output_dir``.
    """
    dataset, cards = with_all_columns(
        dataset, *layout.read_tables(spark, processed_dir, [layout.CARD_TABLE]), label
    )
    rows = checkpoint_wide(training_set(cards, dataset))
    rows = (
        rows if max_rows is None else checkpoint(stratified_downsample(rows, max_rows))
    )
    data = prepare_training(rows, dataset)
    logistic, forest = run_concurrently(
        spark, [partial(fit_logistic, data), partial(fit_forest, data, dataset.forest)]
    )
    save_tasks = [
        partial(logistic.save, spark, f"{output_dir}/logistic"),
        partial(forest.save, spark, f"{output_dir}/forest"),
    ]
    gini, *_ = run_concurrently(spark, [forest.gini_importance, *save_tasks])
    records = [
        (
            index,
            feature.feature,
            feature.center,
            feature.spread,
            feature.coefficient,
            gini[index],
        )
        for index, feature in enumerate(logistic.encoder.features)
    ]
    schema = (
        "feature_index int, feature string, center double, spread double, coefficient double, "
        "gini_importance double, objective double, training_rows bigint"
    )
    return create_small_dataframe(
        spark, [(*record, logistic.objective, data.rows) for record in records], schema
    )
