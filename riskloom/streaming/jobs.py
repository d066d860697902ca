"""Structured Streaming jobs over Parquet file sources.

No job uses a watermark, because purchases and duplicates can arrive months late and must still be handled
correctly. Each job writes its results and checkpoint under ``output_dir`` and resumes from that checkpoint.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.models.forest import Forest
from riskloom.operators.cleaning import (
    replace_nan_with_null,
    derive_features,
    fingerprint,
    parse_purchases,
)
from riskloom.operators.geolocation import CountryLookup
from riskloom.operators.metrics import confusion_counts, is_usable_score
from riskloom.operators.profiling import compute_fraud_rates
from riskloom.operators.users import activity_from_days, daily_activity
from riskloom.plans.score_reports import FOLD_KEY
from riskloom.runtime import checkpoint, store
from riskloom.sources.schemas import CARD_PAYMENTS, SCORE_LOG, SHOP_PURCHASES
from riskloom.sources.tables import write_table
from riskloom.streaming.deliveries import EnrichedTable
from riskloom.streaming.keyed_tables import KeyedLog, KeyedTable

# State holds a key for every row ever seen, so store it on disk with RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a key lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that stream files from ``source`` into a table under ``output_dir``."""

    schema: StructType

    def __init__(self, spark: SparkSession, source: str, output_dir: str):
        self.spark = spark
        self.source = source
        self.output = output_dir

    def start(self, files_per_batch: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the streaming query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **rate_limit_options
        )
        writer = self._writer(reader.parquet(self.source)).option(
            "checkpointLocation", f"{self.output}/progress"
        )
        # The query copies the session config at startup, so these settings can be unset afterwards.
        unset_keys = [
            key for key in STATE_SETTINGS if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, STATE_SETTINGS[key])
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process all currently available files, then stop."""
        self.start(files_per_batch, availableNow=True).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the input stream and return its writer."""


class EnrichPurchases(StreamJob):
    """Cleans, deduplicates and geolocates incoming purchases.

    Purchases are deduplicated against the output table, so the streaming query is stateless.
    """

    schema = SHOP_PURCHASES

    def __init__(
        self, spark: SparkSession, source: str, output_dir: str, ip_ranges_df: DataFrame
    ):
        super().__init__(spark, source, output_dir)
        self._table = EnrichedTable(
            spark, f"{output_dir}/enriched", ip_ranges_df, by_month=True
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self._table.apply(batch_df)
        )


class UserVelocity(StreamJob):
    """Maintains each user's activity, spend, device count and 24-hour velocity.

    Streaming state deduplicates purchases and (user, device) pairs. Each micro-batch appends partial
    aggregates per user and day, then recomputes the affected users from their stored aggregates. Late
    purchases therefore split the correct inter-purchase interval without rereading earlier purchases.
    """

    schema = SHOP_PURCHASES
    _USERS = (
        "user_id bigint, first_purchase timestamp, last_purchase timestamp, purchases bigint, "
        "total_purchase_value double, unique_devices bigint, velocity_24h double"
    )
    _INPUTS = (
        "user_id",
        "signup_time",
        "purchase_time",
        "purchase_day",
        "purchase_value",
    )
    _MEANS = ("avg_purchase_value",)

    def __init__(self, spark: SparkSession, source: str, output_dir: str):
        super().__init__(spark, source, output_dir)
        self._table = KeyedTable(
            spark, f"{output_dir}/users", StructType.fromDDL(self._USERS), ["user_id"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_purchases(stream_df.filter("user_id IS NOT NULL"))
        cleaned_df = derive_features(
            parsed_df.withColumn("fingerprint", fingerprint(parsed_df.schema))
        )
        unpivot_sql = "stack(2, true, fingerprint, false, binary(device_id)) AS (is_purchase, fact)"
        events_df = cleaned_df.selectExpr(*self._INPUTS, unpivot_sql)
        new_events_df = events_df.filter("fact IS NOT NULL").dropDuplicates(
            ["user_id", "is_purchase", "fact"]
        )
        return new_events_df.drop("fact").writeStream.foreachBatch(self._refresh_users)

    def _refresh_users(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        new_device_counts_df = batch_df.groupBy("user_id").agg(
            F.expr("count_if(NOT is_purchase) AS devices")
        )
        batch_aggs_df = daily_activity(
            batch_df.filter("is_purchase"), self._MEANS
        ).unionByName(new_device_counts_df, allowMissingColumns=True)
        aggregate_log = KeyedLog(
            self.spark, f"{self.output}/sums", batch_aggs_df.schema, ["user_id"]
        )
        aggregate_log.add(batch_aggs_df, batch_id)

        stored_aggs_df = aggregate_log.read(
            store(new_device_counts_df.select("user_id"))
        )
        device_counts_df = stored_aggs_df.groupBy("user_id").agg(
            F.sum("devices").alias("unique_devices")
        )
        self._table.upsert(
            activity_from_days(
                stored_aggs_df.filter("devices IS NULL"), self._MEANS
            ).join(device_counts_df, "user_id")
        )


class DailyCountryFraud(StreamJob):
    """Maintains purchase counts and fraud rates per day and country, updating past days when late data arrives.

    State holds one fingerprint per purchase and one set of counts per day and country.
    """

    schema = SHOP_PURCHASES
    _RATES = "purchase_day date, country string, purchases bigint, labelled bigint, frauds bigint, fraud_rate double"

    def __init__(
        self, spark: SparkSession, source: str, output_dir: str, ip_ranges_df: DataFrame
    ):
        super().__init__(spark, source, output_dir)
        self._countries = CountryLookup(ip_ranges_df)
        schema = StructType.fromDDL(self._RATES)
        self._table = KeyedTable(
            spark, f"{output_dir}/rates", schema, ["purchase_day", "country"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_purchases(stream_df)
        deduplicated_df = parsed_df.withColumn(
            "fingerprint", fingerprint(parsed_df.schema)
        ).dropDuplicates(["fingerprint"])
        enriched_df = self._countries.locate(derive_features(deduplicated_df)).dropna(
            subset=["purchase_day", "country"]
        )
        rates_df = compute_fraud_rates(enriched_df, ["purchase_day", "country"])
        return rates_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._table.upsert(batch_df)
        )


class CardAlerts(StreamJob):
    """Emits one alert for each incoming card payment that ``forest`` classifies as fraud.

    Each micro-batch overwrites its own partition, so retries are idempotent.
    """

    schema = CARD_PAYMENTS
    _ALERTS = "row_id bigint, time_seconds double, amount double, probability double"

    def __init__(
        self, spark: SparkSession, source: str, output_dir: str, forest: Forest
    ):
        super().__init__(spark, source, output_dir)
        self._forest = forest

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self._ALERTS)
            .parquet(f"{self.output}/alerts")
            .drop("batch_id")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._raise_alerts)

    def _raise_alerts(self, payments_df: DataFrame, batch_id: int) -> None:
        flagged_df = self._forest.score(payments_df).filter("prediction = 1")
        alerts_df = replace_nan_with_null(
            flagged_df.select("row_id", "time_seconds", "amount", "probability")
        )
        write_table(alerts_df, f"{self.output}/alerts", f"batch_id={batch_id}")


class ModelMonitor(StreamJob):
    """Maintains each model's confusion matrix, precision, recall and F1 from its score log.

    State holds the score IDs seen so far and one set of counts per model and fold.
    """

    schema = SCORE_LOG
    _METRICS = (
        "dataset string, model string, candidate int, fold int, "
        "tn bigint, fp bigint, fn bigint, tp bigint, precision double, recall double, f1 double"
    )

    def __init__(self, spark: SparkSession, source: str, output_dir: str):
        super().__init__(spark, source, output_dir)
        self._table = KeyedTable(
            spark, f"{output_dir}/metrics", StructType.fromDDL(self._METRICS), FOLD_KEY
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        metrics_df = confusion_counts(
            stream_df.filter(is_usable_score()).dropDuplicates(["score_id"]), FOLD_KEY
        )
        return metrics_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._table.upsert(batch_df)
        )
