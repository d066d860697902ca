"""Incremental updates to the enriched purchase and user feature tables, one raw batch at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.geolocation import CountryLookup
from riskloom.operators.users import FEATURE_INPUTS, user_features
from riskloom.runtime import store
from riskloom.sources.schemas import CLEAN_PURCHASES, ENRICHED_PURCHASES, USER_FEATURES
from riskloom.streaming.keyed_tables import KeyedLog, KeyedTable
from riskloom.streaming.purchase_log import (
    PurchaseLog,
    clean_and_fingerprint,
    anti_join_on_fingerprint,
)


class EnrichedTable:
    """Incrementally maintained enriched purchases, equivalent to ``enrich_purchases`` over all applied batches.

    Partitioned by purchase day. Use ``by_month`` to reduce the file count with frequent small batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ip_ranges_df: DataFrame,
        by_month: bool = False,
    ):
        country_lookup = CountryLookup(ip_ranges_df)
        schema = (
            StructType([*ENRICHED_PURCHASES]).add("purchase_month", "date")
            if by_month
            else ENRICHED_PURCHASES
        )

        def enrich(cleaned_df: DataFrame) -> DataFrame:
            return country_lookup.locate(cleaned_df).withColumn(
                "purchase_month", F.trunc("purchase_day", "month")
            )

        self.log = PurchaseLog(
            spark,
            path,
            schema,
            "purchase_month" if by_month else "purchase_day",
            enrich,
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.log.merge(batch_df)

    def read(self) -> DataFrame:
        return self.log.read().select(*ENRICHED_PURCHASES.names)


class UserFeatureTable:
    """Incrementally maintained user features, equivalent to ``user_features`` over all applied batches.

    Exact medians and distinct counts cannot be updated from running totals, so the cleaned purchase
    history is stored alongside the table and used to recompute features for the users in each batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        history_schema = StructType(
            [CLEAN_PURCHASES[name] for name in FEATURE_INPUTS]
        ).add("fingerprint", "binary")
        self._history = KeyedLog(spark, f"{path}/history", history_schema, ["user_id"])
        self._table = KeyedTable(spark, f"{path}/users", USER_FEATURES, ["user_id"])

    def apply(self, batch_df: DataFrame) -> None:
        incoming = store(
            clean_and_fingerprint(batch_df.filter("user_id IS NOT NULL")).select(
                *FEATURE_INPUTS, "fingerprint"
            )
        )
        history_df = self._history.read(
            store(incoming.frame.select("user_id").distinct())
        )
        new_purchases = anti_join_on_fingerprint(incoming, history_df)
        if new_purchases.rows:
            # Append to the history last, so a retry recomputes any user whose purchases are not yet recorded.
            self._table.upsert(
                user_features(history_df.unionByName(new_purchases.frame))
            )
            self._history.add(new_purchases.frame)

    def read(self) -> DataFrame:
        return self._table.read()

    def compact(self) -> list[str]:
        """Compact the table and its history into one directory each, and return the expired directories."""
        for table in (self._table, self._history):
            table.compact()
        return self._table.expired_folders() + self._history.expired_folders()
