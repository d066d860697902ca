"""An append-only Parquet table of purchases, loaded incrementally in batches.

Writes only add directories and merges are idempotent, so a job that failed at any point can
safely be rerun. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from riskloom.operators.cleaning import (
    derive_features,
    deduplicate_rows,
    fingerprint,
    parse_purchases,
)
from riskloom.runtime import CheckpointedFrame, collect_bounded, store
from riskloom.sources import files
from riskloom.sources.tables import read_partitions

# Upper bound on the number of distinct dates with a four-digit year.
MAX_DAYS = 366 * 9999

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MANIFEST_FILE = "_folders.json"


def clean_and_fingerprint(batch_df: DataFrame) -> DataFrame:
    """Clean a raw batch of purchases and add a ``fingerprint`` of each row's raw content."""
    parsed_df = deduplicate_rows(parse_purchases(batch_df))
    return derive_features(
        parsed_df.withColumn("fingerprint", fingerprint(parsed_df.schema))
    )


def anti_join_on_fingerprint(
    incoming: CheckpointedFrame, existing_df: DataFrame
) -> CheckpointedFrame:
    """Anti-join on fingerprint, without shuffling the large existing table if ``incoming`` can be broadcast."""
    existing_df = existing_df.select("fingerprint")
    if incoming.fits_broadcast:
        existing_df = existing_df.join(
            F.broadcast(incoming.frame.select("fingerprint")), "fingerprint", "semi"
        )
    return store(incoming.frame.join(existing_df, "fingerprint", "anti"))


class PurchaseLog:
    """All distinct purchases ingested so far, cleaned and passed through ``transform``.

    Each row stores the fingerprint of its raw content, so duplicates are detected however late they
    arrive. ``partition`` is ``purchase_day`` or a column derived from it, such as the month. Files
    are sorted by day, and a merge reads only the days present in its batch. Batches must arrive
    in ``row_id`` order for deduplication to keep the smallest id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._partition = partition
        self._finish = transform
        self._schema = StructType([*schema, StructField("fingerprint", BinaryType())])

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the whole log, or only the purchase days present in ``touched_by``."""
        return self._read(touched_by).drop("fingerprint")

    def merge(self, batch_df: DataFrame) -> None:
        """Insert the purchases from a raw batch that are not already in the log."""
        self.append(self.unseen(batch_df))

    def unseen(self, batch_df: DataFrame) -> CheckpointedFrame:
        """Return the transformed rows that ``merge`` would insert."""
        incoming = store(
            self._finish(clean_and_fingerprint(batch_df)).select(*self._schema.names)
        )
        if not files.exists(self._spark, self._path):
            return incoming
        return anti_join_on_fingerprint(incoming, self._read(touched_by=incoming.frame))

    def append(self, new_purchases: CheckpointedFrame) -> None:
        """Write the rows to new ``delivery=<id>`` directories within their partitions.

        A plain append could also commit files that a killed job left in Spark's temporary directory.
        Dynamic partition overwrite stages each job separately, and replaces nothing because the id is new.
        """
        if new_purchases.rows:
            df = new_purchases.frame.withColumn(
                "delivery", F.lit(f"d{uuid.uuid4().hex}")
            ).hint("rebalance", self._partition)
            df = df.sortWithinPartitions(self._partition, "delivery", "purchase_day")
            writer = df.write.partitionBy(self._partition, "delivery").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._path, mode="overwrite")

    def _read(self, touched_by: DataFrame | None) -> DataFrame:
        partition_values, day_filter = (
            set(files.list_partition_values(self._spark, self._path, self._partition)),
            "true",
        )
        if touched_by is not None:
            partition_expr = (
                f"coalesce(string({self._partition}), '{_NULL_PARTITION}') AS name"
            )
            days_df = touched_by.selectExpr(
                partition_expr, "string(purchase_day) AS day"
            ).distinct()
            partition_by_day = {
                row["day"]: row["name"]
                for row in collect_bounded(days_df, MAX_DAYS, "days")
            }
            partition_values &= set(partition_by_day.values())
            date_literals = (
                ", ".join(f"DATE '{day}'" for day in partition_by_day if day) or "NULL"
            )
            day_filter = (
                f"purchase_day IN ({date_literals})"
                + " OR purchase_day IS NULL" * (None in partition_by_day)
            )
        partition_paths = [
            f"{self._path}/{self._partition}={value}"
            for value in sorted(partition_values)
        ]
        return read_partitions(
            self._spark, self._schema, self._path, partition_paths
        ).filter(day_filter)
