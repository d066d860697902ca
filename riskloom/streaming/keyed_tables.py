"""Log-structured Parquet tables whose write cost scales with the batch size rather than the table size.

Each batch is written as a new segment (a version directory) and committed by a manifest listing the live
segments. The most recent segments are merged into it as long as they are not much larger than it is. A table
therefore has O(log n) segments, and each row is rewritten O(log n) times. A segment's bucket count scales
with its row count, each bucket is sorted by key, and lookups read only the buckets for the requested keys.

Nothing is overwritten or deleted, so an interrupted job can safely be rerun. Each table assumes a single writer.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.runtime import (
    SLICE_ROWS_KEY,
    CheckpointedFrame,
    collect_bounded,
    get_int_setting,
    store,
)
from riskloom.sources import files
from riskloom.sources.tables import read_partitions

MAX_BUCKETS = 2**16

_MANIFEST_FILE = "_folders.json"


class KeyedLog:
    """An append-only table that supports lookups by ``keys``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)

    def read(self, lookup_keys: CheckpointedFrame | None = None) -> DataFrame:
        """Read the whole table, or only the rows matching ``lookup_keys``."""
        segments = self._committed()["folders"]
        if lookup_keys is None or not segments:
            return self._resolve(self._rows_in(segments))
        buckets_df = lookup_keys.frame.select(
            self._bucket(max(segment["buckets"] for segment in segments))
        ).distinct()
        lookup_buckets = {
            record["bucket"]
            for record in collect_bounded(buckets_df, MAX_BUCKETS, "buckets")
        }
        return self._resolve(
            self._rows_in(segments, lookup_buckets).join(
                lookup_keys.for_join(), self._keys, "semi"
            )
        )

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append and commit ``df``, skipping the write if ``batch_id`` matches the last commit."""
        manifest = self._committed()
        if batch_id is not None and batch_id == manifest["batch_id"]:
            return
        batch = store(df.select(*self._schema.names))
        retained_segments = manifest["folders"]
        segments_to_merge = []
        row_count = batch.rows
        while retained_segments and retained_segments[-1]["rows"] < 2 * row_count:
            segments_to_merge.append(retained_segments.pop())
            row_count += segments_to_merge[-1]["rows"]
        if batch.rows:
            versioned_df = batch.frame.withColumn(
                "version", F.lit(self._next_version())
            )
            merged_df = (
                self._resolve(
                    self._rows_in(segments_to_merge).unionByName(versioned_df)
                )
                if segments_to_merge
                else batch.frame
            )
            self._commit(retained_segments, merged_df, row_count, batch_id)

    def compact(self) -> None:
        """Compact the table into a single segment."""
        manifest = self._committed()
        if len(manifest["folders"]) > 1:
            self._commit(
                [],
                self.read(),
                sum(segment["rows"] for segment in manifest["folders"]),
                manifest["batch_id"],
            )

    def expired_folders(self) -> list[str]:
        """List the directories not in the current manifest. The caller may delete them once no reader uses them."""
        live_versions = {segment["version"] for segment in self._committed()["folders"]}
        return [
            self._folder(version)
            for version in self._versions()
            if version not in live_versions
        ]

    def _resolve(self, versioned_df: DataFrame) -> DataFrame:
        return versioned_df.select(*self._schema.names)

    def _commit(
        self,
        retained_segments: list[dict],
        df: DataFrame,
        max_rows: int,
        batch_id: int | None,
    ) -> None:
        version = self._next_version()
        required_buckets = math.ceil(
            max_rows / get_int_setting(self._spark, SLICE_ROWS_KEY)
        )
        # Round up to a power of two, so a key's bucket in a small segment can be derived from its bucket in a large one.
        num_buckets = min(1 << (required_buckets - 1).bit_length(), MAX_BUCKETS)
        bucketed_df = df.select("*", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.sortWithinPartitions("bucket", *self._keys).write.partitionBy(
            "bucket"
        ).parquet(self._folder(version))
        segment = {"version": version, "buckets": num_buckets}
        manifest = {
            "folders": [
                *retained_segments,
                segment | {"rows": self._rows_in([segment]).count()},
            ],
            "batch_id": batch_id,
        }
        files.write_json_document(
            self._spark, f"{self._folder(version)}/{_MANIFEST_FILE}", manifest
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(num_buckets)).alias("bucket")

    def _rows_in(
        self, segments: list[dict], lookup_buckets: set[int] | None = None
    ) -> DataFrame:
        paths = []
        for segment in segments:
            path = self._folder(segment["version"])
            buckets = set(
                map(int, files.list_partition_values(self._spark, path, "bucket"))
            )
            if lookup_buckets is not None:
                buckets &= {bucket % segment["buckets"] for bucket in lookup_buckets}
            paths += [f"{path}/bucket={bucket}" for bucket in sorted(buckets)]
        return read_partitions(
            self._spark,
            StructType([*self._schema]).add("version", "integer"),
            self._path,
            paths,
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/version={version}"

    def _versions(self) -> list[int]:
        """List all versions, including uncommitted ones, newest first."""
        return sorted(
            map(int, files.list_partition_values(self._spark, self._path, "version")),
            reverse=True,
        )

    def _next_version(self) -> int:
        return max(self._versions(), default=0) + 1

    def _committed(self) -> dict:
        for version in self._versions():
            if manifest := files.read_json_document(
                self._spark, f"{self._folder(version)}/{_MANIFEST_FILE}"
            ):
                return manifest
        return {"folders": [], "batch_id": None}


class KeyedTable(KeyedLog):
    """A table that supports upserts by keeping the latest row per key."""

    def upsert(self, df: DataFrame) -> None:
        self.add(df)

    def _resolve(self, versioned_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("version"))
        )
        return (
            versioned_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .select(*self._schema.names)
        )
