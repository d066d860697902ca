"""Shared scratch storage, checkpointing helpers and size limits for operators."""

import math
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

SEED = 42

# Skew threshold: a group is split across tasks if it exceeds this row count and is too large for its partition.
SLICE_ROWS_KEY = "spark.riskloom.sliceRows"
# Maximum size of a broadcast DataFrame, in bytes.
BROADCAST_BYTES_KEY = "spark.riskloom.broadcastBytes"
# Maximum number of independent Spark jobs, such as cross-validation fits, to run concurrently.
CONCURRENT_JOBS_KEY = "spark.riskloom.concurrentJobs"
# Root directory for the tables and models of the built-in analyses, with a subdirectory named after each.
OUTPUT_ROOT_KEY = "spark.riskloom.outputRoot"

_DEFAULTS = {
    SLICE_ROWS_KEY: 128 * 1024,
    BROADCAST_BYTES_KEY: 64 * 1024 * 1024,
    CONCURRENT_JOBS_KEY: 8,
}

SAMPLES_PER_SLICE = 32

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
_MAX_JIT_METHOD_BYTES = 8000
_earlier_limits = WeakKeyDictionary()
_limits_lock = threading.Lock()


def get_int_setting(spark: SparkSession, key: str) -> int:
    """Return an integer riskloom setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, which must be accessible to all executors.

    It may be unset only in local mode, where a temporary directory is used instead.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskloom-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_output_path(spark: SparkSession, analysis_name: str) -> str:
    """Return the output directory for an analysis, or a scratch path if no output root is configured."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    return (
        f"{root.rstrip('/')}/{analysis_name}"
        if root
        else new_scratch_path(spark, analysis_name)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the codegen method size, so wide projections are not fused into one oversized method.

    Threads may enter and exit in any order: the last to exit restores the session's original limit.
    """
    with _limits_lock:
        previous_limits = _earlier_limits.setdefault(spark, [])
        previous_limits.append(int(spark.conf.get(HUGE_METHOD_LIMIT_KEY)))
        spark.conf.set(
            HUGE_METHOD_LIMIT_KEY, min(previous_limits[0], _MAX_JIT_METHOD_BYTES)
        )
    try:
        yield
    finally:
        with _limits_lock:
            spark.conf.set(HUGE_METHOD_LIMIT_KEY, previous_limits.pop())


def checkpoint_wide(rows: DataFrame) -> DataFrame:
    """Checkpoint a wide DataFrame with the codegen method size capped by ``short_methods``."""
    with short_methods(rows.sparkSession):
        return checkpoint(rows)


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and immediately clean up the upstream shuffle files."""
    checkpointed_df = checkpoint(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= get_int_setting(
            self.frame.sparkSession, BROADCAST_BYTES_KEY
        )

    @property
    def slice_rows(self) -> int:
        """Maximum rows of one group per task: half a shuffle partition, or the configured slice size if larger."""
        spark = self.frame.sparkSession
        return max(
            get_int_setting(spark, SLICE_ROWS_KEY),
            math.ceil(self.rows / (2 * get_shuffle_partitions(spark))),
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return (
            F.broadcast(self.frame) if self.fits_broadcast else self.frame.hint("merge")
        )

    def slice_sample(self) -> DataFrame:
        """Sample about ``SAMPLES_PER_SLICE`` rows per slice. The sample size scales with the cluster, not the data."""
        return self.frame.sample(
            fraction=min(1.0, SAMPLES_PER_SLICE / self.slice_rows), seed=SEED
        )


def store(rows: DataFrame | CheckpointedFrame) -> CheckpointedFrame:
    """Checkpoint ``rows``, collecting the row count and estimated size in the same pass."""
    if isinstance(rows, CheckpointedFrame):
        return rows
    row_bytes_sql = " + ".join(
        _column_bytes_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    metric_exprs = F.expr("count(1) AS rows"), F.expr(
        f"coalesce(sum({row_bytes_sql}), 0) AS bytes"
    )
    observed_df = rows.observe("size", *metric_exprs)
    checkpointed_df = checkpoint(observed_df)
    # Avoid Observation: in Spark 4.1, a session that has used one can no longer apply newly fitted
    # MLlib classifiers. If this private API becomes unavailable, fall back to a second pass.
    try:
        metrics = observed_df._jdf.queryExecution().observedMetrics().apply("size")
    except (AttributeError, Py4JError):
        return CheckpointedFrame(
            checkpointed_df, *checkpointed_df.agg(*metric_exprs).first()
        )
    return CheckpointedFrame(checkpointed_df, metrics.getLong(0), metrics.getLong(1))


def as_dataframe(rows: DataFrame | CheckpointedFrame) -> DataFrame:
    return rows.frame if isinstance(rows, CheckpointedFrame) else rows


def _column_bytes_sql(column: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size in bytes of a column value in a Spark row."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _column_bytes_sql(f"{column}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({column}), 0)"
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return f"8 + coalesce(octet_length(string({column})), 0)"
    return "8"


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[dict]:
    """Collect a small result to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    arrow_table = rows.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return arrow_table.to_pylist()


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so Spark can plan and scan it without Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = schema.toNullable()
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def run_concurrently[R](
    spark: SparkSession, actions: Iterable[Callable[[], R]]
) -> list[R]:
    """Run independent actions concurrently so that small stages share the cluster.

    Results are returned in the order of ``actions``; the first failure is raised.
    """
    with ThreadPoolExecutor(get_int_setting(spark, CONCURRENT_JOBS_KEY)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently[I, R](
    spark: SparkSession, action: Callable[[I], R], items: Iterable[I]
) -> list[R]:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, [partial(action, item) for item in items])


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
