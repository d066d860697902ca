import os
from types import SimpleNamespace

import pytest

from riskloom import runtime
from tests.support import get_physical_plan, settings


def mock_session_without_checkpoint_dir(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_session_without_checkpoint_dir("yarn", []))


def test_local_session_falls_back_to_temp_dir():
    checkpoint_dirs = []
    assert [
        runtime.get_shared_folder(
            mock_session_without_checkpoint_dir("local[2]", checkpoint_dirs)
        )
    ] == checkpoint_dirs
    assert os.path.isdir(checkpoint_dirs[0])


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    paths = {runtime.new_scratch_path(spark, "test") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(runtime.get_shared_folder(spark)) for path in paths)


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    narrow = runtime.store(spark.range(100))
    wide = runtime.store(
        spark.range(3).selectExpr(
            "id", "named_struct('text', repeat('x', 10000)) AS nested"
        )
    )
    assert (narrow.rows, narrow.bytes, wide.rows) == (100, 800, 3)
    with settings(spark, {runtime.BROADCAST_BYTES_KEY: 1000}):
        assert "BroadcastHashJoin" in get_physical_plan(
            spark.range(10**9).join(narrow.for_join(), "id")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            spark.range(10**9).join(wide.for_join(), "id")
        )


def test_store_handles_empty_dataframe(spark):
    for empty_df in (
        spark.range(5).limit(0),
        spark.range(5).filter("id > 9").distinct(),
    ):
        assert (runtime.store(empty_df).rows, runtime.store(empty_df).bytes) == (0, 0)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(ValueError, match="at most 4 ids"):
        runtime.collect_bounded(spark.range(5), 4, "ids")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(size).count for size in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_overlapping_short_methods_contexts_restore_session_config(spark):
    first = runtime.short_methods(spark)
    second = runtime.short_methods(spark)
    with settings(spark, {runtime.HUGE_METHOD_LIMIT_KEY: 30_000}):
        first.__enter__()
        with second:
            first.__exit__(None, None, None)
            assert spark.conf.get(runtime.HUGE_METHOD_LIMIT_KEY) == "8000"
        assert spark.conf.get(runtime.HUGE_METHOD_LIMIT_KEY) == "30000"
