import os

import pytest

from riskloom.runtime import BROADCAST_BYTES_KEY, SLICE_ROWS_KEY
from riskloom.session import build_session
from tests.hostile import write_edge_case_copy
from tests.support import get_physical_plan, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_tables(small_tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("hostile"))
    write_edge_case_copy(small_tables, output_dir)
    return output_dir


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame checkpointed in the test, as checkpointing truncates lineage."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture
def tight_limits(spark):
    """Force small inputs through the large-input code paths: sliced groups, salted keys, no broadcasts."""
    with settings(spark, {SLICE_ROWS_KEY: 16, BROADCAST_BYTES_KEY: 64}):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def either_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
