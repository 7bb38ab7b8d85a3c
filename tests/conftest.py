"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.common import storage
from shelfcast.session import build_session
from tests.odd_data import write_sample_with_edge_cases

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(local_cores=4, config={"spark.sql.shuffle.partitions": "3"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(storage.CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest sample with edge-case rows added to every feed."""
    output_dir = tmp_path_factory.mktemp("data")
    write_sample_with_edge_cases(test_data / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def scratch_root(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Replace the shared checkpoint directory with an empty temporary directory."""
    monkeypatch.setattr(storage, "_scratch_root", lambda _: str(tmp_path))
    return tmp_path


@pytest.fixture
def many_partitions(settings) -> None:
    """Force multiple partitions and shuffle joins so small tables are planned like large ones."""
    settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
