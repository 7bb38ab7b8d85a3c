"""Tests for intermediate table storage and scratch table cleanup."""

import csv
import math
import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from shelfcast.common import storage
from tests.support import table

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
KEY_VALUE_SCHEMA = "key string, value int"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    checkpoint_dir = spark.conf.get(
        storage.CHECKPOINT_SETTING, checkpoint_dir
    ).removeprefix("file:")
    files = storage.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_scratch_tables_are_deleted_on_release_or_exit_unless_kept(spark, scratch_root):
    def list_labels():
        return sorted(folder.name.split("-")[1] for folder in scratch_root.iterdir())

    (scratch_root / "shelfcast-foreign-0").mkdir()
    with storage.Scratch(spark) as scratch:
        released_df, retained_df, _ = (
            scratch.table(spark.range(3), label) for label in ("old", "kept", "other")
        )
        scratch.release(released_df)
        scratch.keep(retained_df)
        assert list_labels() == ["foreign", "kept", "other"]
    assert list_labels() == ["foreign", "kept"] and retained_df.count() == 3


def test_create_temp_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_temp_dir(cluster_session, "rows")
