"""Session helpers and the command line's query runner."""

from __future__ import annotations

import glob

import pytest

from adtally.session import RECOMMENDED_CONF, checkpoint_root, scratch_dir


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = scratch_dir(spark, "staging"), scratch_dir(spark, "staging")
    assert first.startswith(root + "/adtally/staging-") and second.startswith(root + "/adtally/staging-")
    assert first != second


def test_missing_checkpoint_folder_is_reported():
    class NoCheckpoint:
        class conf:
            @staticmethod
            def get(key, default=None):
                return default

        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(NoCheckpoint)


def test_recommended_settings_broadcast_only_measured_sides():
    assert RECOMMENDED_CONF["spark.sql.autoBroadcastJoinThreshold"] == "-1"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"


def test_command_line_query(spark, small_tables, scratch):
    from adtally.__main__ import main

    out = f"{scratch}/cli-query"
    assert main(["query", "count_placements", "--tables", small_tables, "--output", out]) == 0
    lines = []
    for path in sorted(glob.glob(f"{out}/part-*")):
        with open(path, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    expected = spark.read.parquet(f"{small_tables}/siteads.parquet").count()
    assert lines == ["totalPublishedAds", str(expected)]
