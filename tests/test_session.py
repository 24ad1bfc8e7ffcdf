"""Stored tables and checkpoints go to the session's checkpoint folder."""

from __future__ import annotations

from inflight.session import ensure_workspace, new_table_path, table_path


def test_workspace_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured
    assert ensure_workspace(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() == configured


def test_table_paths(spark):
    root = ensure_workspace(spark)
    assert table_path(spark, "a/b") == f"{root}/tables/a/b"
    first, second = new_table_path(spark, "x"), new_table_path(spark, "x")
    assert first != second and first.startswith(f"{root}/tables/x-")
