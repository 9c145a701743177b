"""Working folders live under the session's checkpoint directory, one fresh folder per call."""

from __future__ import annotations

from tidemark.scratch import checkpoint_root, scratch


def test_working_folders_sit_under_the_checkpoint_directory(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.rstrip("/").split("/")[-1] in root


def test_each_call_gives_a_new_folder(spark):
    a, b = scratch(spark, "job"), scratch(spark, "job")
    assert a.root != b.root
    assert a.root.startswith(checkpoint_root(spark).rstrip("/") + "/tidemark/job-")
