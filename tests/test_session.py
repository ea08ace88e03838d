"""Working folders come from the session's checkpoint folder."""

from __future__ import annotations

from sightline.session import checkpoint_root, fresh_work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert first.startswith(root.rstrip("/") + "/job-") and second.startswith(root.rstrip("/") + "/job-")
    assert first != second
