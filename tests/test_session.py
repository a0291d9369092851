"""Session settings the jobs rely on, and where scratch tables go."""

from __future__ import annotations

from marketlens.session import ensure_checkpoint_dir, scratch_path


def test_session_settings(spark):
    conf = spark.conf
    assert conf.get("spark.sql.session.timeZone") == "UTC"
    assert conf.get("spark.ui.enabled") == "false"
    assert conf.get("spark.sql.adaptive.enabled") == "true"
    assert conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    assert conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


def test_scratch_paths_are_new_and_under_the_checkpoint_folder(spark):
    root = ensure_checkpoint_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "t"), scratch_path(spark, "t")
    assert a != b and a.startswith(root.rstrip("/") + "/t-") and b.startswith(root.rstrip("/") + "/t-")
