"""Session helpers: UTC pinning and run folders under the checkpoint root."""

from revwatch.session import checkpoint_root, use_utc, work_dir


def test_checkpoint_root_uses_the_configured_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    # Spark registers a unique subfolder of the configured folder.
    assert configured in root
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_work_dirs_are_unique_and_under_the_root(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark)) and b.startswith(checkpoint_root(spark))


def test_use_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        use_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
