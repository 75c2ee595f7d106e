"""Session options and shared folders."""

import os

from tickstack.session import REQUIRED_CONF, configure, run_dir, shared_dir


def test_configure_sets_options_and_keeps_the_checkpoint_folder(spark):
    before = spark.sparkContext.getCheckpointDir()
    configure(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value
    assert spark.sparkContext.getCheckpointDir() == before
    assert shared_dir(spark) == before.rstrip("/")


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    root = shared_dir(spark).replace("file:", "", 1)
    for path in (first, second):
        local = path.replace("file:", "", 1)
        assert local.startswith(root) and os.path.isdir(local)
