"""Where jobs write, and concurrent writes of independent tables."""

import os
import tempfile

import pytest

from adlytics import storage


def test_run_dirs_are_new_and_under_the_checkpoint_folder(spark):
    root = storage.checkpoint_root(spark)
    a, b = storage.new_run_dir(spark, "job"), storage.new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_write_tables_writes_all_and_raises_a_failure(spark):
    out = tempfile.mkdtemp(prefix="tables-")
    df = spark.range(5)
    storage.write_tables([(df, os.path.join(out, "a")), (df, os.path.join(out, "b"))])
    assert spark.read.parquet(os.path.join(out, "a")).count() == 5
    assert spark.read.parquet(os.path.join(out, "b")).count() == 5

    blocker = os.path.join(out, "file")
    with open(blocker, "w") as f:
        f.write("not a folder")
    with pytest.raises(Exception):
        storage.write_tables([(df, os.path.join(out, "c")), (df, os.path.join(blocker, "d"))])
    assert spark.read.parquet(os.path.join(out, "c")).count() == 5
