"""Where jobs write intermediate and output tables.

Jobs write under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor and the driver can
reach. Only a local session without that setting gets a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local folder only for a
    local-mode session that has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="adlytics-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the outputs of one job run."""
    return os.path.join(checkpoint_root(spark), "adlytics", job, uuid.uuid4().hex)


def write_tables(outputs: Sequence[tuple[DataFrame, str]], parallel: int = 4) -> None:
    """Write independent tables as Parquet (replacing what is there), submitting
    up to ``parallel`` Spark jobs at once from driver threads so that small
    outputs share the cluster instead of queueing one after another. The
    first failure is raised once all writes have ended."""
    def write(item: tuple[DataFrame, str]) -> None:
        df, path = item
        df.write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write, item) for item in outputs]
    for f in futures:
        f.result()
