"""Alerts for sites whose records stop arriving.

The clock is the arrival of files. For each site the job remembers its last
arrival and whether that was already reported. Each batch writes this memory and
its alerts to folders of its own, so a batch repeated after a failure replaces
what it has written, and the memory it starts from is still there.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlytics.columns import DECLARED_FIELDS
from adlytics.sources import exports
from adlytics.streaming.exports import BATCH, _overwrite_partitions, _read_or_empty, _trigger

ALERTS = "site_id int, last_arrival timestamp_ntz, alert_at timestamp_ntz"
MEMORY = "site_id int, arrived_at timestamp_ntz, reported boolean, batch_id long, slot long"


def start_site_alerts(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    fields: Sequence[tuple[str, str]] = DECLARED_FIELDS,
    silent_hours: int = 48,
    available_now: bool = True,
) -> StreamingQuery:
    """Append an alert to ``out_dir/alerts`` whenever no record of a site arrived for ``silent_hours``.

    An alert is raised by the first file, of whatever content, that arrives after
    these hours, and once per outage. Batches must come in order of arrival.
    """
    alerts_path, memory_path = (os.path.join(out_dir, t) for t in ("alerts", "memory"))
    fields = list(fields)
    pause = F.make_dt_interval(F.lit(0), F.lit(silent_hours))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The memory of one batch before stays while this one writes the other slot.
        known = _read_or_empty(spark, memory_path, MEMORY).where(F.col(BATCH) == batch_id - 1)
        records = exports.records(exports.parse_lines(batch, fields), fields).where("site_id is not null")
        new = records.select("site_id", "arrived_at").distinct().withColumn("reported", F.lit(False))
        seen = known.select("site_id", "arrived_at", "reported").unionByName(new)
        seen = seen.groupBy("site_id", "arrived_at").agg(F.max("reported").alias("reported"))
        later = F.lead("arrived_at").over(Window.partitionBy("site_id").orderBy("arrived_at"))
        clock = batch.agg(F.max("arrived_at")).scalar()
        over = F.coalesce("later", clock) > F.col("arrived_at") + pause
        memory_now = os.path.join(out_dir, "seen")
        marked = seen.withColumn("later", later).withColumn("over", F.coalesce(over, F.lit(False)))
        _overwrite_partitions(marked.withColumn(BATCH, F.lit(batch_id % 2)), memory_now, BATCH)
        marked = spark.read.schema(marked.schema.add(BATCH, "long")).parquet(memory_now).where(F.col(BATCH) == batch_id % 2)

        raised = marked.where("over and not reported").select(
            "site_id", F.col("arrived_at").alias("last_arrival"), (F.col("arrived_at") + pause).alias("alert_at")
        )
        _overwrite_partitions(raised.withColumn(BATCH, F.lit(batch_id).cast("long")), alerts_path, BATCH)
        last = marked.where("later is null").select("site_id", "arrived_at", (F.col("reported") | F.col("over")).alias("reported"))
        last = last.withColumns({BATCH: F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2).cast("long")})
        _overwrite_partitions(last, memory_path, "slot")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_site_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return _read_or_empty(spark, os.path.join(out_dir, "alerts"), ALERTS).select("site_id", "last_arrival", "alert_at")
