"""Monitoring of the order topic: how late messages reach the broker, and how far processing lags behind it.

Every micro-batch adds its counts per partition and hour, and one monitoring row of its own. Both are
stored under the batch's number, so a batch that is repeated after a restart neither loses nor doubles a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_run_root
from tessera.sinks.batches import BatchTable
from tessera.sources.readers import table_path
from tessera.streaming.orders import FILES_PER_BATCH, ORDER_TOPIC, SENT_FORMAT
from tessera.streaming.promo import is_json_object
from tessera.streaming.topics import read_topic_stream

LATE_AFTER = 3600
HOURS = "partition INT, hour TIMESTAMP_NTZ, messages BIGINT, late_messages BIGINT, delayed BIGINT, delay_sum DECIMAL(38,0), delay_max BIGINT"
BATCHES = "messages BIGINT, late_messages BIGINT, max_processing_delay DOUBLE"


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def send_delays(messages: DataFrame) -> DataFrame:
    """``partition, timestamp, delay``: microseconds from sending to the broker; NULL where the send time can't be read."""
    text = F.when(is_json_object("value"), F.from_json("value", "sent_dttm STRING")["sent_dttm"])
    sent = F.try_to_timestamp(text, F.lit(SENT_FORMAT)).cast("timestamp_ntz")
    return messages.where(F.col("topic") == ORDER_TOPIC).select(
        "partition", "timestamp", F.timestamp_diff("MICROSECOND", sent, F.col("timestamp")).alias("delay"))


def _sum_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("partition", "hour").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "late_messages", "delayed")],
        F.sum("delay_sum").alias("delay_sum"), F.max("delay_max").alias("delay_max"))


class LagMonitor:
    """Counts per partition and hour, and one row per micro-batch, under one root."""

    def __init__(self, spark: SparkSession, root: str, late_after: float = LATE_AFTER,
                 clock: Callable[[], dt.datetime] = _utc_now):
        self.hours = BatchTable(spark, f"{root}/order_stream_hours", HOURS, _sum_hours)
        self.batches = BatchTable(spark, f"{root}/order_stream_batches", BATCHES)
        self.late = F.col("delay") >= int(late_after * 1_000_000)
        self.clock = clock

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        delays = send_delays(batch).persist()
        counts = [F.count("*").alias("messages"), F.count(F.when(self.late, 1)).alias("late_messages")]
        self.hours.write(delays.groupBy("partition", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")).agg(
            *counts, F.count("delay").alias("delayed"), F.sum(F.col("delay").cast("decimal(20,0)")).cast("decimal(38,0)").alias("delay_sum"),
            F.max("delay").alias("delay_max")), batch_id)
        behind = F.timestamp_diff("MICROSECOND", F.min("timestamp"), F.lit(self.clock()).cast("timestamp_ntz"))
        self.batches.write(delays.agg(*counts, (behind / 1_000_000).alias("max_processing_delay")), batch_id)
        delays.unpersist()

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Process what has arrived since the last run."""
        (stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    def report(self) -> DataFrame:
        """Messages, late messages, mean and greatest send delay in seconds per partition and hour."""
        return self.hours.read().select(
            "partition", "hour", "messages", "late_messages",
            (F.col("delay_sum").cast("double") / F.col("delayed") / 1_000_000).alias("avg_send_delay"),
            (F.col("delay_max") / 1_000_000).alias("max_send_delay"))


def order_stream_lag_job(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """Monitor the landed order topic."""
    root = target_root or new_run_root(spark, "order-lag")
    monitor = LagMonitor(spark, root)
    monitor.run(read_topic_stream(spark, table_path(source_root, "topic_messages"), topics=[ORDER_TOPIC],
                                  max_files_per_trigger=FILES_PER_BATCH), f"{root}/_checkpoints/order-lag")
    return monitor.report()


ORDER_STREAM_LAG_SQL = """
WITH m AS (
  SELECT partition, timestamp AS t, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
    THEN epoch_us(timestamp) - epoch_us(try_strptime(value->>'$.sent_dttm', '%Y-%m-%d %H:%M:%S')) END AS delay
  FROM topic_messages WHERE topic = 'order_events'
)
SELECT partition, date_trunc('hour', t) AS hour, count(*) AS messages, count(*) FILTER (delay >= 3600000000) AS late_messages,
       avg(delay) / 1e6 AS avg_send_delay, max(delay) / 1e6 AS max_send_delay
FROM m GROUP BY ALL
"""
