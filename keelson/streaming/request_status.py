"""Streaming count of task requests per UTC hour and status.

Repeated deliveries (same ``seq``) are dropped within the watermark, every
request is classified as the batch job does, and counts are kept per
(hour, status) in state. The query runs in update mode: each micro-batch
writes the counts it changed to ``<out>/batch=<id>``, so a replayed batch
rewrites the same files, and the current count of a group is the one from
its newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.operators import requests

ALLOWED_LATENESS = "1 hour"


def request_status_counts(envelopes: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Per (hour, status): distinct requests, from a stream of request envelopes."""
    once = envelopes.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"])
    classified = requests.classify(requests.parse_bodies(requests.flatten_requests_rows(once)))
    return (classified.groupBy(F.window("ts", "1 hour").alias("w"), "status")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("hour"), "status", "requests"))


def start_request_status(envelopes: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_path}/batch={batch_id}")

    writer = (request_status_counts(envelopes).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest count of every (hour, status) written by the stream."""
    updates = spark.read.parquet(out_path)
    return (updates.groupBy("hour", "status")
            .agg(F.max(F.struct("batch_id", "requests"))["requests"].alias("requests")))
