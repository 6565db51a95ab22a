"""Continuous order load: type CSV uploads as they land and add them to the table.

The stream carries only the paths of new uploads; its checkpoint tracks which
ones are done. Each micro-batch reads its files by their own headers, so a
changed feed keeps loading. It writes them under its batch number and then the
order date. A batch repeated after a failure replaces its own partitions, so
every upload is loaded exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.operators import orders
from keelson.sources import files

UPLOAD_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def upload_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Paths of the files arriving under ``folder``; their content is not read."""
    reader = spark.readStream.format("binaryFile").schema(UPLOAD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path")


def load_uploads(spark: SparkSession, folder: str, paths: list[str], out_path: str, batch: int, columns: list[str] | None = None) -> None:
    """Type the lines of some uploads and write them as one batch, large dates split over tasks."""
    typed = orders.type_orders(files.read_raw_csv(spark, folder, columns, paths)).withColumn("batch", F.lit(batch))
    (typed.hint("rebalance", "order_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", "order_date").parquet(out_path))


def start_order_ingest(spark: SparkSession, folder: str, out_path: str, checkpoint: str, available_now: bool = True,
                       columns: list[str] | None = None) -> StreamingQuery:
    """Load arriving uploads into the table partitioned by batch and order date.

    ``columns`` are those to take from the files, by default the original
    feed's; a column that a file lacks is null for its lines.
    """
    def load(uploads: DataFrame, batch: int) -> None:
        paths = [r.path for r in uploads.collect()]
        if paths:
            load_uploads(uploads.sparkSession, folder, paths, out_path, batch, columns)

    writer = upload_stream(spark, folder).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
