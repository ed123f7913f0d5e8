"""Topics: Kafka, or a folder of Parquet files with the same columns.

A stage reads a topic as a stream and publishes JSON records to another
topic. Two backends share one record shape (``partition``, ``offset``,
``value`` plus Kafka's envelope where there is one):

* Kafka, through Spark's Kafka connector (needs the connector package).
* A folder: the file sink writes it exactly once per micro-batch (its commit
  log lists the files of committed batches), and the file source streams it
  file by file. Batch readers of the folder see only committed files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from roadpulse.schemas import PUBLISHED


def kafka_source_options(servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of a Kafka stream source for one topic; it fails if unread records have expired."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream: key, value, topic, partition, offset, timestamp, timestampType."""
    return spark.readStream.format("kafka").options(**kafka_source_options(servers, topic, starting_offsets)).load()


def kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str, name: str | None = None) -> DataStreamWriter:
    """An append stream writer publishing ``value`` (and ``key`` if present) to a Kafka topic, checkpointed."""
    writer = (df.writeStream.format("kafka").outputMode("append").option("kafka.bootstrap.servers", servers)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    return writer.queryName(name) if name else writer


def publish_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Batch-publish the ``value`` column (and ``key`` if present) of a table to a Kafka topic."""
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def _local_path(path: str) -> str | None:
    if "://" in path and not path.startswith("file:"):
        return None
    return path.replace("file:", "", 1)


def read_folder_stream(spark: SparkSession, path: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or a single landed Parquet file) as a file stream with a fixed schema.

    A file stream needs a folder; a landed single file is streamed from its
    parent folder with a name filter. A local topic folder that does not
    exist yet is created with an empty sink commit log, so a stage can start
    before the stage feeding it and still read only committed files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = _local_path(path)
    if local is not None and os.path.isfile(local):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    if local is not None and not os.path.exists(local):
        os.makedirs(os.path.join(local, "_spark_metadata"), exist_ok=True)
    return reader.parquet(path)


def folder_sink(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """An exactly-once append writer to a topic folder."""
    return (df.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint))


def publish(df: DataFrame, path: str, files: int | None = None) -> None:
    """Batch-publish records (partition, offset, value, ...) to a topic folder, after those it holds."""
    out = df.repartition(files) if files else df
    out.write.mode("append").parquet(path)


def read_published(spark: SparkSession, path: str, schema: T.StructType = PUBLISHED) -> DataFrame:
    """Everything committed to a topic folder, as a batch."""
    return spark.read.schema(schema).parquet(path)


def start_positions(spark: SparkSession, topic: DataFrame, path: str) -> DataFrame:
    """The newest offset per partition when a stage first starts at the latest position.

    Stored beside the stage's checkpoint on first start and reread on every
    restart, so a restart resumes instead of skipping ahead again.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Nothing there yet, or a first start that was stopped while writing.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        latest = topic.groupBy(F.col("partition").alias("__start_partition")).agg(
            F.max("offset").alias("__start_offset"))
        latest.write.mode("append").parquet(path)
        return spark.read.parquet(path)


def arrival_slices(messages: DataFrame, slices: int) -> list[int]:
    """Where each of ``slices`` equal spans of broker time begins, in microseconds since 1970."""
    time = F.unix_micros("timestamp")
    bounds = messages.agg(F.min(time).alias("first"), F.max(time).alias("last")).first()
    first, last = bounds["first"] or 0, bounds["last"] or 0
    return [first + (last - first) * i // slices for i in range(slices)]


def published_by_arrival(messages: DataFrame, path: str, begins: list[int]) -> Iterator[int]:
    """Publish ``messages`` to a topic folder in slices of broker time, one after the other.

    ``begins`` comes from :func:`arrival_slices`. Yields after each slice, for
    the caller to stream it before the next one is there: late readings arrive
    late, as they did. A slice is written by as many tasks as hold its messages,
    and as an empty file if there are none. Messages without a time come first.
    """
    # Bounds on the column itself reach the scan, which then reads little but the slice.
    starts, slices = [F.timestamp_micros(F.lit(begin)) for begin in begins], len(begins)
    for i in range(slices):
        inside = F.lit(True) if i == 0 else F.col("timestamp") >= starts[i]
        if i + 1 < slices:
            inside &= F.col("timestamp") < starts[i + 1]
        if i == 0:
            inside = inside | F.col("timestamp").isNull()
        messages.where(inside).write.mode("append").parquet(path)
        yield i
