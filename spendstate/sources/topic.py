"""The message topic as a folder of Parquet segments, read and written as streams.

On a cluster the topic is usually a broker (``format("kafka")`` with ``value``
cast to string); the jobs only need a streaming DataFrame with the columns of
``schemas.MESSAGES``. A folder of segments is the file-based equivalent: each
segment is one offset, read in order, and the checkpoint records which segments
a query has consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendstate import schemas


def publish_segments(df: DataFrame, topic_dir: str, segments: int) -> str:
    """Publish a batch of messages to ``topic_dir`` as ``segments`` ordered files.

    Rows keep their order: the table is cut into contiguous ranges of its read
    position, one file per range, so a reader taking one file per trigger sees
    the messages in the order they were stored. Every row is published;
    publishing again appends new segments after the existing ones.
    """
    pos = "_publish_pos"
    (
        df.withColumn(pos, F.monotonically_increasing_id())
        .repartitionByRange(segments, pos)
        .sortWithinPartitions(pos)
        .drop(pos)
        .write.mode("append")
        .parquet(topic_dir)
    )
    return topic_dir


def read_topic(
    spark: SparkSession,
    topic_dir: str,
    files_per_trigger: int | None = 1,
    schema: StructType = schemas.MESSAGES,
) -> DataFrame:
    """A streaming read of a topic folder, starting from its earliest segment.

    ``files_per_trigger`` bounds each micro-batch, which bounds the rows any one
    user can bring into a batch of the stateful operators.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(topic_dir)


def message_sink(values: DataFrame, out_dir: str, checkpoint: str, name: str | None = None):
    """Publish a stream of text messages to ``out_dir``, exactly once.

    Writes one record per input row with its ``value`` unchanged. The file sink
    commits each micro-batch in its own log, so a restart from ``checkpoint``
    neither loses nor repeats a record. Parquet keeps values with line breaks
    intact, which a line-oriented text file would split.
    """
    writer = (
        values.select("value")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(out_dir)


def from_kafka_records(records: DataFrame, id_header: str = "message_id") -> DataFrame:
    """Kafka records (batch or stream) as topic messages with ``schemas.MESSAGES``.

    ``records`` has Kafka's source columns (``key``, ``value``, ``topic``,
    ``partition``, ``offset``, ``timestamp``, ``headers``; read with
    ``includeHeaders`` set). The producer's message id travels in the header
    ``id_header`` so that redeliveries share it; records without one fall back
    to their topic, partition and offset. Headers become the attributes.
    """
    headers = F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:binary>>"))
    attributes = F.map_from_entries(
        F.transform(headers, lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value")))
    )
    named_id = F.try_element_at(F.filter(headers, lambda h: h["key"] == id_header), F.lit(1))["value"].cast("string")
    position_id = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(
        F.coalesce(named_id, position_id).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("topic").alias("subscription_name"),
        attributes.alias("attributes"),
        F.col("value").cast("string").alias("value"),
    )


def to_kafka_records(messages: DataFrame, key: str | None = None) -> DataFrame:
    """Text messages as Kafka sink records: ``value`` (and ``key``) as bytes."""
    cols = [F.col("value").cast("binary").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").cast("binary").alias("key"))
    return messages.select(*cols)
