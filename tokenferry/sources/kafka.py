"""Reading delivery topics in batch.

``read_topic`` reads a whole topic (earliest to latest offsets, earlier runs
included) through Spark's Kafka source.  ``decode_records`` turns the
connector's binary key and value into UTF-8 text; it works the same on a
stored copy of a topic log with the connector's schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def read_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text (a NULL key stays NULL); topic,
    partition, offset and timestamp are kept.  ``timestamp`` is the producer
    time without a zone."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
    )


def read_topic_stream(
    spark: SparkSession,
    brokers: str,
    topics: str,
    options: Mapping[str, str] | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """A topic (or comma-separated topics) as a stream through Spark's Kafka
    source, in the connector's record shape (binary key and value), which the
    topic consumers in :mod:`tokenferry.streaming.topics` take as is.  Offsets
    are tracked in the consuming query's checkpoint."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
