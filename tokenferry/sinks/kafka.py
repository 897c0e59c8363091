"""Publishing one message per row to a topic in a batch write.

:class:`KafkaTopic` writes through Spark's Kafka sink, passing producer
settings with their ``kafka.`` prefix (so ``acks`` reaches the producer).
:class:`FolderTopic` keeps a topic log as Parquet on shared storage with the
connector's schema; it stands in for a broker in dry runs and tests.  Both are
at-least-once: a retried task may repeat messages, never lose one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.kafka import decode_records, read_topic

PARTITIONS = 12


def producer_options(acks: str | None, extra: Mapping[str, str] | None = None) -> dict[str, str]:
    opts = {f"kafka.{k}" if not k.startswith("kafka.") else k: v for k, v in (extra or {}).items()}
    if acks is not None:
        opts["kafka.acks"] = str(acks).lower()
    return opts


@dataclass(frozen=True)
class KafkaTopic:
    brokers: str
    topic: str
    acks: str | None = "all"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.brokers)
            .option("topic", self.topic)
            .options(**producer_options(self.acks, self.options))
            .save()
        )

    def publish_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch (at least once: a replay publishes again)."""
        self.publish(messages)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_topic(spark, self.brokers, self.topic)


@dataclass(frozen=True)
class FolderTopic:
    """A topic log in a folder: every publish appends one batch of records.

    Records are partitioned by a hash of the key as a producer would, and
    offsets grow with each batch (``batch << 40`` plus a per-task sequence),
    so they increase per partition but may have gaps, as real offsets can.
    """

    path: str
    topic: str
    acks: str | None = "all"
    partitions: int = PARTITIONS

    def producer_settings(self) -> dict[str, str]:
        return producer_options(self.acks)

    def _next_batch(self, spark: SparkSession) -> int:
        try:
            top = self.read(spark).agg(F.max("offset")).first()[0]
        except Exception:
            top = None
        return 0 if top is None else (int(top) >> 40) + 1

    def publish(self, messages: DataFrame) -> None:
        self._write(messages, self._next_batch(messages.sparkSession), "append", self.path)

    def publish_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch under its own folder, replacing an earlier
        attempt of the same batch."""
        self._write(messages, batch_id, "overwrite", f"{self.path}/stream-{self.topic}-{batch_id:012d}")

    def _write(self, messages: DataFrame, batch: int, mode: str, path: str) -> None:
        key = F.col("key").cast("binary")
        part = F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(self.partitions))).cast("int")
        records = messages.select(
            key.alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(self.topic).alias("topic"),
            part.alias("partition"),
            (F.lit(batch << 40) + F.monotonically_increasing_id()).alias("offset"),
            F.localtimestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        records.write.mode(mode).parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        log = spark.read.option("recursiveFileLookup", "true").parquet(self.path)
        return log.where(F.col("topic") == self.topic)

    def read_decoded(self, spark: SparkSession) -> DataFrame:
        return decode_records(self.read(spark))
