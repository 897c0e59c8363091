"""Consuming delivery topics with Structured Streaming.

Per-key state and per-window counts are kept by Spark's state store (in the
checkpoint), so a restarted query continues from its committed offsets and
state.  The per-key table is maintained in update mode (each micro-batch
emits the keys whose state changed); window counts use append mode (each
window once, when final).  Emitted rows are written under the batch id in
overwrite mode, so a replayed batch replaces its earlier attempt.  A key that
changes in many batches leaves many rows; every few batches the per-key table is
therefore reduced to the newest row of each key, as a new version that readers
switch to at once.  Earlier versions stay in the folder until they are cleared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import as_instant, without_zone
from ..session import run_millis
from ..sinks.tables import FolderTable


#: Batches after which a per-key table is reduced to one row per key.
COMPACT_EVERY = 20


def _batch_writer(table: FolderTable, keys: Sequence[str] = (), compact_every: int = COMPACT_EVERY):
    def write(df: DataFrame, batch_id: int) -> None:
        table.write_batch(df.withColumn("_batch", F.lit(batch_id)), batch_id)
        if keys and (batch_id + 1) % compact_every == 0:
            # A name of its own: a replayed batch must not write what it reads.
            table.replace(_newest_emitted(table, df.sparkSession, keys), f"compact-{batch_id}-{run_millis()}")

    return write


def _start(
    df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, name: str, available_now: bool, mode: str = "update"
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_per_key_stream(
    records: DataFrame, table: FolderTable, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep, per topic and key, the message with the greatest (offset,
    partition) and the number of messages seen."""
    newest = F.max_by(F.struct("partition", "offset", "timestamp", "value"), F.struct("offset", "partition"))
    state = (
        records.where(F.col("key").isNotNull())
        .groupBy("topic", F.col("key").cast("string").alias("key"))
        .agg(newest.alias("m"), F.count("*").alias("messages"))
        .select(
            "topic",
            "key",
            "m.partition",
            "m.offset",
            F.col("m.timestamp").cast("timestamp_ntz").alias("timestamp"),
            F.col("m.value").cast("string").alias("value"),
            "messages",
        )
    )
    return _start(state, _batch_writer(table, KEYS, compact_every), checkpoint, "latest_per_key", available_now)


KEYS = ("topic", "key")


def _newest_emitted(table: FolderTable, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
    rows = table.read(spark)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "_batch")
    return rows.groupBy(*keys).agg(newest.alias("r")).select(*keys, "r.*").select(*rows.columns)


def current_keys(table: FolderTable, spark: SparkSession) -> DataFrame:
    """The table's current content: the newest emitted row of every key."""
    return _newest_emitted(table, spark, KEYS).drop("_batch")


def volume_stream(
    records: DataFrame,
    table: FolderTable,
    checkpoint: str,
    lateness: str = "4 days",
    window: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Per topic, hourly event-time window and key: messages and value bytes.

    Append mode: each window is written exactly once, when the watermark
    (newest event time minus ``lateness``) has passed its end, and its state
    is then dropped.  Windows still open when the input stops are emitted
    once later events (or an end-of-input marker beyond the lateness) arrive.
    """
    counts = (
        records.withColumn("event_time", as_instant(F.col("timestamp")))
        .withWatermark("event_time", lateness)
        .groupBy("topic", F.window("event_time", window).alias("w"), F.col("key").cast("string").alias("key"))
        .agg(F.count("*").alias("messages"), F.sum(F.octet_length("value")).alias("bytes"))
        .select(
            "topic",
            without_zone(F.col("w.start")).alias("window_start"),
            without_zone(F.col("w.end")).alias("window_end"),
            "key",
            "messages",
            "bytes",
        )
    )
    return _start(counts, _batch_writer(table), checkpoint, "topic_volume", available_now, "append")


def window_volumes(table: FolderTable, spark: SparkSession) -> DataFrame:
    """Roll the per-key window state up to one row per topic and window."""
    per_key = _newest_emitted(table, spark, ["topic", "window_start", "window_end", "key"])
    return per_key.groupBy("topic", "window_start", "window_end").agg(
        F.sum("messages").alias("messages"),
        F.count("key").alias("distinct_keys"),
        F.sum("bytes").alias("bytes"),
    )


def topic_log_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stored topic log read as a stream.  By default a micro-batch takes
    every file that has arrived, so files written together (whose order
    among themselves is arbitrary) never move the watermark past each
    other's events."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)

