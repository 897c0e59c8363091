"""Reports over delivered topic messages (the batch read of a topic log).

Per-key state uses grouped ``max_by``/``min_by`` with map-side partial
aggregation, so a hot key costs one partial row per task, not one task.
Ordered-by-offset scans are split into offset blocks so no single topic
partition has to be sorted by one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import micros_between
from ..sources.kafka import decode_records
from ..tables import read_table

TOPIC_FIELDS = ("uuid", "full_name", "identification_card", "birthdate", "bank")
TOPIC_DELIMITERS = {"partner-a.accounts": ";"}
DEFAULT_DELIMITER = "|"
LATE_AFTER_US = 600_000_000
OFFSET_BLOCK = 1 << 20


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def scan_kafka(spark: SparkSession, root: str) -> DataFrame:
    return decode_records(_records(spark, root)).select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )


SCAN_KAFKA_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       decode(key) AS key, decode(value) AS value
FROM topic_records
"""


def _escape(delim: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delim)


def split_values(
    df: DataFrame,
    fields=TOPIC_FIELDS,
    delimiters: Mapping[str, str] = TOPIC_DELIMITERS,
    default: str = DEFAULT_DELIMITER,
) -> DataFrame:
    """Delimited message values back into columns.  A message whose field count
    differs from ``len(fields)`` had NULL fields skipped by its producer, so its
    positions are ambiguous and all fields are NULL."""
    pattern: Column = F.lit(_escape(default))
    for topic, delim in delimiters.items():
        pattern = F.when(F.col("topic") == topic, F.lit(_escape(delim))).otherwise(pattern)
    parts = F.split(F.col("value").cast("string"), pattern, -1)
    complete = F.size(parts) == len(fields)
    cols = [
        F.when(complete, F.nullif(parts[i], F.lit(""))).alias(name) for i, name in enumerate(fields)
    ]
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        *cols,
        F.size(parts).alias("field_count"),
        complete.alias("complete"),
    )


def decode_kafka_values(spark: SparkSession, root: str) -> DataFrame:
    return split_values(_records(spark, root))


DECODE_KAFKA_VALUES_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", decode(key) AS key,
         string_split(decode(value), CASE WHEN topic = 'partner-a.accounts' THEN ';' ELSE '|' END) AS f
  FROM topic_records
)
SELECT topic, "partition", "offset", key,
       CASE WHEN len(f) = 5 THEN nullif(f[1], '') END AS uuid,
       CASE WHEN len(f) = 5 THEN nullif(f[2], '') END AS full_name,
       CASE WHEN len(f) = 5 THEN nullif(f[3], '') END AS identification_card,
       CASE WHEN len(f) = 5 THEN nullif(f[4], '') END AS birthdate,
       CASE WHEN len(f) = 5 THEN nullif(f[5], '') END AS bank,
       CAST(len(f) AS INTEGER) AS field_count, len(f) = 5 AS complete
FROM m
"""


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    recs = _records(spark, root).where(F.col("key").isNotNull())
    newest = F.max_by(F.struct("partition", "offset", "timestamp", "value"), F.struct("offset", "partition"))
    agg = recs.groupBy("topic", F.col("key").cast("string").alias("key")).agg(
        newest.alias("m"), F.count("*").alias("messages")
    )
    return agg.select(
        "topic",
        "key",
        "m.partition",
        "m.offset",
        "m.timestamp",
        F.col("m.value").cast("string").alias("value"),
        "messages",
    )


LATEST_PER_KEY_SQL = """
WITH r AS (
  SELECT topic, decode(key) AS key, "partition", "offset", "timestamp", decode(value) AS value,
         row_number() OVER (PARTITION BY topic, decode(key) ORDER BY "offset" DESC, "partition" DESC) AS rn,
         count(*) OVER (PARTITION BY topic, decode(key)) AS messages
  FROM topic_records WHERE key IS NOT NULL
)
SELECT topic, key, "partition", "offset", "timestamp", value, messages FROM r WHERE rn = 1
"""


def dedup_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    first = F.min_by(F.struct("partition", "offset"), F.struct("offset", "partition"))
    agg = _records(spark, root).groupBy("topic", "key", "value").agg(
        first.alias("f"), F.count("*").alias("copies")
    )
    return agg.select(
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("f.partition").alias("first_partition"),
        F.col("f.offset").alias("first_offset"),
        "copies",
    )


DEDUP_TOPIC_MESSAGES_SQL = """
SELECT topic, decode(key) AS key, decode(value) AS value,
       arg_min("partition", ("offset", "partition")) AS first_partition,
       min("offset") AS first_offset, count(*) AS copies
FROM topic_records GROUP BY topic, key, value
"""


def topic_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).groupBy("topic", "partition").agg(
        F.count("*").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("gaps"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )


TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM topic_records GROUP BY topic, "partition"
"""


def running_high_timestamp(df: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Adds ``high_ts``: the greatest timestamp of earlier offsets in the same
    topic partition.

    Offsets are cut into blocks of ``block``.  The maximum of every earlier
    block comes from a small per-block table; inside a block a window keyed by
    (topic, partition, block) finishes the job, so work spreads over many
    tasks even when one partition holds most of a topic.
    """
    blocked = df.withColumn("_block", F.floor(F.col("offset") / block))
    per_block = blocked.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_block.select("topic", "partition", "_block", F.max("_bmax").over(before).alias("_prefix"))
    inside = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = blocked.withColumn("_local", F.max("timestamp").over(inside))
    joined = local.join(prefix, ["topic", "partition", "_block"], "left")
    high = F.greatest(F.col("_prefix"), F.col("_local"))
    return joined.withColumn("high_ts", high).drop("_block", "_local", "_prefix")


def late_messages(spark: SparkSession, root: str, block: int = OFFSET_BLOCK) -> DataFrame:
    withhigh = running_high_timestamp(_records(spark, root).select("topic", "partition", "offset", "timestamp"), block)
    lateness = micros_between(F.col("timestamp"), F.col("high_ts"))
    return withhigh.select(
        "topic", "partition", "offset", "timestamp", "high_ts", lateness.alias("lateness_us")
    ).where(F.col("lateness_us") > LATE_AFTER_US)


LATE_MESSAGES_SQL = """
WITH w AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM topic_records
)
SELECT topic, "partition", "offset", "timestamp", high_ts,
       epoch_us(high_ts) - epoch_us("timestamp") AS lateness_us
FROM w WHERE epoch_us(high_ts) - epoch_us("timestamp") > 600000000
"""


def top_message_keys(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    recs = _records(spark, root)
    total = recs.select(F.count("*")).scalar()
    counts = (
        recs.where(F.col("key").isNotNull())
        .groupBy(F.col("key").cast("string").alias("key"))
        .agg(F.count("*").alias("messages"))
    )
    # A top-k: each task keeps its best n rows before the final merge.
    top = counts.orderBy(F.col("messages").desc(), F.col("key").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("key").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "key", "messages", (F.col("messages") / total).alias("share")
    )


TOP_MESSAGE_KEYS_SQL = """
WITH c AS (
  SELECT decode(key) AS key, count(*) AS messages FROM topic_records
  WHERE key IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key ASC) AS INTEGER) AS rank, key, messages,
       messages / (SELECT count(*) FROM topic_records) AS share
FROM c ORDER BY messages DESC, key ASC LIMIT 10
"""


def approx_distinct_keys(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Distinct subjects per topic and per landed spec from HyperLogLog
    sketches; per-file sketches are merged per spec, so the large row table is
    reduced before it meets the file list."""
    recs = _records(spark, root)

    def empty(key) -> Column:  # sketches pass over empty strings, which count as one key
        return F.max(F.when(key == "", 1).otherwise(0))

    key = F.col("key").cast("string")
    topics = recs.groupBy("topic").agg((F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)) + empty(key)).alias("estimate")).select(F.lit("topic").alias("source"), F.col("topic").alias("name"), F.col("estimate").cast("double"))
    per_file = read_table(spark, root, "subject_rows").groupBy("file_id").agg(
        F.hll_sketch_agg("uuid", lg_k).alias("sk"), empty(F.col("uuid")).alias("empty")
    )
    files = read_table(spark, root, "landing_files").select("file_id", "spec_id")
    specs = per_file.join(files, "file_id").groupBy("spec_id").agg(
        (F.hll_sketch_estimate(F.hll_union_agg("sk", True)) + F.max("empty")).alias("estimate")
    ).select(
        F.lit("spec").alias("source"), F.col("spec_id").cast("string").alias("name"), F.col("estimate").cast("double")
    )
    return topics.unionByName(specs)
