"""What recipients get and got: linked tables they can still join, who was sent
whose data, and where a leaked token comes from."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.crypto import Secret, derive_key_by, encrypt_value, encrypt_with_key
from ..session import new_work_dir
from ..tables import read_table
from .protection import CARD_CONTEXT, DEFAULT_SPEC
from .spec import load_secret


def deliver_linked(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], secret: Secret, folder: str) -> None:
    """Write each table with some columns encrypted under the secret alone.  Equal
    keys give equal tokens in all tables, so the recipient can join on them."""
    for name, (rows, columns) in tables.items():
        rows.withColumns({c: encrypt_value(c, secret, [None]) for c in columns}).write.parquet(f"{folder}/{name}")


def provision_linked_tables(spark: SparkSession, root: str) -> DataFrame:
    """Customers and orders delivered with customer keys and names encrypted, and
    joined on the tokens as the recipient would."""
    folder, secret = new_work_dir(spark, "linked-tables"), load_secret(spark, root, DEFAULT_SPEC)
    tables = {"customer": ["c_custkey", "c_name"], "orders": ["o_custkey"]}
    deliver_linked({n: (read_table(spark, root, n), columns) for n, columns in tables.items()}, secret, folder)
    customers = spark.read.parquet(f"{folder}/customer").select("c_custkey", F.col("c_name").alias("name_token"), F.col("c_mktsegment").alias("segment"))
    orders = spark.read.parquet(f"{folder}/orders").select("o_orderkey", F.col("o_custkey").alias("customer_token"))
    joined = orders.join(customers, F.col("customer_token") == F.col("c_custkey"), "left")
    return joined.select("o_orderkey", "customer_token", "name_token", "segment")


def subject_disclosures(spark: SparkSession, root: str) -> DataFrame:
    """For every subject, who was sent their data, how often and when: loads of the
    target table by the spec of their run, and messages by topic.  Rows without a
    uuid are counted under none."""
    specs = read_table(spark, root, "job_specs").select("spec_id", F.col("spec_name").alias("recipient"))
    runs = read_table(spark, root, "run_log").select("run_id", "spec_id").join(specs, "spec_id")
    sent = [F.sum("records").alias("records"), F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent")]

    def counted(time: str) -> list:
        return [F.count("*").alias("records"), F.min(time).alias("first_sent"), F.max(time).alias("last_sent")]

    # Counted by run first, so that the names are joined to few rows.
    loads = read_table(spark, root, "target_rows").groupBy("uuid", "run_id").agg(*counted("loaded_at"))
    loads = loads.join(runs, "run_id", "left").groupBy("uuid", F.lit("table").alias("channel"), "recipient").agg(*sent)
    uuid = F.col("key").cast("string").alias("uuid")
    messages = read_table(spark, root, "topic_records").groupBy(uuid, F.lit("topic").alias("channel"), F.col("topic").alias("recipient"))
    return loads.unionByName(messages.agg(*counted("timestamp")))


SUBJECT_DISCLOSURES_SQL = """
SELECT t.uuid, 'table' AS channel, s.spec_name AS recipient, count(*) AS records,
       min(t.loaded_at) AS first_sent, max(t.loaded_at) AS last_sent
FROM target_rows t LEFT JOIN run_log r ON r.run_id = t.run_id LEFT JOIN job_specs s ON s.spec_id = r.spec_id
GROUP BY ALL
UNION ALL
SELECT decode(key), 'topic', topic, count(*), min(timestamp), max(timestamp) FROM topic_records GROUP BY ALL
"""


def identity_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The identity token that each spec gives each of its landed records, with the
    record: ``token``, ``spec_id``, ``file_id``, ``line_no``, ``uuid``.

    One pass encrypts the rows of all specs, each under its own secret.  A record
    read twice counts once; one that can't be encrypted has no token.
    """
    specs = [r["spec_id"] for r in read_table(spark, root, "job_specs").select("spec_id").collect()]
    secrets = {s: load_secret(spark, root, s) for s in specs}
    files = read_table(spark, root, "landing_files").select("file_id", "spec_id")
    rows = read_table(spark, root, "subject_rows").select("file_id", "line_no", "uuid", "full_name", "identification_card")
    rows = rows.where("identification_card is not null and full_name is not null").dropDuplicates(["file_id", "line_no"]).join(files, "file_id")
    token = encrypt_with_key("identification_card", derive_key_by(secrets, "spec_id", CARD_CONTEXT))
    return rows.select(token.alias("token"), "spec_id", "file_id", "line_no", "uuid").where("token is not null")


def trace_tokens(leaked: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each leaked ``token`` with every spec and record in ``tokens`` that gives it;
    one row without them if there is none."""
    return leaked.select("token").where("token is not null").distinct().join(tokens, "token", "left")
