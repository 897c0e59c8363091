"""Times without a zone mean the same in every session."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tokenferry.plans import operations, topics
from tokenferry.session import new_work_dir
from tokenferry.sinks.tables import FolderTable
from tokenferry.streaming.topics import topic_log_stream, volume_stream, window_volumes
from tokenferry.tables import read_table

ZONES = ["UTC", "Asia/Kolkata", "America/New_York"]


@pytest.fixture
def in_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda zone: spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_agree_in_all_zones(spark, small, in_zone):
    reports = (topics.late_messages, operations.late_landing_files, operations.run_history_summary)
    seen = []
    for zone in ZONES:
        in_zone(zone)
        seen.append([sorted(map(repr, report(spark, small).collect())) for report in reports])
    assert seen[0] == seen[1] == seen[2] and all(seen[0])


def test_hourly_windows_start_at_full_hours(spark, small, in_zone):
    in_zone("Asia/Kolkata")
    work = new_work_dir(spark, "t-zones")
    records = read_table(spark, small, "topic_records")
    records.write.parquet(f"{work}/log")
    table = FolderTable(f"{work}/volumes", "volumes")
    for more in (False, True):
        if more:  # a later message closes the windows before it
            last = records.limit(1).withColumn("timestamp", F.expr("TIMESTAMP_NTZ'2027-01-01 00:00:00'"))
            last.write.mode("append").parquet(f"{work}/log")
        volume_stream(topic_log_stream(spark, f"{work}/log", records.schema), table, f"{work}/cp").awaitTermination()
    hour = F.date_trunc("hour", F.col("timestamp").cast("string").cast("timestamp")).cast("string")
    expected = {(r[0], r[1]): r[2] for r in records.groupBy("topic", hour).count().collect()}
    got = {(r["topic"], r["start"]): r["messages"] for r in window_volumes(table, spark).withColumn("start", F.col("window_start").cast("string")).collect()}
    assert got == expected
