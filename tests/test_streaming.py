from tokenferry.session import new_work_dir
from tokenferry.sinks.tables import FolderTable
from tokenferry.streaming.topics import current_keys, latest_per_key_stream, topic_log_stream
from tokenferry.plans.topics import latest_per_key
from tokenferry.tables import read_table


def test_topic_state_with_restart_equals_batch(spark, small):
    work = new_work_dir(spark, "t-topic")
    recs = read_table(spark, small, "topic_records")
    table = FolderTable(f"{work}/table", "state")

    def start():
        return latest_per_key_stream(topic_log_stream(spark, f"{work}/log", recs.schema), table, f"{work}/cp")

    recs.where("offset % 2 = 0").repartition(2).write.parquet(f"{work}/log")
    start().awaitTermination()
    recs.where("offset % 2 = 1").repartition(2).write.mode("append").parquet(f"{work}/log")
    start().awaitTermination()
    assert sorted(current_keys(table, spark).collect()) == sorted(latest_per_key(spark, small).collect())


def test_key_table_stays_small_over_many_batches(spark, small):
    work = new_work_dir(spark, "t-compact")
    recs = read_table(spark, small, "topic_records")
    table = FolderTable(f"{work}/table", "state")
    recs.repartition(7).write.parquet(f"{work}/log")
    stream = topic_log_stream(spark, f"{work}/log", recs.schema, files_per_batch=1)
    latest_per_key_stream(stream, table, f"{work}/cp", compact_every=3).awaitTermination()
    expected = latest_per_key(spark, small)
    last = table.read(spark).where("_batch = 6").count()
    assert table.version(spark).startswith("compact-5-") and table.read(spark).count() <= expected.count() + last
    assert sorted(current_keys(table, spark).collect()) == sorted(expected.collect())
