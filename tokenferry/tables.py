"""Access to the landing, configuration and delivery tables of a deployment.

Every table is one Parquet dataset named ``<root>/<name>.parquet``.  Readers are
lazy, so filters and projections applied by callers reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Declared layouts of the deployment's tables.  Reading with a declared
# schema skips schema inference (no footer reads at planning time) and fixes
# the column types the jobs rely on.
TABLE_SCHEMAS = {
    "job_specs": (
        "spec_id INT, spec_name STRING, target_type STRING, input_name STRING, secret STRING, "
        "secret_kind STRING, backup_path STRING, export_file_name STRING, "
        "rdbms STRUCT<jdbc_url: STRING, table: STRING, pre_sql: STRING>, "
        "ftp STRUCT<split_type: STRING, number_file: INT, max_lines: INT, path_upload: STRING, "
        "name_upload: STRING, extension: STRING, compression: STRING, delimiter: STRING>, "
        "kafka STRUCT<topic: STRING, ack: STRING, delimiter: STRING, target_name: STRING, key_column: STRING>, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "encryption_rules": "spec_id INT, rule_no INT, target_column STRING, context STRING",
    "column_mappings": "spec_id INT, ordinal INT, source_column STRING, target_column STRING",
    "landing_files": (
        "file_id BIGINT, spec_id INT, path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, "
        "members ARRAY<STRUCT<name: STRING, size: BIGINT>>"
    ),
    "subject_rows": (
        "file_id BIGINT, line_no BIGINT, uuid STRING, full_name STRING, identification_card STRING, "
        "birthdate STRING, bank STRING, phone STRING, email STRING, address STRING, landed_at TIMESTAMP_NTZ"
    ),
    "landing_lines": "file_id BIGINT, line_no BIGINT, value STRING",
    "topic_records": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP_NTZ, timestampType INT"
    ),
    "target_rows": (
        "uuid STRING, full_name STRING, identification_card STRING, birthdate STRING, bank STRING, "
        "loaded_at TIMESTAMP_NTZ, run_id BIGINT"
    ),
    "run_log": (
        "run_id BIGINT, spec_id INT, file_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
        "status STRING, rows_read BIGINT, rows_written BIGINT, error_message STRING"
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: File ids that a semi-join sends to every task, 8 bytes each.
BROADCAST_FILES = 1_000_000


def spec_files(spark: SparkSession, root: str, spec_id: int) -> DataFrame:
    """``file_id`` of every landing file that belongs to ``spec_id``."""
    return (
        read_table(spark, root, "landing_files")
        .where(F.col("spec_id") == F.lit(spec_id))
        .select("file_id")
    )


def spec_rows(spark: SparkSession, root: str, spec_id: int) -> DataFrame:
    """Landed CSV records of one spec's files, repeats included.

    The spec's file list is counted first, which reads only ``landing_files``;
    up to ``BROADCAST_FILES`` files it is sent to every task, so the large row
    table is filtered where it is read.  Beyond that both sides are exchanged.
    """
    rows, files = read_table(spark, root, "subject_rows"), spec_files(spark, root, spec_id)
    if files.limit(BROADCAST_FILES + 1).count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    return rows.join(files, "file_id", "left_semi")


def spread(manifest: DataFrame, *keys: str) -> DataFrame:
    """A manifest (one short row per file) dealt over tasks, by ``keys`` if
    given.  The number of partitions is explicit because each row stands for
    much work: adaptive execution sees only the few bytes of the manifest and
    would merge them into one task."""
    tasks = max(1, min(manifest.count(), 4 * manifest.sparkSession.sparkContext.defaultParallelism))
    return manifest.repartition(tasks, *keys)
