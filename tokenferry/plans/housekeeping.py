"""Reports for keeping a deployment tidy: rows set aside again and again, backups
past their retention period, and runs without a usable backup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table

#: Backups of runs before this time, 30 days before the end of the first quarter, are due for clean-up.
KEEP_FROM = "2026-03-02 00:00:00"


def reconcile_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows set aside per spec, file and rule over all runs, and how many of
    them came back in another run.  An entry that a retried write repeated
    counts once; entries of runs that were never logged have no spec."""
    rule = ["spec_id", "file_id", "rule_no", "target_column"]
    entries = read_table(spark, root, "quarantine_log").groupBy("run_id", *rule[1:], "line_no").agg(
        F.min("quarantined_at").alias("first_at"), F.max("quarantined_at").alias("last_at")
    )
    runs = read_table(spark, root, "run_log").select("run_id", "spec_id")
    times = F.count("*").over(Window.partitionBy(*rule, "line_no"))
    return entries.join(runs, "run_id", "left").withColumn("times", times).groupBy(*rule).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count("*").alias("quarantined"),
        F.count_distinct("line_no").alias("distinct_rows"),
        F.count_distinct(F.when(F.col("times") > 1, F.col("line_no"))).alias("recurring_rows"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


RECONCILE_QUARANTINE_SQL = """
WITH e AS (
  SELECT r.spec_id, q.* FROM quarantine_log q LEFT JOIN run_log r USING (run_id)
), per_line AS (
  SELECT spec_id, file_id, rule_no, target_column, line_no, count(DISTINCT run_id) AS times
  FROM e GROUP BY ALL
), lines AS (
  SELECT spec_id, file_id, rule_no, target_column, CAST(sum(times) AS BIGINT) AS quarantined,
         count(*) AS distinct_rows, count(*) FILTER (times > 1) AS recurring_rows
  FROM per_line GROUP BY ALL
), spans AS (
  SELECT spec_id, file_id, rule_no, target_column, count(DISTINCT run_id) AS runs,
         min(quarantined_at) AS first_at, max(quarantined_at) AS last_at
  FROM e GROUP BY ALL
)
SELECT s.spec_id, s.file_id, s.rule_no, s.target_column, runs, quarantined, distinct_rows, recurring_rows, first_at, last_at
FROM spans s JOIN lines l ON s.spec_id IS NOT DISTINCT FROM l.spec_id
  AND s.file_id = l.file_id AND s.rule_no = l.rule_no AND s.target_column = l.target_column
"""


def backups(spark: SparkSession, root: str) -> DataFrame:
    """Every run's backup in the backup storage: ``spec_id``, its name ``backup``,
    the run's time ``run_at``, and how many ``files`` and bytes it has.

    A backup is named by its spec's path and file name pattern, with the run's
    epoch milliseconds for ``%s``; it is one file or a folder of parts.  Specs
    are configuration, a few rows, so their patterns go into the expression.
    """
    specs = read_table(spark, root, "job_specs").select("spec_id", F.concat("backup_path", "export_file_name").alias("name"))
    path, found = F.col("path"), []
    for spec_id, name in specs.where(F.col("name").contains("%s")).collect():
        before, after = name.split("%s", 1)
        end = len(before) + 13 + len(after)
        millis = F.substring(path, len(before) + 1, 13)
        own = (
            path.startswith(before) & millis.rlike("^[0-9]{13}$") & (F.substring(path, len(before) + 14, len(after)) == after)
            & F.substring(path, end + 1, 1).isin("", "/")
        )
        found.append(F.when(own, F.struct(F.lit(spec_id).alias("spec_id"), F.substring(path, 1, end).alias("backup"), millis.cast("bigint").alias("ms"))))
    none = F.array().cast("array<struct<spec_id:int,backup:string,ms:bigint>>")
    own = F.array_compact(F.array(*found)) if found else none
    run_at = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(ms / 1000 as decimal(18,6)))")
    files = read_table(spark, root, "backup_files").select("size_bytes", F.inline(own)).withColumn("run_at", run_at)
    return files.groupBy("spec_id", "backup", "run_at").agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))


def backup_retention(spark: SparkSession, root: str) -> DataFrame:
    """Backups of runs before ``KEEP_FROM``, with their files and size.  Nothing is
    deleted."""
    return backups(spark, root).where(F.col("run_at") < F.lit(KEEP_FROM).cast("timestamp_ntz"))


BACKUP_RETENTION_SQL = """
WITH s AS (
  SELECT spec_id, split_part(backup_path || export_file_name, '%s', 1) AS a,
         split_part(backup_path || export_file_name, '%s', 2) AS b
  FROM job_specs WHERE contains(backup_path || export_file_name, '%s')
), f AS (
  SELECT spec_id, size_bytes, substr(path, 1, len(a) + 13 + len(b)) AS backup,
         epoch_ms(TRY_CAST(substr(path, len(a) + 1, 13) AS BIGINT)) AS run_at
  FROM backup_files JOIN s ON starts_with(path, a)
    AND regexp_full_match(substr(path, len(a) + 1, 13), '[0-9]{13}')
    AND substr(path, len(a) + 14, len(b)) = b
    AND substr(path, len(a) + 14 + len(b), 1) IN ('', '/')
)
SELECT spec_id, backup, run_at, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS size_bytes
FROM f WHERE run_at < TIMESTAMP '2026-03-02 00:00:00' GROUP BY ALL
"""


def unrestorable_runs(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs whose delivery no backup could restore: those of the spec from
    the run's start to its end are all ``empty``, or there are none (``missing``).

    A run is covered if the first backup from its start on comes no later than its
    end.  That one is looked for among the backups of the same spec and day, and
    then among the first ones of later days, so runs and backups are never paired
    and a spec with very many runs is spread over its days.
    """
    own = backups(spark, root).select("spec_id", F.col("run_at").alias("at"), F.col("run_at").alias("any"), F.when(F.col("size_bytes") > 0, F.col("run_at")).alias("full"))
    runs = read_table(spark, root, "run_log").where(F.upper(F.trim("status")) == "SUCCESS")
    runs = runs.select("spec_id", F.col("started_at").alias("at"), "run_id", "ended_at", "rows_written")
    day = F.to_date("at").alias("day")
    events = runs.unionByName(own, allowMissingColumns=True).select("*", day)
    from_here = Window.partitionBy("spec_id", "day").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    days = events.groupBy("spec_id", "day").agg(F.min("any").alias("any"), F.min("full").alias("full"))
    after = Window.partitionBy("spec_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("spec_id", "day", F.min("any").over(after).alias("later_any"), F.min("full").over(after).alias("later_full"))
    near = events.select("*", F.min("any").over(from_here).alias("next_any"), F.min("full").over(from_here).alias("next_full")).where("run_id is not null")

    def covered(kind: str) -> Column:
        first = F.coalesce(f"next_{kind}", f"later_{kind}")
        return first.isNotNull() & (F.col("ended_at").isNull() | (first <= F.col("ended_at")))

    reason = F.when(covered("any"), "empty").otherwise("missing").alias("reason")
    return near.join(days, ["spec_id", "day"]).where(~covered("full")).select("run_id", "spec_id", F.col("at").alias("started_at"), "rows_written", reason)


UNRESTORABLE_RUNS_SQL = """
WITH s AS (
  SELECT spec_id, split_part(backup_path || export_file_name, '%s', 1) AS a,
         split_part(backup_path || export_file_name, '%s', 2) AS b
  FROM job_specs WHERE contains(backup_path || export_file_name, '%s')
), f AS (
  SELECT spec_id, epoch_ms(TRY_CAST(substr(path, len(a) + 1, 13) AS BIGINT)) AS run_at, sum(size_bytes) AS size_bytes
  FROM backup_files JOIN s ON starts_with(path, a)
    AND regexp_full_match(substr(path, len(a) + 1, 13), '[0-9]{13}')
    AND substr(path, len(a) + 14, len(b)) = b
    AND substr(path, len(a) + 14 + len(b), 1) IN ('', '/')
  GROUP BY ALL
)
SELECT r.run_id, r.spec_id, r.started_at, r.rows_written, CASE WHEN count(f.run_at) > 0 THEN 'empty' ELSE 'missing' END AS reason
FROM run_log r LEFT JOIN f ON f.spec_id = r.spec_id AND f.run_at >= r.started_at AND (r.ended_at IS NULL OR f.run_at <= r.ended_at)
WHERE upper(trim(r.status)) = 'SUCCESS'
GROUP BY r.run_id, r.spec_id, r.started_at, r.rows_written
HAVING coalesce(max(f.size_bytes), 0) <= 0
"""
