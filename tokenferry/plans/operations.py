"""Operational reports over landing files, run logs and delivery targets.

Large tables (``subject_rows``, ``landing_lines``, ``target_rows``) are always
aggregated to one row per file, run or key *before* they meet another table,
so joins only ever see small, already-reduced inputs.  Hot keys (one uuid holds
about a tenth of the rows) are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import base_name, last_extension
from ..functions.times import micros_between
from ..operators.policy import encrypt_columns, encryptable
from ..plans.spec import load_spec
from ..session import run_millis
from ..tables import read_table, spec_rows


def _status() -> Column:
    return F.upper(F.trim(F.col("status")))


def _is_success() -> Column:
    return _status() == F.lit("SUCCESS")


# ---------------------------------------------------------------- run history


def run_history_summary(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "run_log")
    micros = micros_between(F.col("started_at"), F.col("ended_at"))
    return runs.groupBy("spec_id").agg(
        F.count("*").alias("runs"),
        F.count_if(_status() == "SUCCESS").alias("succeeded"),
        F.count_if(_status() == "FAILED").alias("failed"),
        F.count_if(_status() == "KILLED").alias("killed"),
        F.count_if(_status() == "RUNNING").alias("running"),
        F.coalesce(F.sum(F.when(_is_success(), F.col("rows_written"))), F.lit(0)).cast("bigint").alias("rows_written"),
        (F.avg(micros) / 1e6).alias("avg_seconds"),
        (F.max(micros) / 1e6).alias("max_seconds"),
    )


RUN_HISTORY_SUMMARY_SQL = """
SELECT spec_id, count(*) AS runs,
       count(*) FILTER (WHERE upper(trim(status)) = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE upper(trim(status)) = 'FAILED') AS failed,
       count(*) FILTER (WHERE upper(trim(status)) = 'KILLED') AS killed,
       count(*) FILTER (WHERE upper(trim(status)) = 'RUNNING') AS running,
       CAST(coalesce(sum(rows_written) FILTER (WHERE upper(trim(status)) = 'SUCCESS'), 0) AS BIGINT) AS rows_written,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
       max(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM run_log GROUP BY spec_id
"""


def error_class(message: Column) -> Column:
    """First line of an error, trimmed, with digit runs replaced by '#'."""
    first = F.substring_index(message, "\n", 1)
    trimmed = F.regexp_replace(first, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, "[0-9]+", "#")


def failed_run_errors(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "run_log").where(F.col("error_message").isNotNull())
    return runs.groupBy(error_class(F.col("error_message")).alias("error_class")).agg(
        F.count("*").alias("runs"),
        F.count_distinct("spec_id").alias("specs"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


FAILED_RUN_ERRORS_SQL = """
SELECT regexp_replace(regexp_replace(split_part(error_message, chr(10), 1), '^\\s+|\\s+$', '', 'g'),
                      '[0-9]+', '#', 'g') AS error_class,
       count(*) AS runs, count(DISTINCT spec_id) AS specs,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM run_log WHERE error_message IS NOT NULL
GROUP BY 1
"""


# ---------------------------------------------------------------- target table


TARGET_COLUMNS = ("uuid", "full_name", "identification_card", "birthdate", "bank", "loaded_at", "run_id")


def find_duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    target = read_table(spark, root, "target_rows")
    return (
        target.groupBy(*TARGET_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


FIND_DUPLICATE_LOADS_SQL = """
SELECT uuid, full_name, identification_card, birthdate, bank, loaded_at, run_id, count(*) AS copies
FROM target_rows
GROUP BY ALL HAVING count(*) > 1
"""


def reconcile_target_loads(spark: SparkSession, root: str) -> DataFrame:
    counts = read_table(spark, root, "target_rows").groupBy("run_id").agg(F.count("*").alias("target_count"))
    runs = read_table(spark, root, "run_log").select("run_id", _status().alias("status"), "rows_written")
    return counts.join(runs, "run_id", "left").select(
        "run_id",
        "target_count",
        "status",
        F.col("rows_written").alias("logged_written"),
        (F.col("target_count") - F.col("rows_written")).alias("diff"),
    )


RECONCILE_TARGET_LOADS_SQL = """
SELECT t.run_id, t.target_count, upper(trim(r.status)) AS status, r.rows_written AS logged_written,
       t.target_count - r.rows_written AS diff
FROM (SELECT run_id, count(*) AS target_count FROM target_rows GROUP BY run_id) t
LEFT JOIN run_log r ON r.run_id = t.run_id
"""


# ---------------------------------------------------------------- landing files


def reconcile_run_counts(spark: SparkSession, root: str) -> DataFrame:
    csv_rows = read_table(spark, root, "subject_rows").groupBy("file_id").agg(F.count("*").alias("n_csv"))
    lines = read_table(spark, root, "landing_lines").groupBy("file_id").agg(F.count("*").alias("n_lines"))
    runs = read_table(spark, root, "run_log").where(_is_success() & F.col("file_id").isNotNull())
    joined = runs.join(csv_rows, "file_id", "left").join(lines, "file_id", "left")
    landed = F.coalesce(F.col("n_csv"), F.lit(0)) + F.coalesce(F.col("n_lines"), F.lit(0))
    read_gap = F.col("rows_read") - landed
    write_gap = F.col("rows_written") - F.col("rows_read")
    return joined.select(
        "run_id",
        "file_id",
        landed.cast("bigint").alias("landed_rows"),
        read_gap.alias("read_gap"),
        write_gap.alias("write_gap"),
        F.coalesce((read_gap == 0) & (write_gap == 0), F.lit(False)).alias("ok"),
    )


RECONCILE_RUN_COUNTS_SQL = """
WITH c AS (SELECT file_id, count(*) AS n FROM subject_rows GROUP BY file_id),
     l AS (SELECT file_id, count(*) AS n FROM landing_lines GROUP BY file_id)
SELECT r.run_id, r.file_id, coalesce(c.n, 0) + coalesce(l.n, 0) AS landed_rows,
       r.rows_read - (coalesce(c.n, 0) + coalesce(l.n, 0)) AS read_gap,
       r.rows_written - r.rows_read AS write_gap,
       coalesce(r.rows_read - (coalesce(c.n, 0) + coalesce(l.n, 0)) = 0
                AND r.rows_written - r.rows_read = 0, false) AS ok
FROM run_log r LEFT JOIN c ON c.file_id = r.file_id LEFT JOIN l ON l.file_id = r.file_id
WHERE upper(trim(r.status)) = 'SUCCESS' AND r.file_id IS NOT NULL
"""


def _file_runs(runs: DataFrame) -> DataFrame:
    """Per landing file with runs: attempts, latest run and success flags."""
    latest = F.max_by(F.struct("run_id", _status().alias("status")), F.struct("started_at", "run_id"))
    return runs.where(F.col("file_id").isNotNull()).groupBy("file_id").agg(
        F.count("*").cast("int").alias("attempts"),
        latest.alias("latest"),
        F.max(_is_success()).alias("ever_succeeded"),
    )


def pending_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Files whose latest run did not succeed, or that no run took yet."""
    joined = files.join(_file_runs(runs), "file_id", "left")
    pending = F.col("latest").isNull() | (F.col("latest.status") != F.lit("SUCCESS"))
    return joined.where(pending).select(
        "file_id",
        "spec_id",
        F.col("latest.run_id").alias("last_run_id"),
        F.col("latest.status").alias("last_status"),
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.coalesce(F.col("ever_succeeded"), F.lit(False)).alias("ever_succeeded"),
    )


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    return pending_files(read_table(spark, root, "landing_files").select("file_id", "spec_id"), read_table(spark, root, "run_log"))


RESUME_AFTER_STOP_SQL = """
WITH r AS (
  SELECT file_id, count(*) AS attempts,
         arg_max(run_id, (started_at, run_id)) AS last_run_id,
         arg_max(upper(trim(status)), (started_at, run_id)) AS last_status,
         bool_or(upper(trim(status)) = 'SUCCESS') AS ever_succeeded
  FROM run_log WHERE file_id IS NOT NULL GROUP BY file_id
)
SELECT f.file_id, f.spec_id, r.last_run_id, r.last_status,
       CAST(coalesce(r.attempts, 0) AS INTEGER) AS attempts, coalesce(r.ever_succeeded, false) AS ever_succeeded
FROM landing_files f LEFT JOIN r ON r.file_id = f.file_id
WHERE r.file_id IS NULL OR r.last_status <> 'SUCCESS'
"""


def late_landing_files(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "landing_files").select("file_id", "spec_id", "modified_at")
    ok_runs = (
        read_table(spark, root, "run_log")
        .where(_is_success() & F.col("file_id").isNotNull())
        .select("file_id")
        .distinct()
        .withColumn("succeeded", F.lit(True))
    )
    flagged = files.join(ok_runs, "file_id", "left")
    marks = (
        flagged.where(F.col("succeeded"))
        .groupBy("spec_id")
        .agg(F.max("modified_at").alias("watermark"))
    )
    late = flagged.where(F.col("succeeded").isNull()).join(marks, "spec_id")
    return late.where(F.col("modified_at") < F.col("watermark")).select(
        "file_id",
        "spec_id",
        "modified_at",
        "watermark",
        micros_between(F.col("modified_at"), F.col("watermark")).alias("lag_us"),
    )


LATE_LANDING_FILES_SQL = """
WITH ok AS (
  SELECT DISTINCT file_id FROM run_log WHERE upper(trim(status)) = 'SUCCESS' AND file_id IS NOT NULL
), marks AS (
  SELECT f.spec_id, max(f.modified_at) AS watermark
  FROM landing_files f JOIN ok ON ok.file_id = f.file_id GROUP BY f.spec_id
)
SELECT f.file_id, f.spec_id, f.modified_at, m.watermark,
       epoch_us(m.watermark) - epoch_us(f.modified_at) AS lag_us
FROM landing_files f JOIN marks m ON m.spec_id = f.spec_id
WHERE f.modified_at < m.watermark AND f.file_id NOT IN (SELECT file_id FROM ok)
"""


def _path_date(path: Column) -> Column:
    m = F.regexp_extract(path, r"/(\d{4}/\d{2}/\d{2})/", 1)
    return F.when(m != "", F.try_to_date(m, "yyyy/MM/dd"))


def landing_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "landing_files")
    day = F.to_date("modified_at")
    late = F.coalesce(F.date_diff(day, _path_date(F.col("path"))) > 1, F.lit(False))
    return files.groupBy("spec_id", day.alias("day")).agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.count_if(late).alias("late_files"),
    )


LANDING_DAILY_VOLUME_SQL = """
WITH f AS (
  SELECT spec_id, CAST(modified_at AS DATE) AS day, size_bytes,
         try_strptime(regexp_extract(path, '/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d')::DATE AS path_day
  FROM landing_files
)
SELECT spec_id, day, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE path_day IS NOT NULL AND day - path_day > 1) AS late_files
FROM f GROUP BY spec_id, day
"""


def member_kind(name: Column) -> Column:
    ext = last_extension(F.regexp_replace(name, r"\\", "/"))
    return (
        F.when(name.endswith("/"), F.lit("directory"))
        .when(ext == "csv", F.lit("csv"))
        .when(ext == "json", F.lit("json"))
        .when(ext == "txt", F.lit("text"))
        .when(ext == "zip", F.lit("archive"))
        .otherwise(F.lit("other"))
    )


def escapes_folder(name: Column) -> Column:
    """True when extracting ``name`` could leave the target folder."""
    return name.startswith("/") | F.array_contains(F.split(name, r"[/\\]"), F.lit(".."))


def zip_member_audit(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "landing_files").where(F.col("members").isNotNull())
    m = files.select("file_id", F.posexplode("members").alias("pos", "m"))
    return m.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("m.name").alias("name"),
        F.col("m.size").alias("size"),
        member_kind(F.col("m.name")).alias("kind"),
        escapes_folder(F.col("m.name")).alias("unsafe"),
    )


ZIP_MEMBER_AUDIT_SQL = """
WITH m AS (
  SELECT f.file_id, u.pos, u.m.name AS name, u.m.size AS size
  FROM landing_files f,
       LATERAL (SELECT unnest(f.members) AS m, generate_subscripts(f.members, 1) AS pos) u
  WHERE f.members IS NOT NULL
), e AS (
  SELECT *, string_split(replace(name, '\\', '/'), '/')[-1] AS base FROM m
), x AS (
  SELECT *, CASE WHEN contains(base, '.') THEN lower(string_split(base, '.')[-1]) ELSE '' END AS ext FROM e
)
SELECT file_id, CAST(pos AS INTEGER) AS position, name, size,
       CASE WHEN suffix(name, '/') THEN 'directory'
            WHEN ext = 'csv' THEN 'csv' WHEN ext = 'json' THEN 'json'
            WHEN ext = 'txt' THEN 'text' WHEN ext = 'zip' THEN 'archive' ELSE 'other' END AS kind,
       prefix(name, '/') OR list_contains(regexp_split_to_array(name, '[/\\\\]'), '..') AS unsafe
FROM x
"""


def reader_format(ext: Column) -> Column:
    return (
        F.when(ext == "csv", F.lit("csv"))
        .when(ext == "json", F.lit("json"))
        .when(ext == "txt", F.lit("text"))
        .when(ext == "zip", F.lit("zip"))
    )


def classify_files(files: DataFrame, *keep: str) -> DataFrame:
    """Extension, reader format and rejection reason of each file; ``keep``
    names extra columns to carry along."""
    ext = last_extension("path")
    fmt = reader_format(ext)
    error = (
        F.when(fmt.isNotNull(), F.lit(None).cast("string"))
        .when(ext == "tar", F.lit("tar_unsupported"))
        .otherwise(F.lit("unknown_extension"))
    )
    return files.select("file_id", *keep, ext.alias("extension"), fmt.alias("format"), error.alias("error"))


def scan_auto(spark: SparkSession, root: str) -> DataFrame:
    """The reader each landing file gets, from its last extension."""
    return classify_files(read_table(spark, root, "landing_files"))


SCAN_AUTO_SQL = """
WITH b AS (SELECT file_id, string_split(path, '/')[-1] AS base FROM landing_files),
e AS (SELECT file_id, CASE WHEN contains(base, '.') THEN lower(string_split(base, '.')[-1]) ELSE '' END AS ext FROM b)
SELECT file_id, ext AS extension,
       CASE ext WHEN 'csv' THEN 'csv' WHEN 'json' THEN 'json' WHEN 'txt' THEN 'text' WHEN 'zip' THEN 'zip' END AS format,
       CASE WHEN ext IN ('csv', 'json', 'txt', 'zip') THEN NULL
            WHEN ext = 'tar' THEN 'tar_unsupported' ELSE 'unknown_extension' END AS error
FROM e
"""


def glob_like(pattern: Column) -> Column:
    """A LIKE pattern equal to a glob where only '*' is special."""
    p = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    p = F.replace(p, F.lit("%"), F.lit("\\%"))
    p = F.replace(p, F.lit("_"), F.lit("\\_"))
    return F.replace(p, F.lit("*"), F.lit("%"))


def match_input_files(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "landing_files").select("file_id", "spec_id", "path")
    specs = read_table(spark, root, "job_specs").select("spec_id", F.col("input_name").alias("pattern"))
    # job_specs is one row per spec (a fixed, small configuration table).
    joined = files.join(F.broadcast(specs), "spec_id", "left")
    matches = F.like(base_name("path"), glob_like(F.col("pattern")), F.lit("\\"))
    return joined.select("file_id", "spec_id", "pattern", F.coalesce(matches, F.lit(False)).alias("matches"))


MATCH_INPUT_FILES_SQL = """
SELECT f.file_id, f.spec_id, s.input_name AS pattern,
       coalesce(regexp_full_match(
         string_split(f.path, '/')[-1],
         '^' || replace(regexp_replace(s.input_name, '([.^$+?()\\[\\]{}|\\\\])', '\\\\\\1', 'g'), '*', '.*') || '$'
       ), false) AS matches
FROM landing_files f LEFT JOIN job_specs s ON s.spec_id = f.spec_id
"""


def count_files_needed(spark: SparkSession, root: str) -> DataFrame:
    specs = read_table(spark, root, "job_specs").where(F.lower("target_type") == "ftpserver")
    per_file = read_table(spark, root, "subject_rows").groupBy("file_id").agg(F.count("*").alias("n"))
    files = read_table(spark, root, "landing_files").select("file_id", "spec_id")
    per_spec = per_file.join(files, "file_id").groupBy("spec_id").agg(F.sum("n").alias("rows"))
    joined = specs.select("spec_id", F.col("ftp.max_lines").alias("max_lines")).join(per_spec, "spec_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    needed = (
        F.when(F.col("max_lines").isNull() | (F.col("max_lines") < 1), F.lit(None))
        .when(rows == 0, F.lit(0))
        .otherwise(F.ceil(rows / F.col("max_lines")))
    ).cast("bigint")
    return joined.select("spec_id", rows.alias("rows"), "max_lines", needed.alias("files_needed"))


COUNT_FILES_NEEDED_SQL = """
WITH per_spec AS (
  SELECT f.spec_id, count(*) AS n FROM subject_rows s JOIN landing_files f ON f.file_id = s.file_id
  GROUP BY f.spec_id
)
SELECT s.spec_id, coalesce(p.n, 0) AS rows, s.ftp.max_lines AS max_lines,
       CAST(CASE WHEN s.ftp.max_lines IS NULL OR s.ftp.max_lines < 1 THEN NULL
                 WHEN coalesce(p.n, 0) = 0 THEN 0
                 ELSE ceil(coalesce(p.n, 0) / s.ftp.max_lines) END AS BIGINT) AS files_needed
FROM job_specs s LEFT JOIN per_spec p ON p.spec_id = s.spec_id
WHERE lower(s.target_type) = 'ftpserver'
"""


def dedup_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per source file line; re-reads of a line collapse."""
    return read_table(spark, root, "subject_rows").dropDuplicates(["file_id", "line_no"])


DEDUP_LANDED_ROWS_SQL = """
SELECT DISTINCT * FROM subject_rows
"""


# ---------------------------------------------------------------- target merge


PERSON_TARGET = ("full_name", "identification_card", "birthdate", "bank")


def _latest_incoming(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct(*PERSON_TARGET), F.struct("landed_at", "file_id", "line_no"))
    return rows.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(newest.alias("inc"))


def _latest_target(target: DataFrame) -> DataFrame:
    newest = F.max_by(
        F.struct(*PERSON_TARGET, "loaded_at", "run_id"), F.struct("loaded_at", "run_id", "full_name")
    )
    return target.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(newest.alias("cur"))


def _encrypted_incoming(spark: SparkSession, root: str, rows: DataFrame, spec_id: int = 1) -> DataFrame:
    """The newest encryptable row of each uuid, encrypted: only rows that a merge
    can use are worth the encryption."""
    spec = load_spec(spark, root, spec_id)
    used = {c for r in spec.policy.rules for c in (r.target, *r.context_columns)} | {*PERSON_TARGET, "landed_at", "file_id", "line_no"}
    newest = F.max_by(F.struct(*sorted(used - {"uuid"})), F.struct("landed_at", "file_id", "line_no")).alias("row")
    found = rows.where(encryptable(spec.policy) & F.col("uuid").isNotNull()).groupBy("uuid").agg(newest)
    return encrypt_columns(found.select("uuid", "row.*"), spec.policy, spec.secret)


def _differs() -> Column:
    diff = F.lit(False)
    for c in PERSON_TARGET:
        diff = diff | ~F.col(f"inc.{c}").eqNullSafe(F.col(f"cur.{c}"))
    return diff


def delta_against_target(spark: SparkSession, root: str) -> DataFrame:
    """Subjects a new delivery of spec 1 would insert or change."""
    incoming = _latest_incoming(_encrypted_incoming(spark, root, spec_rows(spark, root, 1)))
    current = _latest_target(read_table(spark, root, "target_rows"))
    joined = incoming.join(current, "uuid", "left")
    change = F.when(F.col("cur").isNull(), F.lit("insert")).when(_differs(), F.lit("update"))
    return joined.select("uuid", change.alias("change")).where(F.col("change").isNotNull())


def merged_target(incoming_rows: DataFrame, target: DataFrame, run_id: int, loaded_at: Column) -> DataFrame:
    """Last-write-wins merge by uuid: one row per non-NULL uuid of either side.
    A subject whose newest incoming values equal its stored values keeps its
    stored row, so applying the same merge twice changes nothing."""
    inc = _latest_incoming(incoming_rows)
    cur = _latest_target(target)
    j = inc.join(cur, "uuid", "full_outer")
    replace = F.col("inc").isNotNull() & (F.col("cur").isNull() | _differs())
    cols = [F.when(replace, F.col(f"inc.{c}")).otherwise(F.col(f"cur.{c}")).alias(c) for c in PERSON_TARGET]
    return j.select(
        "uuid",
        *cols,
        F.when(replace, loaded_at.cast("timestamp_ntz")).otherwise(F.col("cur.loaded_at")).alias("loaded_at"),
        F.when(replace, F.lit(run_id).cast("bigint")).otherwise(F.col("cur.run_id")).alias("run_id"),
    )


def _run_time(run_id: int) -> Column:
    return F.timestamp_millis(F.lit(run_id)).cast("timestamp_ntz")


def upsert(spark: SparkSession, table, incoming_rows: DataFrame, run_id: int) -> None:
    """Merge incoming person rows into a target table atomically: the merged
    table is written as a new version and swapped in at once, so a failure
    leaves the target unchanged.  Target rows with a NULL uuid are kept."""
    target = table.read(spark)
    merged = merged_target(incoming_rows, target, run_id, _run_time(run_id))
    keep = target.where(F.col("uuid").isNull()).select(*merged.columns)
    table.replace(merged.unionByName(keep), f"merge-{run_id}-{run_millis()}")


def upsert_to_target(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The target table after merging every encryptable landed row (spec 1's
    secret and policy) by uuid; rows with a NULL uuid are not part of it."""
    run_id = run_id or run_millis()
    incoming = _encrypted_incoming(spark, root, read_table(spark, root, "subject_rows"))
    return merged_target(incoming, read_table(spark, root, "target_rows"), run_id, _run_time(run_id))
