"""Provisioning runs: read a spec's landed rows, encrypt, rename, back up and
deliver to a database table, FTP files or a topic.

A run validates its spec before reading any data, then stages the encrypted
rows once as Parquet in the run's folder on shared storage.  Backup, delivery
and the quarantine side table all read that one staged copy, so they agree row
for row (also in ``gcm`` mode, whose tokens differ per evaluation), lineage is
cut, and a lost executor costs a re-read of staged files rather than of the
source.  Failures raise; nothing exits quietly.
"""

from __future__ import annotations

import concurrent.futures as cf
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import PERSON_COLUMNS
from ..functions.crypto import COMPAT, secret_literal
from ..operators.columns import kafka_records
from ..operators.policy import encrypt_columns, unencryptable
from ..session import new_work_dir, run_millis
from ..sinks import files as out
from ..sinks.archives import write_zip as pack_archives
from ..sinks.ftp import FolderEndpoint, FtpEndpoint, deliver_and_clean
from ..sinks.kafka import FolderTopic, KafkaTopic
from ..sinks.tables import FolderTable, JdbcTable
from ..sources.archives import UNPARSED, read_zip_lines
from ..sources.files import read_csv
from ..sources.records import PLACE, read_records, with_positions
from ..tables import read_table, spec_rows
from .spec import JobSpec, SpecError, load_spec, require_valid, spec_from_mapping

QUARANTINE = "_quarantine"


class RunFailed(RuntimeError):
    """A delivery that did not complete; the target was not (fully) written.
    ``report`` holds what the run staged (rows delivered would be, rows
    quarantined, backup) before the delivery failed."""

    def __init__(self, message: str, report: "RunReport | None" = None):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Destinations:
    """Where runs write.  ``storage_root`` prefixes backup paths and holds
    run staging; the three factories give each spec's target."""

    storage_root: str
    table: Callable[[JobSpec], object]
    topic: Callable[[JobSpec], object]
    endpoint: Callable[[JobSpec], object]


def folder_destinations(root: str) -> Destinations:
    """Targets kept in folders under ``root``: tables as Parquet, topics as a
    topic log, FTP directories as folders.  For dry runs and tests."""
    root = root.rstrip("/")
    return Destinations(
        storage_root=f"{root}/storage",
        table=lambda s: FolderTable(f"{root}/tables/{s.rdbms['table']}", s.rdbms["table"]),
        topic=lambda s: FolderTopic(f"{root}/topics", s.kafka["topic"], s.kafka.get("ack")),
        endpoint=lambda s: FolderEndpoint(f"{root}/ftp"),
    )


@dataclass
class RunReport:
    spec_id: int
    run_id: int
    status: str
    rows_delivered: int = 0
    rows_quarantined: int | None = None
    backup: str | None = None
    error: str | None = None
    staged: str | None = field(default=None, repr=False)


# Bookkeeping columns of landed rows: they identify a row for the quarantine
# side table and are never delivered.
ROW_IDENTITY = ("file_id", "line_no", *PLACE)
NEVER_DELIVERED = (*ROW_IDENTITY, "landed_at", UNPARSED)


@dataclass
class Staged:
    """One run's encrypted rows, staged once and read by every later step."""

    rows: DataFrame
    spec: JobSpec
    run_id: int
    columns: tuple[str, ...] = PERSON_COLUMNS

    @property
    def delivered(self) -> DataFrame:
        ok = self.rows.where(F.size(QUARANTINE) == 0).select(*[F.col(f"`{c}`") for c in self.columns])
        return ok.toDF(*self.spec.output_columns(self.columns))

    @property
    def quarantined(self) -> DataFrame:
        bad = self.rows.where(F.size(QUARANTINE) > 0).select(*row_identity(self.rows), F.explode(QUARANTINE).alias("q"))
        if PLACE[0] in bad.columns:
            bad = with_positions(bad, self.rows)
        ids = [c for c in bad.columns if c != "q"]
        reason = F.when(F.col("q.target_column").isNull(), "unparsed").otherwise("null_context").alias("reason")
        return bad.select(*ids, "q.target_column", "q.null_column", reason, F.lit(self.run_id).alias("run_id"))

    def counts(self) -> tuple[int, int]:
        row = self.rows.agg(
            F.count_if(F.size(QUARANTINE) == 0).alias("ok"),
            F.count_if(F.size(QUARANTINE) > 0).alias("bad"),
        ).first()
        return int(row["ok"]), int(row["bad"])


def row_identity(rows: DataFrame) -> list[str]:
    return [c for c in ROW_IDENTITY if c in rows.columns]


def data_columns(rows: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in rows.columns if c not in NEVER_DELIVERED)


def encrypt_for_delivery(rows: DataFrame, spec: JobSpec, mode: str = COMPAT) -> DataFrame:
    """Flag rows that could not be read or that a rule cannot encrypt, and encrypt
    every rule's target in rule order.  Quarantined rows hold no clear value of any target column."""
    keep = row_identity(rows) + list(data_columns(rows))
    reasons = unencryptable(spec.policy)
    if UNPARSED in rows.columns:
        no_rule = F.struct(F.lit(None).cast("string").alias("target_column"), F.lit(None).cast("string").alias("null_column"))
        reasons = F.when(F.col(UNPARSED), F.array(no_rule)).otherwise(reasons)
    flagged = rows.select(*[F.col(f"`{c}`") for c in keep], reasons.alias(QUARANTINE))
    return encrypt_columns(flagged, spec.policy, spec.secret, mode)


def stage(spark: SparkSession, rows: DataFrame, spec: JobSpec, run_dir: str, run_id: int, mode: str = COMPAT) -> Staged:
    path = f"{run_dir}/staged"
    encrypt_for_delivery(rows, spec, mode).write.mode("errorifexists").parquet(path)
    return Staged(spark.read.parquet(path), spec, run_id, data_columns(rows))


def _deliver_table(spark: SparkSession, staged: Staged, dest: Destinations) -> None:
    spec = staged.spec
    load_id = f"{spec.spec_id}-{staged.run_id}"
    dest.table(spec).load(staged.delivered, load_id, (spec.rdbms or {}).get("pre_sql"))


def _deliver_topic(spark: SparkSession, staged: Staged, dest: Destinations, load_no: int | None = None) -> None:
    k = staged.spec.kafka
    messages = kafka_records(staged.delivered, k.get("key_column") or "uuid", k.get("delimiter") or ";")
    if load_no is None:
        dest.topic(staged.spec).publish(messages)
    else:
        dest.topic(staged.spec).publish_batch(messages, load_no)


def split_parts(spark: SparkSession, df: DataFrame, ftp: dict, folder: str) -> None:
    ext = ftp["extension"].lower()
    delim = ftp.get("delimiter") or ","
    if ftp.get("split_type") == "numberFile":
        out.split_by_file_count(df, folder, int(ftp["number_file"]), ext, delim, "errorifexists")
    else:
        out.split_by_max_lines(df, folder, int(ftp["max_lines"]), ext, delim, "errorifexists")


def part_manifest(spark: SparkSession, folder: str, ext: str, prefix: str, run_id: int) -> DataFrame:
    """Numbered, named parts written under ``folder``: path, bytes,
    part_index, file_name, and records (NULL for text, whose lines are not
    records)."""
    parts = out.written_parts(spark, folder, ext)
    if ext != "txt":
        counts = out.record_counts(spark, folder, ext).where(F.col("records") > 0)
        parts = parts.join(counts, "path")
    else:
        parts = parts.withColumn("records", F.lit(None).cast("bigint"))
    return out.number_parts(parts, out.PartNames(prefix, run_id, ext))


def _deliver_ftp(spark: SparkSession, staged: Staged, dest: Destinations, run_dir: str) -> str:
    spec = staged.spec
    ftp = spec.ftp
    ext = ftp["extension"].lower()
    prefix = ftp.get("name_upload") or "export"
    parts_dir = f"{run_dir}/parts"
    split_parts(spark, staged.delivered, ftp, parts_dir)
    manifest = part_manifest(spark, parts_dir, ext, prefix, staged.run_id)
    compression = ftp.get("compression")
    staging = [parts_dir]
    if compression is not None and compression.lower() != "none":
        archive_dir = f"{run_dir}/archives"
        entries = pack_archives(manifest, archive_dir, prefix, staged.run_id)
        entries.write.mode("errorifexists").parquet(f"{run_dir}/archive_entries")
        uploads = (
            spark.read.parquet(f"{run_dir}/archive_entries")
            .select(F.col("archive_path").alias("path"), F.col("archive_name").alias("file_name"))
            .distinct()
        )
        staging.append(archive_dir)
    else:
        uploads = manifest.select("path", "file_name")
    deliver_and_clean(spark, uploads, dest.endpoint(spec), ftp["path_upload"], f"{run_dir}/receipts", staging)
    return f"{run_dir}/receipts"


def run_spec(
    spark: SparkSession,
    spec: JobSpec,
    rows: DataFrame,
    dest: Destinations,
    run_id: int | None = None,
    run_dir: str | None = None,
    mode: str = COMPAT,
) -> RunReport:
    """Encrypt, rename, back up and deliver ``rows`` as ``spec`` says.

    The spec is checked against the rows' columns before any data is read.
    Raises :class:`SpecError` when it is rejected (nothing read or written)
    and :class:`RunFailed` when the delivery fails.  ``mode`` picks the token
    format (``compat`` is what existing recipients decode; ``gcm`` is
    confidential)."""
    staged, report, run_dir = prepare(spark, spec, rows, dest, run_id, run_dir, mode)
    deliver(spark, staged, report, dest, run_dir)
    return report


def prepare(
    spark: SparkSession,
    spec: JobSpec,
    rows: DataFrame,
    dest: Destinations,
    run_id: int | None = None,
    run_dir: str | None = None,
    mode: str = COMPAT,
) -> tuple[Staged, RunReport, str]:
    """The part of a run before anything reaches its target: staged rows,
    quarantine and backup, and the run's folder."""
    problems = spec.faults(data_columns(rows))
    if problems:
        raise SpecError(f"job spec {spec.spec_id} rejected: {', '.join(problems)}")
    run_id = run_id or run_millis()
    run_dir = run_dir or new_work_dir(spark, f"run-{spec.spec_id}")
    staged = stage(spark, rows, spec, run_dir, run_id, mode)
    delivered, quarantined = staged.counts()
    staged.quarantined.write.mode("errorifexists").parquet(f"{run_dir}/quarantine")
    backup = dest.storage_root + spec.backup_file(run_id)
    out.write_backup(staged.delivered, backup)
    report = RunReport(spec.spec_id, run_id, "SUCCESS", delivered, quarantined, backup, staged=f"{run_dir}/staged")
    return staged, report, run_dir


def deliver(spark: SparkSession, staged: Staged, report: RunReport, dest: Destinations, run_dir: str, load_no: int | None = None) -> None:
    """Bring staged rows to their spec's target.  With a ``load_no``, a topic can
    tell a repeated delivery from a new one; tables and files tell it by run."""
    spec = staged.spec
    try:
        if spec.target == "rdbms":
            _deliver_table(spark, staged, dest)
        elif spec.target == "kafka":
            _deliver_topic(spark, staged, dest, load_no)
        elif spec.target == "ftpserver":
            _deliver_ftp(spark, staged, dest, run_dir)
        else:
            raise SpecError(f"unknown target type {spec.target_type!r}")
    except SpecError:
        raise
    except Exception as exc:
        raise RunFailed(f"delivery of spec {spec.spec_id} failed: {exc}", report) from exc


def provision(
    spark: SparkSession,
    root: str,
    spec_id: int,
    dest: Destinations,
    run_id: int | None = None,
    run_dir: str | None = None,
    mode: str = COMPAT,
) -> RunReport:
    """Run one job spec of the ``job_specs`` table over its landed CSV rows."""
    spec = require_valid(spark, root, spec_id)
    return run_spec(spark, spec, spec_rows(spark, root, spec_id), dest, run_id, run_dir, mode)


def live_destinations(job, storage_root: str) -> Destinations:
    """Targets reached through the job file's connection settings: JDBC
    (``RDBMSConfig``), Kafka (``KafkaConfig``) and FTP (``FTPConfig``)."""
    r, k, f = job.get("RDBMSConfig") or {}, job.get("KafkaConfig") or {}, job.get("FTPConfig") or {}
    return Destinations(
        storage_root=storage_root.rstrip("/"),
        table=lambda s: JdbcTable(r["jdbcUrl"], r["table"], r.get("username"), r.get("password"), r.get("driver")),
        topic=lambda s: KafkaTopic(k["brokers"], k["topic"], k.get("ack")),
        endpoint=lambda s: FtpEndpoint(f["ipFtp"], int(f.get("portFtp") or 21), f.get("username", "anonymous"), f.get("password", "")),
    )


def provision_job_file(
    spark: SparkSession,
    job,
    dest: Destinations | None = None,
    storage_root: str = "",
    run_id: int | None = None,
    mode: str = COMPAT,
) -> RunReport:
    """Run a job file's mapping end to end: read ``storage.nameFile`` with the
    reader its extension names, then :func:`run_spec`.  With ``storage.delimiter``,
    text in archives is read as delimited fields under a header line."""
    spec = spec_from_mapping(job)
    rows = read_records(spark, spec.input_name, (job.get("storage") or {}).get("delimiter"))
    return run_spec(spark, spec, rows, dest or live_destinations(job, storage_root), run_id, None, mode)


# ---------------------------------------------------------------- end-to-end jobs


def _run(spark: SparkSession, root: str, spec_id: int, label: str, run_id: int | None = None):
    work = new_work_dir(spark, label)
    dest = folder_destinations(work)
    spec = require_valid(spark, root, spec_id)
    report = run_spec(spark, spec, spec_rows(spark, root, spec_id), dest, run_id, f"{work}/run")
    return spec, dest, report


def provision_to_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Database spec 1, delivered into a folder-backed target table; returns
    the rows the run appended."""
    spec, dest, _ = _run(spark, root, 1, "provision-jdbc")
    return dest.table(spec).read(spark)


def _uploaded_dir(dest: Destinations, spec: JobSpec) -> str:
    return dest.endpoint(spec).root.rstrip("/") + "/" + spec.ftp["path_upload"].strip("/")


def provision_to_ftp(spark: SparkSession, root: str) -> DataFrame:
    """FTP spec 2 end to end; returns every record read back from the
    uploaded archives with the member file it was in."""
    spec, dest, _ = _run(spark, root, 2, "provision-ftp")
    cols = spec.output_columns(PERSON_COLUMNS)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    lines = read_zip_lines(spark, _uploaded_dir(dest, spec), [".json"])
    return lines.select(F.from_json("value", schema).alias("r"), F.col("member").alias("file_name")).select(
        *[F.col("r")[c].alias(c) for c in cols], "file_name"
    )


def provision_to_ftp_text(spark: SparkSession, root: str) -> DataFrame:
    """FTP spec 11 end to end (comma-delimited text in ZIP archives); returns
    every uploaded line with its part file."""
    spec, dest, _ = _run(spark, root, 11, "provision-ftp-text")
    lines = read_zip_lines(spark, _uploaded_dir(dest, spec), [".txt"])
    return lines.select("value", F.col("member").alias("file_name"))


def provision_to_kafka(spark: SparkSession, root: str) -> DataFrame:
    """Topic spec 12 end to end; returns the messages read back."""
    spec, dest, _ = _run(spark, root, 12, "provision-kafka")
    return dest.topic(spec).read_decoded(spark).select("key", "value", "topic")


REPORT_SCHEMA = "spec_id int, status string, rows_delivered bigint, rows_quarantined bigint"


def landed_rows_by_spec(spark: SparkSession, root: str, spec_ids: list[int], folder: str) -> DataFrame:
    """Write the landed rows of ``spec_ids`` once, partitioned by spec, and
    return them; a filter on ``spec_id`` then reads only that spec's files.

    Without this, every spec's run would scan the whole row table (a semi-join
    on files cannot skip data), so running many specs would cost one full
    scan each.  Tasks write their own rows; no shuffle, so a spec holding most
    of the rows does not overload one task.
    """
    rows = read_table(spark, root, "subject_rows")
    files = read_table(spark, root, "landing_files").where(F.col("spec_id").isin(spec_ids)).select("file_id", "spec_id")
    rows.join(files, "file_id").write.mode("errorifexists").partitionBy("spec_id").parquet(folder)
    schema = T.StructType(rows.schema.fields + [T.StructField("spec_id", T.IntegerType())])
    return spark.read.schema(schema).parquet(folder)


def run_specs(
    spark: SparkSession,
    root: str,
    dest: Destinations,
    spec_ids: list[int] | None = None,
    parallelism: int = 4,
    work: str | None = None,
) -> list[RunReport]:
    """Run specs concurrently (Spark schedules jobs from several threads);
    one spec's failure never stops the others.  Specs are checked first; the
    landed rows of the valid ones are partitioned by spec in one pass, and each
    run reads its own partition."""
    if spec_ids is None:
        spec_ids = [r["spec_id"] for r in read_table(spark, root, "job_specs").select("spec_id").collect()]
    run_id = run_millis()
    work = work or new_work_dir(spark, "run-specs")
    specs = {sid: load_spec(spark, root, sid) for sid in spec_ids}
    problems = {sid: spec.problems() for sid, spec in specs.items()}
    valid = [sid for sid in spec_ids if not problems[sid]]
    by_spec = landed_rows_by_spec(spark, root, valid, f"{work}/landed_by_spec") if valid else None

    def one(spec_id: int) -> RunReport:
        if problems[spec_id]:
            error = f"job spec {spec_id} rejected: {', '.join(problems[spec_id])}"
            return RunReport(spec_id, run_id, "REJECTED", 0, None, error=error)
        rows = by_spec.where(F.col("spec_id") == spec_id).drop("spec_id")
        try:
            return run_spec(spark, specs[spec_id], rows, dest, run_id, f"{work}/run-{spec_id}")
        except SpecError as exc:
            return RunReport(spec_id, run_id, "REJECTED", 0, None, error=str(exc))
        except RunFailed as exc:
            quarantined = exc.report.rows_quarantined if exc.report else None
            return RunReport(spec_id, run_id, "FAILED", 0, quarantined, error=str(exc))
        except Exception as exc:  # whatever broke this run, the other specs go on
            return RunReport(spec_id, run_id, "FAILED", 0, None, error=f"{type(exc).__name__}: {exc}")

    with cf.ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one, spec_ids))


def run_job_spec(spark: SparkSession, root: str) -> DataFrame:
    """Every job spec run once into folder-backed targets; one outcome row each."""
    dest = folder_destinations(new_work_dir(spark, "run-all"))
    reports = run_specs(spark, root, dest)
    return spark.createDataFrame(
        [(r.spec_id, r.status, r.rows_delivered, r.rows_quarantined) for r in reports], REPORT_SCHEMA
    )


# ---------------------------------------------------------------- file sinks


def _person_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subject_rows").select(*PERSON_COLUMNS)


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows written as CSV twice to one folder (overwrite) and read back."""
    folder = new_work_dir(spark, "write-csv")
    rows = _person_rows(spark, root)
    out.write_csv(rows, folder)
    out.write_csv(rows, folder)
    return read_csv(spark, folder)


JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


def write_json(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows written as JSON lines twice (overwrite) and read back with
    the input's schema."""
    folder = new_work_dir(spark, "write-json")
    rows = read_table(spark, root, "subject_rows")
    out.write_json(rows, folder, **JSON_WRITE_OPTIONS)
    out.write_json(rows, folder, **JSON_WRITE_OPTIONS)
    return spark.read.schema(rows.schema).options(**JSON_WRITE_OPTIONS).json(folder)


def write_text(spark: SparkSession, root: str) -> DataFrame:
    """Comma-delimited lines written as text and read back line by line."""
    folder = new_work_dir(spark, "write-text")
    out.write_format(_person_rows(spark, root), folder, "txt", ",")
    return spark.read.option("lineSep", "\n").text(folder)


def split_by_file_count(spark: SparkSession, root: str, files: int = 6) -> DataFrame:
    folder = new_work_dir(spark, "split-count")
    out.split_by_file_count(_person_rows(spark, root), folder, files, "csv")
    back = read_csv(spark, folder)
    return back.select(*PERSON_COLUMNS, F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("part_file"))


def _max_lines_parts(spark: SparkSession, root: str, label: str) -> tuple[str, DataFrame]:
    folder = new_work_dir(spark, label)
    out.split_by_max_lines(_person_rows(spark, root), folder, 1000, "json")
    return folder, out.record_counts(spark, folder, "json")


def split_by_max_lines(spark: SparkSession, root: str) -> DataFrame:
    _, counts = _max_lines_parts(spark, root, "split-lines")
    return counts.select(F.element_at(F.split("path", "/"), -1).alias("part_file"), "records")


RUN_ID = 1767225600000


def name_parts(spark: SparkSession, root: str) -> DataFrame:
    manifest = _named_parts_in(spark, root, new_work_dir(spark, "name-parts"))
    return manifest.select("part_index", "file_name", "records")


def _named_parts_in(spark: SparkSession, root: str, folder: str) -> DataFrame:
    out.split_by_max_lines(_person_rows(spark, root), folder, 1000, "json", mode="errorifexists")
    return part_manifest(spark, folder, "json", "export", RUN_ID)


def _zipped(spark: SparkSession, root: str, label: str) -> tuple[str, DataFrame]:
    work = new_work_dir(spark, label)
    manifest = _named_parts_in(spark, root, f"{work}/parts")
    pack_archives(manifest, f"{work}/archives", "export", RUN_ID).write.parquet(f"{work}/entries")
    return work, spark.read.parquet(f"{work}/entries")


def write_zip(spark: SparkSession, root: str) -> DataFrame:
    _, entries = _zipped(spark, root, "write-zip")
    return entries.select("archive_name", "entry_name", "bytes")


def deliver_ftp(spark: SparkSession, root: str) -> DataFrame:
    work, entries = _zipped(spark, root, "deliver-ftp")
    archives = entries.select(F.col("archive_path").alias("path"), F.col("archive_name").alias("file_name")).distinct()
    return deliver_and_clean(
        spark,
        archives,
        FolderEndpoint(f"{work}/ftp"),
        "/inbound/share_02_cards",
        f"{work}/receipts",
        [f"{work}/parts", f"{work}/archives"],
    )


def write_kafka(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows published as ';'-delimited messages keyed by uuid, read back."""
    topic = FolderTopic(f"{new_work_dir(spark, 'write-kafka')}/topics", "share.persons.v1", "all")
    topic.publish(kafka_records(_person_rows(spark, root), "uuid", ";"))
    return topic.read_decoded(spark).select("key", "value", "topic")


def write_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows appended twice to an absent table, read back."""
    table = FolderTable(f"{new_work_dir(spark, 'write-jdbc')}/table", "share_rows")
    rows = _person_rows(spark, root)
    table.append(rows)
    table.append(rows)
    return table.read(spark)


# ---------------------------------------------------------------- backups


def write_backup(spark: SparkSession, root: str) -> DataFrame:
    """The backup of a spec 1 run with a fixed run id, read back."""
    _, _, report = _run(spark, root, 1, "write-backup", RUN_ID)
    return read_csv(spark, report.backup)


def restore(spark: SparkSession, backup: str, table) -> DataFrame:
    """Append every part of a CSV backup to a target table."""
    table.append(read_csv(spark, backup))
    return table.read(spark)


def restore_from_backup(spark: SparkSession, root: str) -> DataFrame:
    _, dest, report = _run(spark, root, 1, "restore")
    target = FolderTable(f"{dest.storage_root}/restored", "restored")
    return restore(spark, report.backup, target)


def reconcile_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Source, quarantined and target rows per customer after a spec 1 run."""
    spec, dest, report = _run(spark, root, 1, "reconcile-delivery")
    src = spec_rows(spark, root, 1).withColumn("bad", F.size(unencryptable(spec.policy)) > 0)
    per_src = src.groupBy(F.col("uuid").alias("customer_id")).agg(
        F.count("*").alias("source_rows"), F.count_if("bad").alias("quarantined")
    )
    per_tgt = dest.table(spec).read(spark).groupBy("customer_id").agg(F.count("*").alias("target_rows"))
    joined = per_src.join(per_tgt, per_src.customer_id.eqNullSafe(per_tgt.customer_id), "left").select(
        per_src.customer_id,
        "source_rows",
        "quarantined",
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    )
    return joined.withColumn("diff", F.col("target_rows") - (F.col("source_rows") - F.col("quarantined")))


def secret_leak_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count values of the delivered table and lines of its backup holding the
    secret; a correct delivery has none and no column named key."""
    spec, dest, report = _run(spark, root, 1, "leak-audit")
    secret = spec.secret.value
    delivered = dest.table(spec).read(spark)
    needle = secret_literal(secret.encode("utf-8"))
    aggs = [F.count_if(F.contains(F.encode(F.col(f"`{c}`").cast("string"), "UTF-8"), needle)).alias(c) for c in delivered.columns]
    per_col = delivered.agg(*aggs)
    rows = per_col.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("hits")) for c in delivered.columns]))
    )
    lines = spark.read.option("lineSep", "\n").text(report.backup)
    backup_hits = lines.agg(F.count_if(F.contains(F.encode("value", "UTF-8"), needle)).alias("hits")).select(
        F.lit("<backup>").alias("column_name"), "hits"
    )
    return rows.unionByName(backup_hits)
