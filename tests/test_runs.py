import pytest
from pyspark.sql import functions as F

from tokenferry import PERSON_COLUMNS
from tokenferry.plans import delivery
from tokenferry.plans.spec import SpecError, load_spec
from tokenferry.session import new_work_dir
from tokenferry.sources.files import read_csv
from tokenferry.tables import spec_rows


def _dest(spark, label):
    return delivery.folder_destinations(new_work_dir(spark, label))


def test_database_run_backs_up_exactly_what_it_delivers(spark, small):
    dest = _dest(spark, "t-jdbc")
    report = delivery.provision(spark, small, 1, dest)
    spec = load_spec(spark, small, 1)
    target = dest.table(spec).read(spark)
    backup = read_csv(spark, report.backup)
    assert sorted(target.collect()) == sorted(backup.collect())
    n_in = spec_rows(spark, small, 1).count()
    assert report.rows_delivered + report.rows_quarantined == n_in == target.count() + report.rows_quarantined
    assert "key" not in target.columns
    assert target.columns == spec.output_columns(PERSON_COLUMNS)
    secret = spec.secret.value
    for c in target.columns:
        assert target.where(F.col(c).contains(secret)).count() == 0


def test_failed_statement_loads_nothing(spark, small):
    dest = _dest(spark, "t-fail")
    with pytest.raises(delivery.RunFailed):
        delivery.provision(spark, small, 16, dest)
    spec = load_spec(spark, small, 16)
    assert not dest.table(spec).exists(spark)


def test_rejected_spec_reads_nothing(spark, small):
    with pytest.raises(SpecError):
        delivery.provision(spark, small, 10, _dest(spark, "t-rej"))


def test_ftp_run_parts_and_archives(spark, small):
    dest = _dest(spark, "t-ftp")
    run_dir = new_work_dir(spark, "t-ftp-run")
    delivery.provision(spark, small, 2, dest, run_id=5, run_dir=run_dir)
    spec = load_spec(spark, small, 2)
    uploaded = f"{dest.endpoint(spec).root}{spec.ftp['path_upload']}"
    from tokenferry.sources.archives import read_zip_lines

    lines = read_zip_lines(spark, uploaded, [".json"])
    per_file = {r["member"]: r["count"] for r in lines.groupBy("member").count().collect()}
    assert all(v <= 1000 for v in per_file.values())
    idx = sorted(int(m.split("_")[1]) for m in per_file)
    assert idx == list(range(len(idx)))
    assert sum(per_file.values()) == read_csv(spark, f"{dest.storage_root}{spec.backup_file(5)}").count()


def test_topic_run_values_have_all_fields(spark, small):
    dest = _dest(spark, "t-kafka")
    delivery.provision(spark, small, 12, dest)
    spec = load_spec(spark, small, 12)
    msgs = dest.topic(spec).read_decoded(spark)
    assert msgs.where(F.size(F.split("value", ";", -1)) != 8).count() == 0


def test_run_all_specs_reports_each(spark, small):
    reports = {r.spec_id: r for r in delivery.run_specs(spark, small, _dest(spark, "t-all"))}
    assert len(reports) == 24
    assert reports[16].status == "FAILED" and reports[16].rows_delivered == 0
    assert reports[10].status == "REJECTED" and reports[10].rows_quarantined is None
    assert reports[1].status == "SUCCESS"
    for sid, r in reports.items():
        problems = load_spec(spark, small, sid).problems()
        assert (r.status == "REJECTED") == bool(problems)


def test_gcm_run_backup_matches_delivery(spark, small):
    from tokenferry.functions.crypto import GCM
    from tokenferry.operators.policy import decrypt_table
    from tokenferry.tables import spec_rows

    dest = _dest(spark, "t-gcm")
    report = delivery.provision(spark, small, 1, dest, mode=GCM)
    spec = load_spec(spark, small, 1)
    target = dest.table(spec).read(spark)
    assert sorted(target.collect()) == sorted(read_csv(spark, report.backup).collect())
    clear = decrypt_table(target.toDF(*PERSON_COLUMNS), spec.policy, spec.secret, GCM)
    rows = spec_rows(spark, small, 1).where(~(F.col("identification_card").isNotNull() & F.col("full_name").isNull()))
    assert sorted(map(repr, clear.collect())) == sorted(map(repr, rows.select(*PERSON_COLUMNS).collect()))


def test_upsert_is_atomic_and_idempotent(spark, small):
    from tokenferry.plans.operations import upsert
    from tokenferry.sinks.tables import FolderTable
    from tokenferry.tables import read_table

    table = FolderTable(new_work_dir(spark, "t-upsert") + "/target", "target")
    table.append(read_table(spark, small, "target_rows"))
    incoming = read_table(spark, small, "subject_rows").select(
        "uuid", "full_name", "identification_card", "birthdate", "bank", "landed_at", "file_id", "line_no"
    )
    upsert(spark, table, incoming, 1767225600000)
    first = sorted(map(repr, table.read(spark).collect()))
    upsert(spark, table, incoming, 1767225600001)
    assert sorted(map(repr, table.read(spark).collect())) == first
    uuids = table.read(spark).where("uuid IS NOT NULL").groupBy("uuid").count().where("count > 1").count()
    assert uuids == 0

    broken = incoming.withColumn("bank", F.raise_error("made-up failure for the test"))
    with pytest.raises(Exception):
        upsert(spark, table, broken, 1767225600002)
    assert sorted(map(repr, table.read(spark).collect())) == first


# A made-up job file in the YAML layout users already have; values are invented.
JOB_FILE = """
encryption:
  key: secret-key
  columns:
    bank: key
    identification_card: key, full_name
mappingColumn:
  uuid: uuid
  full_name: full_name
  key: key
storage:
  nameFile: {input}
  pathFile: unused
backup:
  pathFileExport: /backup/demo
  exportFileName: /transferred_data_%s.csv
target:
  type: RDBMS
RDBMSConfig:
  jdbcUrl: jdbc:postgresql://db.example.invalid:5432/demo
  table: public.demo
  username: demo
  password: made-up
  driver: org.postgresql.Driver
  preSql: DELETE FROM public.demo
"""


def test_job_file_run_reproduces_known_tokens(spark, tmp_path):
    import yaml

    from tokenferry.plans.spec import spec_from_mapping

    src = tmp_path / "input.csv"
    src.write_text(
        "uuid,full_name,identification_card,birthdate,bank\n"
        "1,an example,X001,01/01/1990,19001999\n"
        "2,bo sample,X002,02/02/1991,19001998\n",
        encoding="utf-8",
    )
    job = yaml.safe_load(JOB_FILE.format(input=str(src)))
    dest = _dest(spark, "t-jobfile")
    report = delivery.provision_job_file(spark, job, dest, run_id=1726106058482)
    spec = spec_from_mapping(job)
    got = {r["uuid"]: r for r in dest.table(spec).read(spark).collect()}
    assert got["1"]["bank"] == "Z4EGoStSAcNbT6wg7ZD7kRhIkywtprWJvRq98Z3uqY0="
    assert got["2"]["bank"] == "Z4EGoStSAcNbT6wg7ZD7kbGZfJaNNkQOcQw+b9PjJ10="
    assert report.backup.endswith("/backup/demo/transferred_data_1726106058482.csv")
    assert sorted(read_csv(spark, report.backup).collect()) == sorted(got.values())


def test_command_line_dry_run(spark, tmp_path, capsys):
    from tokenferry.__main__ import main

    src = tmp_path / "input.csv"
    src.write_text("uuid,full_name,identification_card,birthdate,bank\n1,an example,X001,01/01/1990,19001999\n", encoding="utf-8")
    job = tmp_path / "job.yaml"
    job.write_text(JOB_FILE.format(input=str(src)), encoding="utf-8")
    code = main([str(job), "--storage-root", str(tmp_path / "store"), "--dry-run", str(tmp_path / "targets")])
    assert code == 0
    assert "1 rows delivered" in capsys.readouterr().out
    from tokenferry.sinks.tables import FolderTable

    rows = FolderTable(str(tmp_path / "targets" / "tables" / "public.demo"), "public.demo").read(spark).collect()
    assert [r["bank"] for r in rows] == ["Z4EGoStSAcNbT6wg7ZD7kRhIkywtprWJvRq98Z3uqY0="]


def test_run_plan_never_prints_the_secret(spark, small, capsys):
    from tokenferry.tables import spec_rows

    spec = load_spec(spark, small, 1)
    plan = delivery.encrypt_for_delivery(spec_rows(spark, small, 1), spec)
    plan.explain("extended")
    plan.explain("formatted")
    text = capsys.readouterr().out
    secret = spec.secret.value
    assert secret not in text
    assert secret.encode().hex().upper() not in text
    assert "redacted" in text
