"""Uploading delivery files to a recipient's FTP directory from Spark tasks.

The manifest of files is spread over tasks; each task opens one connection
through an endpoint object and uploads its files in binary mode under
temporary names.  When all are there they get their final names, so a recipient
never sees a partial file, nor part of a failed delivery.  Any failure raises, the job fails, and staging stays in place
for a rerun.  Endpoints are small picklable objects: :class:`FtpEndpoint` talks
to a real server with ``ftplib``; :class:`FolderEndpoint` writes into a folder
on shared storage with the same client calls, for dry runs and tests.
"""

from __future__ import annotations

import contextlib
import ftplib
import posixpath
import uuid
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir
from ..tables import spread
from .storage import open_fs, open_output

RECEIPT_SCHEMA = "remote_path string, bytes bigint, status string"
TEMP_SUFFIX = ".part"


@dataclass(frozen=True)
class FtpEndpoint:
    host: str
    port: int = 21
    username: str = "anonymous"
    password: str = field(default="", repr=False)
    passive: bool = True
    timeout: float = 60.0

    def connect(self):
        client = ftplib.FTP()
        client.connect(self.host, self.port, timeout=self.timeout)
        client.login(self.username, self.password)
        client.set_pasv(self.passive)
        return client


class FolderClient:
    """The subset of ``ftplib.FTP`` used for delivery, backed by a folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _local(self, remote: str) -> str:
        return self.root + "/" + posixpath.normpath("/" + remote).lstrip("/")

    def storbinary(self, cmd: str, fp, blocksize: int = 8192):
        verb, remote = cmd.split(" ", 1)
        if verb != "STOR":
            raise ftplib.error_perm(f"500 unsupported command {verb}")
        with open_output(self._local(remote)) as out:
            while True:
                chunk = fp.read(blocksize)
                if not chunk:
                    break
                out.write(chunk)
        return "226 Transfer complete"

    def rename(self, source: str, target: str):
        from .storage import open_fs

        fs, src = open_fs(self._local(source))
        _, dst = open_fs(self._local(target))
        fs.move(src, dst)
        return "250 Rename successful"

    def quit(self):
        return "221 Goodbye"


@dataclass(frozen=True)
class FolderEndpoint:
    root: str

    def connect(self):
        return FolderClient(self.root)


def _with_client(endpoint, each, columns: list[str]):
    """A task function that calls ``each(client, row)`` over one connection."""

    def run(batches):
        client = None
        try:
            for batch in batches:
                if batch.empty:
                    continue
                if client is None:
                    client = endpoint.connect()
                yield pd.DataFrame([each(client, row) for row in batch.itertuples(index=False)], columns=columns)
        finally:
            if client is not None:
                with contextlib.suppress(Exception):
                    client.quit()

    return run


def deliver_files(files: DataFrame, endpoint, remote_dir: str) -> DataFrame:
    """Upload every file of the manifest (``path``, ``file_name``); one receipt
    row per file.

    Files are streamed under temporary names of their own for each attempt, and
    renamed only after every upload has succeeded, so a failure leaves nothing
    under a final name.  Uploading happens now; evaluate the result once, since
    that renames.
    """

    def send(client, row):
        fs, source = open_fs(row.path)
        final = posixpath.join(remote_dir, row.file_name)
        temp = f"{final}.{uuid.uuid4().hex}{TEMP_SUFFIX}"
        with fs.open_input_stream(source) as data:
            client.storbinary(f"STOR {temp}", data)
        return final, temp, fs.get_file_info(source).size

    def rename(client, row):
        client.rename(row.temp, row.remote_path)
        return row.remote_path, row.bytes, "uploaded"

    spark, sent = files.sparkSession, new_work_dir(files.sparkSession, "uploads")
    schema = "remote_path string, temp string, bytes bigint"
    spread(files.select("path", "file_name")).mapInPandas(_with_client(endpoint, send, ["remote_path", "temp", "bytes"]), schema).write.parquet(sent)
    uploaded = spark.read.schema(schema).parquet(sent)
    return uploaded.mapInPandas(_with_client(endpoint, rename, ["remote_path", "bytes", "status"]), RECEIPT_SCHEMA)


def deliver_and_clean(
    spark: SparkSession,
    files: DataFrame,
    endpoint,
    remote_dir: str,
    receipts_path: str,
    staging: list[str],
) -> DataFrame:
    """Upload every file once, record the receipts, and only then remove the
    staging folders (which the caller's run created).  If any upload fails
    the job fails before anything is removed, so a rerun finds its files."""
    deliver_files(files, endpoint, remote_dir).write.mode("errorifexists").parquet(receipts_path)
    for path in staging:
        _delete(spark, path)
    return spark.read.parquet(receipts_path)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)
