"""Byte-level file access from inside Spark tasks.

Archiving and uploading read and write whole files from executors.  Paths may
be local, ``file:`` URIs or any scheme PyArrow's file systems support (HDFS,
S3, GCS), so the same code runs against a cluster's shared storage.
"""

from __future__ import annotations

from pyarrow import fs as pafs


def _normalise(uri: str) -> str:
    if uri.startswith("file:") and not uri.startswith("file://"):
        return "file://" + uri[len("file:"):]
    return uri


def open_fs(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(_normalise(uri))


def open_output(uri: str):
    fs, path = open_fs(uri)
    parent = path.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    return fs.open_output_stream(path)
