"""Delivery target tables.

:class:`JdbcTable` appends through Spark's JDBC writer (each task writes its
partition in batches), reads through the JDBC source (in parallel when a
numeric partition column and bounds are given) and runs one pre-load statement
on the driver's connection.

:class:`FolderTable` keeps a table as Parquet in a folder on shared storage.
It stands in for a database in dry runs and tests: appends add files, and of
pre-load statements it executes unconditional ``DELETE FROM`` and
``TRUNCATE TABLE`` on itself; other statements are checked with Spark's own
SQL parser, so invalid SQL fails exactly as a database would reject it.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class StatementError(RuntimeError):
    """A pre-load statement the target rejected."""


@dataclass(frozen=True)
class JdbcTable:
    url: str
    table: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    batch_size: int = 10_000
    write_partitions: int | None = None

    def _props(self) -> dict[str, str]:
        props = {"batchsize": str(self.batch_size)}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table when absent (never overwrite)."""
        if self.write_partitions:
            df = df.coalesce(self.write_partitions)
        df.write.jdbc(self.url, self.table, mode="append", properties=self._props())

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch (at least once: a replayed batch appends again)."""
        self.append(df)

    def load(self, df: DataFrame, load_id: str, pre_sql: str | None = None) -> None:
        """Append rows after a pre-load statement, both or neither.

        Tasks first write the rows to a table of this load.  Then one
        transaction runs the statement and moves the rows over, so a load that
        breaks off leaves the target as it was.  Without a statement the rows
        are appended directly.
        """
        if not pre_sql:
            return self.append(df)
        quote = df.sparkSession._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier
        own = f"{self.table}_load_{load_id}".replace("-", "_")
        df.write.jdbc(self.url, own, mode="overwrite", properties=self._props())
        columns = ", ".join(quote(c) for c in df.columns)
        move = f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {own}"
        try:
            self.run_statement(df.sparkSession, pre_sql, move)
        finally:
            self.run_statement(df.sparkSession, f"DROP TABLE {own}")

    def read(
        self,
        spark: SparkSession,
        partition_column: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for k, v in self._props().items():
            reader = reader.option(k, v)
        if partition_column:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower)
                .option("upperBound", upper)
                .option("numPartitions", partitions)
            )
        return reader.load()

    def query(self, spark: SparkSession, sql: str, partitions: int | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None) -> DataFrame:
        """Rows of a SELECT on the target.  With a numeric partition column and
        bounds it is read by ``partitions`` parallel range queries."""
        reader = spark.read.format("jdbc").option("url", self.url)
        for k, v in self._props().items():
            reader = reader.option(k, v)
        if partition_column:
            reader = (
                reader.option("dbtable", f"({sql}) q")
                .option("partitionColumn", partition_column)
                .option("lowerBound", lower)
                .option("upperBound", upper)
                .option("numPartitions", partitions)
            )
        else:
            reader = reader.option("query", sql)
        return reader.load()

    def run_statement(self, spark: SparkSession, *statements: str) -> None:
        """Run statements on the target from the driver, in one transaction;
        errors raise, and then none of them has an effect."""
        jvm = spark._jvm
        if self.driver:
            jvm.java.lang.Class.forName(self.driver)
        props = jvm.java.util.Properties()
        for k, v in self._props().items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.execute(sql)
                conn.commit()
            finally:
                stmt.close()
        except Exception as exc:
            conn.rollback()
            raise StatementError(str(exc)) from exc
        finally:
            conn.close()


def _parse(spark: SparkSession, sql: str):
    try:
        return spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except Exception as exc:
        raise StatementError(f"statement rejected: {exc}") from exc


_POINTER = "_CURRENT"


@dataclass(frozen=True)
class FolderTable:
    """A table in a folder.  Appends add files; :meth:`replace` writes a new
    version into a hidden folder and then swaps the ``_CURRENT`` pointer with
    one atomic rename, so readers see the old or the new table, never a mix,
    and a failed replace leaves the table as it was."""

    path: str
    name: str = "target"

    def _fs(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, spark: SparkSession) -> bool:
        p, fs = self._fs(spark, self.path)
        return fs.exists(p)

    def _current(self, spark: SparkSession) -> str | None:
        p, fs = self._fs(spark, f"{self.path}/{_POINTER}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def _data_path(self, spark: SparkSession) -> str:
        current = self._current(spark)
        return f"{self.path}/_versions/{current}" if current else self.path

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._data_path(df.sparkSession))

    def load(self, df: DataFrame, load_id: str, pre_sql: str | None = None) -> None:
        """Append rows after a pre-load statement, both or neither.  A statement
        that clears the table and the new rows take effect in one step, and a
        load that is repeated under its id replaces what it wrote before."""
        spark = df.sparkSession
        if pre_sql and self._clears(spark, pre_sql):
            version = f"load-{load_id}"
            if self.version(spark) != version:
                self.replace(df, version)
        else:
            df.write.mode("overwrite").parquet(f"{self._data_path(spark)}/load-{load_id}")

    def replace(self, df: DataFrame, version: str) -> None:
        """Make ``df`` the table's whole content atomically.  Earlier versions stay,
        for :meth:`use_version`."""
        df.write.mode("overwrite").parquet(f"{self.path}/_versions/{version}")
        self.use_version(df.sparkSession, version)

    def version(self, spark: SparkSession) -> str:
        """The version in use; empty if the table was never replaced."""
        return self._current(spark) or ""

    def use_version(self, spark: SparkSession, version: str) -> None:
        """Make an earlier version, as :meth:`version` gave it, the table's content."""
        jvm = spark._jvm
        tmp, fs = self._fs(spark, f"{self.path}/_{_POINTER}.{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(version.encode("utf-8")))
        finally:
            out.close()
        ptr, _ = self._fs(spark, f"{self.path}/{_POINTER}")
        ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(tmp.toUri(), spark._jsc.hadoopConfiguration())
        options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(tmp, ptr, options)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch under its own folder, replacing an earlier
        attempt of the same batch, so a replayed batch never doubles rows."""
        df.write.mode("overwrite").parquet(f"{self._data_path(df.sparkSession)}/batch-{batch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("recursiveFileLookup", "true").parquet(self._data_path(spark))

    def _names(self) -> set[str]:
        parts = self.name.lower().split(".")
        return {self.name.lower(), parts[-1]}

    def run_statement(self, spark: SparkSession, sql: str) -> None:
        if self._clears(spark, sql) and self.exists(spark):
            schema = self.read(spark).schema
            self.replace(spark.createDataFrame([], schema), f"v{time.time_ns()}")

    def _clears(self, spark: SparkSession, sql: str) -> bool:
        """Whether a statement empties this table; one that does nothing to it is
        accepted, any other refused."""
        plan = _parse(spark, sql)
        kind = plan.getClass().getSimpleName()
        if kind in ("DeleteFromTable", "TruncateTable"):
            ident = plan.table().multipartIdentifier().mkString(".")
            if ident.lower() not in self._names():
                raise StatementError(f"table {ident} does not exist")
            if kind == "DeleteFromTable" and plan.condition().sql().lower() != "true":
                raise StatementError("conditional DELETE is not supported by a folder table")
            return True
        if re.match(r"^\s*(select|with)\b", sql, re.IGNORECASE):
            return False
        raise StatementError(f"statement not supported by a folder table: {kind}")

    def query(self, spark: SparkSession, sql: str, view: str) -> DataFrame:
        """Run a SELECT over this table registered as temporary view ``view``."""
        self.read(spark).createOrReplaceTempView(view)
        return spark.sql(sql)

