"""Parquet tables: reading the shop's tables and publishing versioned outputs.

A published table is a folder of versions. Each write goes to a new version
folder, and Spark's output committer marks a complete version with a
``_SUCCESS`` file. Readers take the newest complete version. A rerun or a
restart after a failed write therefore never shows duplicate or
half-written rows, and the previous version stays readable until the new
one is complete. Listing uses the Hadoop FileSystem of the session, so it
works on any storage Spark can write to.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVOICE_LINES = "invoice_lines"
INVOICE_FEED = "invoice_feed"
CSV_RECORDS = "csv_records"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_relation(spark: SparkSession, name: str, url: str | None = None, **jdbc_options) -> DataFrame:
    """A named table or view: from the session catalog, or over JDBC when ``url`` is given."""
    if url is None:
        return spark.table(name)
    from basketwise.sources.jdbc import read_jdbc

    return read_jdbc(spark, url, name, properties=jdbc_options or None)


def spread(df: DataFrame, partitions: int) -> DataFrame:
    """The rows of a scan dealt out to so many partitions; 0 leaves them as the files lie.

    A table stored as a few large row groups would otherwise run all its
    row-level cleaning in a few tasks. Rows are dealt by a hash of their
    position in the scan. Identical copies of a row therefore still
    land in different partitions, the hash reads no data column (so column
    pruning still reaches the scan), and a file split always yields its rows
    in the same order, so a retried task sends each row to the same place.
    """
    return df.repartition(partitions, F.xxhash64(F.monotonically_increasing_id())) if partitions else df


def new_version_name() -> str:
    """Sortable, unique version folder name."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return its path."""
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_signature(spark: SparkSession, path: str) -> str:
    """A key that changes whenever the table at ``path`` changes.

    For a file: its path, length and modification time. For a folder of
    files: the number of files, their total length and the latest
    modification time among them (file metadata only; no data is read).
    """
    fs, hpath = filesystem(spark, path)
    status = fs.getFileStatus(hpath)
    name = status.getPath().toString()
    if not status.isDirectory():
        return f"{name}|{status.getLen()}|{status.getModificationTime()}"
    files = fs.listFiles(hpath, True)
    count = total = latest = 0
    while files.hasNext():
        st = files.next()
        count += 1
        total += st.getLen()
        latest = max(latest, st.getModificationTime())
    return f"{name}|{count}|{total}|{latest}"


def source_identity(spark: SparkSession, path: str) -> str:
    """A key for what has been read of the table at ``path``.

    A folder gains files, so its path names it and what was read stays read. A
    single file can only be replaced, and is then another source.
    """
    fs, hpath = filesystem(spark, path)
    status = fs.getFileStatus(hpath)
    return status.getPath().toString() if status.isDirectory() else file_signature(spark, path)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a version folder that holds several tables as complete."""
    fs, _ = filesystem(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")).close()


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of all complete versions, oldest first."""
    base = table_dir.rstrip("/")
    fs, hpath = filesystem(spark, base)
    if not fs.exists(hpath):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [f"{base}/{n}" for n in names if n.startswith("v") and fs.exists(path(f"{base}/{n}/_SUCCESS"))]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version, or None when there is none."""
    return next(reversed(complete_versions(spark, table_dir)), None)


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read the newest finished version of a published table."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no finished version under {table_dir}")
    return spark.read.format(fmt).options(**options).load(path)
