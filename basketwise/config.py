"""Session-level settings the jobs rely on: checkpoint and work folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.basketwise.workspace"
INPUT_PARTITIONS_CONF = "spark.basketwise.inputPartitions"


def input_partitions(spark: SparkSession) -> int:
    """Partitions that raw lines are dealt out to before they are cleaned.

    ``spark.basketwise.inputPartitions`` is for tables of a few large row
    groups. By default lines are cleaned as the files lie, without a shuffle.
    """
    return int(spark.conf.get(INPUT_PARTITIONS_CONF, "0"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    is always used when present. Only a local session without it gets a fresh
    folder of its own; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketwise-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def workspace_dir(spark: SparkSession) -> str:
    """Folder for tables and exports the jobs write.

    ``spark.basketwise.workspace`` wins; otherwise a folder beside the shared
    checkpoint folder is used.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return base.rsplit("/", 1)[0] + "/basketwise-workspace"


def checkpoint(df):
    """Cut lineage by writing ``df`` as a Parquet table in the shared checkpoint
    folder and reading it back.

    The input is computed once (``DataFrame.checkpoint`` computes it twice
    unless cached), the copy is reliable storage that survives executor loss,
    and the read-back has a fixed partitioning, so anything sampled from it
    (such as range bounds) is the same whenever a stage is recomputed.
    """
    path = _new_table_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_copy(df: DataFrame) -> Iterator[DataFrame]:
    """A copy of ``df`` as ``checkpoint`` makes it, removed when the ``with`` block ends.

    For large tables that only the next step reads.
    """
    spark = df.sparkSession
    path = _new_table_path(spark)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def _new_table_path(spark: SparkSession) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
