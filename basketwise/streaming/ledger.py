"""Per-batch ledgers written by foreachBatch, and reading them back."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def stream_source(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """File stream over a landing folder (or a glob) of Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the file ``{name}.parquet``.

    File streams read folders or globs; a single-file table is addressed
    through a glob that matches only itself.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def write_batch(df: DataFrame, ledger_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own ledger partition (replays overwrite)."""
    df.write.mode("overwrite").parquet(f"{ledger_dir.rstrip('/')}/{BATCH}={batch_id}")


def run_available(
    stream: DataFrame,
    checkpoint_dir: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now, then stop; progress lives in the checkpoint."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ledger(spark: SparkSession, ledger_dir: str, schema: T.StructType) -> DataFrame:
    """All committed rows of a ledger, with their batch_id (empty when none yet)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.option("basePath", ledger_dir).schema(full).parquet(
            f"{ledger_dir.rstrip('/')}/{BATCH}=*"
        )
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def ledger_before(spark: SparkSession, ledger_dir: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Ledger rows written by batches before ``batch_id`` (empty when none)."""
    return read_ledger(spark, ledger_dir, schema).filter(F.col(BATCH) < batch_id)


def latest_per_key(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the row of the latest batch (update-mode outputs are running totals).

    Keys compare NULL-equal (window partitions group NULLs together).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return ledger.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", BATCH)
