"""Relational database tables over JDBC: batched replace, and parallel reads.

Writing empties the existing table (keeping its definition) and inserts in
batches from every partition; reading splits the table into slices on a
numeric column so that executors read in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 5000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    num_partitions: int | None = None,
) -> None:
    """Replace the contents of ``table`` with ``df``.

    ``truncate`` keeps an existing table's definition; a missing table is
    created. Rows are inserted in batches of ``batch_size`` per connection.
    """
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in parallel slices of ``partition_column`` (numeric).

    Bounds come from a MIN/MAX query. Spark's first slice also takes rows
    whose slicing value is NULL, so no row is lost or read twice.
    """
    options = {**(properties or {}), "url": url}
    load = lambda **more: spark.read.format("jdbc").options(**options, **more).load()
    if not partition_column:
        return load(dbtable=table)
    lo, hi = load(query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}").first()
    if lo is None:
        return load(dbtable=table)
    return load(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=str(lo),
        upperBound=str(int(hi) + 1),
        numPartitions=str(num_partitions),
    )


def publish_tables(tables: Mapping[str, DataFrame], url: str, properties=None) -> DataFrame:
    """Replace each database table with its DataFrame; report rows read back."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        write_jdbc(df, url, name, properties)
        back = read_jdbc(spark, url, name, properties=properties)
        rows.append((name, back.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint").select(
        "table_name", F.col("row_count").cast("long")
    )
