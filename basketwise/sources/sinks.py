"""CSV exports of marts and the manifest of what was written."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.sources.tables import filesystem

# Writer options for dashboard CSVs: UTF-8, one header line, a value quoted
# only when it holds a comma, quote or line break (quotes doubled), spaces
# kept, NULL written as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True)
class Export:
    """A stored mart to export as one file, sorted by ``order_by`` if given."""

    name: str
    frame: DataFrame
    order_by: Sequence[str] = ()


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the one CSV file ``path``, replacing an earlier one.

    Dashboards open files, not folders, so one task writes all rows. It holds a
    few of them at a time; give it a stored table, so that nothing else runs in
    that task. The file appears under its name when it is complete.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    parts = f"{folder}/_{name}-{uuid.uuid4().hex}"
    df = df.coalesce(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    df.write.options(**CSV_OPTIONS).csv(parts)
    fs, made = filesystem(spark, parts)
    (part,) = [st.getPath() for st in fs.listStatus(made) if st.getPath().getName().startswith("part-")]
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(part, target, replace)
    fs.delete(made, True)


def written_rows(spark: SparkSession, path: str) -> int:
    """Data rows in a written export (read back, so the count is of the file).

    A line break ends a row if an even number of quotes stands before it. Each
    block of the file is read by a task of its own, which can't know whether it
    begins within quotes. The row ends are therefore counted for both cases, and
    a table with one row per block tells which of them holds.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), quotes.alias("quotes")
    )
    within = F.sum("quotes").over(Window.partitionBy("block").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)) % 2
    blocks = lines.withColumn("within", within).groupBy("block").agg(
        F.sum("quotes").alias("quotes"), F.sum("within").alias("odd"), F.sum(1 - F.col("within")).alias("even")
    )
    earlier = F.coalesce(F.sum("quotes").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = blocks.select(F.when(earlier % 2 == 0, F.col("even")).otherwise(F.col("odd")).alias("rows")).agg(F.sum("rows")).first()[0]
    return rows - 1


def export_marts(spark: SparkSession, exports: Sequence[Export], out_dir: str) -> DataFrame:
    """Write every export under ``out_dir`` and return the manifest
    (export_name, row_count, column_count)."""
    rows = []
    for exp in exports:
        path = f"{out_dir.rstrip('/')}/{exp.name}.csv"
        write_csv(exp.frame, path, exp.order_by)
        rows.append((exp.name, written_rows(spark, path), len(exp.frame.columns)))
    return spark.createDataFrame(rows, "export_name string, row_count bigint, column_count int")

