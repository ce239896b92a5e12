"""Global positions, equal-count tiles and running totals without one partition.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Here rows are range-partitioned on the full sort key (which must be a
total order, e.g. end in a unique id), numbered inside each partition, and
shifted by the row counts (and sums) of all earlier partitions. Those
per-partition figures form a table with one row per partition, the only thing
broadcast.

Range bounds are sampled, so two evaluations of one plan may deal the rows out
differently. The dealt rows are therefore written once, with their partition
and place, and everything else is computed from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.config import checkpoint

_PID = "_range_pid"
_LOCAL = "_range_local"

# monotonically_increasing_id keeps the row number within a partition in the
# lower 33 bits.
_ROW_BITS = 33


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    n = _partition_count(df, num_partitions)
    return checkpoint(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), _ROW_BITS))
    )


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in ``order`` (a total order).

    No window and no single-partition step: the position is the row's index in
    its range partition plus the row count of all earlier partitions.
    """
    ranged = _ranged(df, order, num_partitions)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _prefix(counts, "_n", "_offset", total_col)
    out = ranged.join(F.broadcast(offsets), _PID).withColumn(
        position_col, F.col("_offset") + F.col(_LOCAL)
    )
    return out.drop(_PID, _LOCAL, "_offset", "_n")


def _prefix(per_partition: DataFrame, value: str, out: str, total_col: str | None) -> DataFrame:
    """Exclusive prefix sum over the partition table (one row per range partition)."""
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    res = per_partition.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)))
    if total_col:
        res = res.withColumn(total_col, F.sum(value).over(Window.partitionBy()))
    return res


def with_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value_col: str,
    running_col: str,
    position_col: str = "position",
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add 0-based position, inclusive running sum of ``value_col`` and optional total.

    Inside each range partition the running sum is a window over that
    partition only; earlier partitions contribute one broadcast offset each.
    """
    ranged = _ranged(df, order, num_partitions)
    w_local = Window.partitionBy(_PID).orderBy(_LOCAL)
    local = ranged.withColumn("_local_pos", F.col(_LOCAL)).withColumn(
        "_local_sum",
        F.sum(value_col).over(w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    stats = ranged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value_col).alias("_s")
    )
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = (
        stats.withColumn("_pos_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        .withColumn("_sum_off", F.sum("_s").over(w))
    )
    if total_col:
        stats = stats.withColumn(total_col, F.sum("_s").over(Window.partitionBy()))
    out = (
        local.join(F.broadcast(stats), _PID)
        .withColumn(position_col, F.col("_pos_off") + F.col("_local_pos"))
        .withColumn(
            running_col,
            F.when(F.col("_sum_off").isNull(), F.col("_local_sum")).otherwise(
                F.col("_sum_off") + F.col("_local_sum")
            ),
        )
    )
    return out.drop(_PID, _LOCAL, "_local_pos", "_local_sum", "_n", "_s", "_pos_off", "_sum_off")


def tile_of_position(position: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile (1-based) of a 0-based position among ``total`` rows.

    With q, r = divmod(total, tiles) the first r tiles hold q + 1 rows and the
    rest q rows, the same split as SQL NTILE.
    """
    q = F.floor(total / F.lit(tiles)).cast("long")
    r = (total - q * F.lit(tiles)).cast("long")
    big = r * (q + F.lit(1))
    first = F.floor(position / (q + F.lit(1))).cast("long") + F.lit(1)
    rest = r + F.floor((position - big) / F.greatest(q, F.lit(1))).cast("long") + F.lit(1)
    return F.when(position < big, first).otherwise(rest).cast("int")


def with_running_max_before(
    df: DataFrame,
    order: Sequence[Column],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the greatest ``value_col`` over all rows strictly before each row.

    Same scheme as the running sum: a window inside each range partition, and
    the maximum of all earlier partitions from the one-row-per-partition table.
    NULL when no earlier row has a value.
    """
    ranged = _ranged(df, order, num_partitions)
    w_local = Window.partitionBy(_PID).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max(value_col).over(w_local))
    stats = ranged.groupBy(_PID).agg(F.max(value_col).alias("_m"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_prev_max", F.max("_m").over(w)).select(_PID, "_prev_max")
    return (
        local.join(F.broadcast(stats), _PID)
        .withColumn(out_col, F.greatest("_prev_max", "_local_max"))
        .drop(_PID, _LOCAL, "_local_max", "_prev_max")
    )
