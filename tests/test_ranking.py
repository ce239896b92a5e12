"""The distributed ranking equals plain global windows, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketwise.operators.ranking import tile_of_position, with_global_position, with_running_sum


@pytest.fixture(scope="module")
def tied(spark):
    # Heavily tied values: 2,000 rows over 7 distinct values.
    rows = [(f"c{i:05d}", i % 7, float(i % 5)) for i in range(2000)]
    return spark.createDataFrame(rows, "id string, v int, w double")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_position_matches_row_number(spark, tied, parts):
    order = [F.col("v").desc(), F.col("id").asc()]
    got = with_global_position(tied, order, "pos", total_col="n", num_partitions=parts)
    want = tied.withColumn("rn", F.row_number().over(Window.orderBy(*order)) - 1)
    joined = got.join(want, "id")
    assert joined.filter(F.col("pos") != F.col("rn")).count() == 0
    assert joined.filter(F.col("n") != 2000).count() == 0


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_running_sum_matches_window(spark, tied, parts):
    order = [F.col("w").asc(), F.col("id").asc()]
    got = with_running_sum(tied, order, "w", "run", "pos", total_col="tot", num_partitions=parts)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = tied.withColumn("run2", F.sum("w").over(w))
    joined = got.join(want, "id")
    assert joined.filter(F.abs(F.col("run") - F.col("run2")) > 1e-9).count() == 0
    assert joined.select(F.max("tot")).first()[0] == tied.select(F.sum("w")).first()[0]


@pytest.mark.parametrize("n", [1, 3, 5, 7, 13, 101, 4338])
def test_tiles_match_ntile(spark, n):
    df = spark.range(n).withColumn("total", F.lit(n))
    got = df.select(
        tile_of_position(F.col("id"), F.col("total"), 5).alias("t"),
        F.ntile(5).over(Window.orderBy("id")).alias("nt"),
    )
    assert got.filter(F.col("t") != F.col("nt")).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_running_max_before_matches_window(spark, tied, parts):
    from basketwise.operators.ranking import with_running_max_before

    order = [F.col("v").asc(), F.col("id").asc()]
    got = with_running_max_before(tied.withColumn("x", F.col("w") * F.col("v")), order, "x", "m", parts)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = tied.withColumn("x", F.col("w") * F.col("v")).withColumn("m2", F.max("x").over(w))
    joined = got.join(want.select("id", "m2"), "id")
    assert joined.filter(~F.col("m").eqNullSafe(F.col("m2"))).count() == 0


def test_positions_are_whole_on_many_rows(spark):
    # A column that only one use needs must not change how rows are dealt out.
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000, numPartitions=8).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v"), "id", F.col("id").cast("string").alias("name"))
        order = [F.col("v").desc(), F.col("id").asc()]
        for ranked in (with_global_position(rows, order, "pos", num_partitions=16), with_running_sum(rows, order, "v", "run", "pos", num_partitions=16)):
            n = ranked.agg(F.count("name"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
            assert tuple(n) == (1_000_000, 1_000_000, 0, 999_999)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
