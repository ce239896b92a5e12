"""CSV export format, and plans free of Python UDFs and full-data single-partition steps."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from basketwise import jobs
from basketwise.sources.sinks import Export, export_marts, write_csv, written_rows


def test_csv_quotes_only_when_needed(spark):
    out = tempfile.mkdtemp(prefix="export-")
    # Made-up rows: a comma, a quote, padded text and a NULL.
    df = spark.createDataFrame(
        [(1, "A, B", 'say "hi"', "  pad  ", None)],
        "n int, comma string, quote string, spaces string, missing string",
    )
    manifest = export_marts(spark, [Export("sample", df, ["n"])], out).collect()
    assert [(r.export_name, r.row_count, r.column_count) for r in manifest] == [("sample", 1, 5)]
    lines = open(os.path.join(out, "sample.csv"), encoding="utf-8").read().splitlines()
    assert lines == ["n,comma,quote,spaces,missing", '1,"A, B","say ""hi""",  pad  ,']


def test_every_export_is_one_file(spark):
    """Also an empty one and one of many partitions; a rerun replaces the file."""
    out = tempfile.mkdtemp(prefix="export-")
    many = spark.range(1000).repartition(7)
    for _ in range(2):
        manifest = export_marts(spark, [Export("many", many, ["id"]), Export("none", many.filter("false"))], out).collect()
        assert {r.export_name: r.row_count for r in manifest} == {"many": 1000, "none": 0}
    assert sorted(name for name in os.listdir(out) if not name.endswith(".crc")) == ["many.csv", "none.csv"]
    assert open(os.path.join(out, "many.csv")).read().split() == ["id", *map(str, range(1000))]
    assert open(os.path.join(out, "none.csv")).read() == "id\n"


def test_rows_of_a_file_are_counted_in_blocks(spark):
    """Also where quoted values hold line breaks and quotes, and a block begins within one."""
    out = tempfile.mkdtemp(prefix="export-")
    # Made-up notes.
    notes = ["plain", 'a "b"\nc, d', "\n\n\n", '"', "x\r\ny", None]
    df = spark.createDataFrame([(i, notes[i * i % 7 % 6] and notes[i * i % 7 % 6] * (i % 5 + 1)) for i in range(700)], "n int, note string")
    write_csv(df, f"{out}/notes.csv")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    tracker = spark.sparkContext.statusTracker()
    try:
        spark.conf.set(size, "500")
        spark.conf.set("spark.sql.files.openCostInBytes", "500")
        spark.sparkContext.setJobGroup("count-rows", "rows of a file")
        assert written_rows(spark, f"{out}/notes.csv") == 700
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("count-rows") for s in tracker.getJobInfo(job).stageIds]
        assert max(s.numTasks for s in stages if s) > 10
    finally:
        spark.conf.set(size, before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    [
        "rfm_segment_summary",
        "cohort_retention",
        "product_pareto",
        "kpi_summary",
        "product_pairs",
        "monthly_revenue_returns",
        "customer_return_summary",
        "pair_association_rules",
    ],
)
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_global_order_is_not_one_partition(spark, sf0001):
    """Revenue ranking deals the products out by ranges; no step has them all in one partition."""
    from basketwise.operators import products as pr
    from basketwise.operators import ranking

    share = pr.product_return_share(jobs.clean_layer(spark, sf0001), exact=True)
    dealt = ranking._ranged(share, [F.col("sales_revenue").desc(), F.col("stock_code")], 4)
    assert dealt.select("_range_pid").distinct().count() == 4
    plan = pr.revenue_ranking(share)._jdf.queryExecution().executedPlan().toString()
    # The one window over a single partition reads a row for each range, already summed up.
    assert plan.count("SinglePartition") <= plan.count("BroadcastExchange")
