"""The regular run on new deliveries: stored lines, clean layer and marts, switched at once.

Each run is one folder with the lines of the deliveries that it took in, the
clean table, every mart and what changed in them. It counts once it is marked
complete, which is the last thing a run does. Readers use the newest complete
run, so they never see marts of two runs. A run that was stopped is ignored, and
the next one starts from the last complete run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators.cleaning import clean_lines
from basketwise.operators.feed import merge_feed_deliveries, newer_deliveries
from basketwise.plans.marts import dashboard_marts
from basketwise.sources.tables import complete_versions, mark_complete, new_version_name

#: Marts of a run, and the views that they are published as.
MARTS = {
    "rfm_customers": "vw_dashboard1_rfm_customers",
    "rfm_segment_summary": "vw_dashboard1_rfm_segment_summary",
    "cohort_retention": "vw_dashboard2_cohort_retention",
    "retention_curve": "vw_dashboard2_retention_curve",
    "product_performance": "vw_dashboard3_product_performance",
    "monthly_revenue_returns": "vw_dashboard3_monthly_revenue_returns",
    "product_pairs": "vw_dashboard3_product_pairs",
    "product_pareto": "vw_dashboard3_product_pareto_top20",
    "product_return_risk": "vw_dashboard3_product_return_risk_top20",
    "kpi_summary": "vw_dashboard3_kpi_summary",
}


def table_changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """One row: row_count of ``new``, and the rows_added and rows_removed since ``old``.

    Rows pair off one to one if all columns are equal, NULL being equal to NULL.
    """
    rows = new.withColumn("_sign", F.lit(1))
    if old is not None:
        rows = rows.unionByName(old.withColumn("_sign", F.lit(-1)))
    per_row = rows.groupBy(*new.columns).agg(F.sum("_sign").alias("_more"), F.sum((F.col("_sign") > 0).cast("long")).alias("_rows"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return per_row.agg(
        total("_rows").alias("row_count"),
        total(F.greatest("_more", F.lit(0))).alias("rows_added"),
        total(F.greatest(-F.col("_more"), F.lit(0))).alias("rows_removed"),
    )


def runs(spark: SparkSession, workspace: str) -> list[str]:
    """Folders of the complete runs, oldest first."""
    return complete_versions(spark, f"{workspace}/runs")


def current_lines(spark: SparkSession, workspace: str) -> DataFrame:
    """The lines of each file's newest applied version."""
    return merge_feed_deliveries(spark.read.parquet(*[f"{run}/new_lines" for run in runs(spark, workspace)]))


def read_mart(spark: SparkSession, workspace: str, name: str) -> DataFrame:
    """A mart as the newest complete run left it."""
    return spark.read.parquet(f"{runs(spark, workspace)[-1]}/marts/{name}")


def refresh_marts_from_feed(spark: SparkSession, feed: DataFrame, workspace: str) -> DataFrame:
    """Take in the deliveries of ``feed`` that are new and bring every mart up to date.

    Returns (mart_name, row_count, rows_added, rows_removed) relative to the run
    before. If nothing is new, there is no run, and what the last one changed is
    returned again.
    """
    earlier = runs(spark, workspace)
    lines = [f"{run}/new_lines" for run in earlier]
    new = newer_deliveries(spark.read.parquet(*lines) if lines else None, feed)
    if earlier and new.isEmpty():
        return spark.read.parquet(f"{earlier[-1]}/changes")

    run = f"{workspace}/runs/{new_version_name()}"
    new.write.parquet(f"{run}/new_lines")
    clean_lines(merge_feed_deliveries(spark.read.parquet(*lines, f"{run}/new_lines"))).write.parquet(f"{run}/clean_lines")
    marts = dashboard_marts(spark.read.parquet(f"{run}/clean_lines"))
    changes = []
    for name, view in MARTS.items():
        marts[view].write.parquet(f"{run}/marts/{name}")
        before = spark.read.parquet(f"{earlier[-1]}/marts/{name}") if earlier else None
        changes.append(table_changes(before, spark.read.parquet(f"{run}/marts/{name}")).select(F.lit(name).alias("mart_name"), "*"))
    reduce(DataFrame.unionByName, changes).coalesce(1).write.parquet(f"{run}/changes")
    mark_complete(spark, run)
    return spark.read.parquet(f"{run}/changes")
