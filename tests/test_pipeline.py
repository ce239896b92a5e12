"""Publishing: versioned tables, reruns without duplicates, exports and the end-to-end refresh."""

import os
import tempfile

from pyspark.sql import functions as F

from basketwise.plans.refresh import refresh_all
from basketwise.sources.tables import latest_version, read_latest, write_version


def test_versions_replace_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="versions-")
    table = os.path.join(base, "t")
    assert latest_version(spark, table) is None
    df = spark.range(10)
    write_version(df, table)
    write_version(df, table)
    assert read_latest(spark, table).count() == 10
    # An unfinished version (no _SUCCESS marker) is never read.
    os.makedirs(os.path.join(table, "v99999999999999999999-unfinished"))
    assert read_latest(spark, table).count() == 10


def test_refresh_all_is_repeatable(spark, sf0001):
    workspace = tempfile.mkdtemp(prefix="pipeline-")
    records = spark.read.parquet(os.path.join(sf0001, "csv_records.parquet"))
    first = {r.export_name: (r.row_count, r.column_count) for r in refresh_all(spark, records, workspace).collect()}
    second = {r.export_name: (r.row_count, r.column_count) for r in refresh_all(spark, records, workspace).collect()}
    assert first == second and len(first) == 11
    raw = read_latest(spark, os.path.join(workspace, "raw_invoice_lines"))
    rec = read_latest(spark, os.path.join(workspace, "load_reconciliation")).first()
    assert rec.loaded_rows == raw.count()
    assert rec.source_rows == rec.loaded_rows + rec.rejected_rows
    clean = read_latest(spark, os.path.join(workspace, "clean_invoice_lines"))
    assert clean.count() == raw.count()
    report = read_latest(spark, os.path.join(workspace, "quality_report")).first()
    assert report.total_raw_rows == raw.count()
    kpi = read_latest(spark, os.path.join(workspace, "marts", "vw_dashboard3_kpi_summary"))
    assert kpi.count() == 1
    assert spark.table("vw_dashboard3_kpi_summary").count() == 1
    pareto = read_latest(spark, os.path.join(workspace, "marts", "vw_dashboard3_product_pareto_top20"))
    assert pareto.agg(F.max("pareto_rank")).first()[0] == first["vw_dashboard3_product_pareto_top20"][0]


def test_applying_deliveries_is_idempotent_and_order_free(spark, sf0001):
    from basketwise.config import checkpoint
    from basketwise.operators.feed import merge_feed_deliveries, newer_deliveries

    feed = spark.read.parquet(os.path.join(sf0001, "invoice_feed.parquet"))
    ids = sorted(r.delivery_id for r in feed.select("delivery_id").distinct().collect())
    early = feed.filter(F.col("delivery_id").isin(ids[len(ids) // 2:]))
    late = feed.filter(F.col("delivery_id").isin(ids[: len(ids) // 2]))
    # Newer half first, then the older half, then everything again; each
    # state is stored, as the table is between applications.
    state = checkpoint(newer_deliveries(None, early))
    state = state.unionByName(checkpoint(newer_deliveries(state, late)))
    assert newer_deliveries(state, feed).isEmpty()
    want = merge_feed_deliveries(feed)
    got = merge_feed_deliveries(state)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_new_delivery_writes_only_its_own_lines(spark, sf0001):
    from basketwise.operators.feed import newer_deliveries

    feed = spark.read.parquet(os.path.join(sf0001, "invoice_feed.parquet"))
    one = feed.orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc()).first()
    is_new = F.col("delivery_id") == one.delivery_id
    new = newer_deliveries(feed.filter(~is_new), feed)
    assert {r.delivery_id for r in new.select("delivery_id").distinct().collect()} == {one.delivery_id}
    assert new.count() == feed.filter(is_new).count()


def test_signature_of_a_table_folder_changes_with_its_files(spark):
    from basketwise.sources.tables import file_signature

    folder = tempfile.mkdtemp(prefix="sig-")
    spark.range(5).write.mode("overwrite").parquet(os.path.join(folder, "t"))
    first = file_signature(spark, os.path.join(folder, "t"))
    assert first == file_signature(spark, os.path.join(folder, "t"))
    spark.range(6).write.mode("append").parquet(os.path.join(folder, "t"))
    assert file_signature(spark, os.path.join(folder, "t")) != first
