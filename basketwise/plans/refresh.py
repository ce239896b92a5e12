"""Refreshing the layers: clean table, checks, marts and exports.

Every table is published as a new version (see ``sources.tables``), so a run
that stops part-way and is started again ends with the same outputs as one
uninterrupted run, and readers never see a half-written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketwise.operators import cleaning as cl
from basketwise.operators import quality as qa
from basketwise.plans.load import load_csv_records, reconcile
from basketwise.plans.marts import dashboard_marts, exports_of, register_views
from basketwise.sources.sinks import export_marts
from basketwise.sources.tables import mark_complete, new_version_name, write_version


@dataclass(frozen=True)
class CleanRefresh:
    clean_path: str
    unparseable_path: str


def refresh_clean_layer(raw: DataFrame, workspace: str) -> CleanRefresh:
    """Write the clean table and the quarantine of unreadable dates as new versions."""
    clean_path = write_version(cl.clean_lines(raw), f"{workspace}/clean_invoice_lines")
    bad_path = write_version(cl.unparseable_date_rows(raw), f"{workspace}/unparseable_date_rows")
    return CleanRefresh(clean_path, bad_path)


def write_quality_checks(clean: DataFrame, workspace: str) -> tuple[str, str]:
    """Write the one-row quality report and the country revenue check table."""
    report = write_version(qa.quality_report(clean), f"{workspace}/quality_report")
    sales = cl.valid_sales(clean)
    country = write_version(qa.revenue_by_country(sales), f"{workspace}/revenue_by_country")
    return report, country


def store_marts(spark: SparkSession, clean: DataFrame, workspace: str) -> dict[str, DataFrame]:
    """Compute each mart once, write it as a new version and return the stored tables."""
    stored = {}
    for name, mart in dashboard_marts(clean).items():
        if name.endswith("_corrected"):
            stored[name] = stored[name.removesuffix("_corrected")]
        else:
            stored[name] = spark.read.parquet(write_version(mart, f"{workspace}/marts/{name}"))
    return stored


def export_stored(spark: SparkSession, stored: dict[str, DataFrame], workspace: str) -> DataFrame:
    """Write the CSV exports of stored marts as one new set; return the export manifest.

    A set is marked complete only when all its files are written.
    ``latest_version`` of the exports folder therefore always names a whole set.
    """
    out_dir = f"{workspace}/exports/{new_version_name()}"
    manifest = export_marts(spark, exports_of(stored), out_dir)
    write_version(manifest, f"{workspace}/export_manifest")
    mark_complete(spark, out_dir)
    return manifest


def export_dashboard_marts(spark: SparkSession, clean: DataFrame, workspace: str) -> DataFrame:
    """Write each mart as Parquet and as its CSV export; return the export manifest."""
    return export_stored(spark, store_marts(spark, clean, workspace), workspace)


def refresh_all(spark: SparkSession, records: DataFrame, workspace: str) -> DataFrame:
    """Load CSV exports, rebuild every layer, run the checks, export every mart.

    Returns the export manifest. Steps: raw table from the CSV files
    (replacing it), reconciliation, clean table, quality report and country
    check, marts, named views over the stored tables, CSV exports.
    """
    load = load_csv_records(records, f"{workspace}/raw_invoice_lines", f"{workspace}/csv_rejects")
    raw = spark.read.parquet(load.raw_path)
    rejects = spark.read.parquet(load.rejects_path)
    write_version(reconcile(records, raw, rejects), f"{workspace}/load_reconciliation")
    refreshed = refresh_clean_layer(raw, workspace)
    clean = spark.read.parquet(refreshed.clean_path)
    write_quality_checks(clean, workspace)
    stored = store_marts(spark, clean, workspace)
    register_views({"raw_invoice_lines": raw, "clean_invoice_lines": clean, **stored})
    return export_stored(spark, stored, workspace)
