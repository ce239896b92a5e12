"""Runnable jobs: each takes a SparkSession and the folder of the shop's
Parquet tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler calls. They only wire tables to the
operators; all logic lives in ``basketwise.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.config import checkpoint, input_partitions
from basketwise.operators import baskets as bk
from basketwise.operators import cleaning as cl
from basketwise.operators import cohorts as co
from basketwise.operators import products as pr
from basketwise.operators import quality as qa
from basketwise.operators import rfm
from basketwise.operators import trends as tr
from basketwise.sources.tables import INVOICE_LINES, read_table, spread


def _spread_lines(spark, data_dir):
    return spread(read_table(spark, data_dir, INVOICE_LINES), input_partitions(spark))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice-line table in its eight typed columns."""
    return cl.conform_raw(_spread_lines(spark, data_dir))


def clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published clean table for the raw lines in ``data_dir``.

    The clean layer is written once per version of the raw input (keyed by
    the input file's path, size and modification time) and every mart reads
    that table, so cleaning runs once per load rather than once per mart,
    and mart scans get column pruning and pushed-down filters on stored
    columns.
    """
    from basketwise.sources.tables import latest_version, write_version

    table_dir = _input_dir(spark, data_dir, INVOICE_LINES, "clean_invoice_lines")
    path = latest_version(spark, table_dir)
    if path is None:
        path = write_version(cl.clean_lines(_spread_lines(spark, data_dir)), table_dir)
    return spark.read.parquet(path)


def _keyed_dir(spark, key, name):
    import hashlib

    from basketwise.config import workspace_dir

    return f"{workspace_dir(spark)}/inputs/{hashlib.sha1(key.encode()).hexdigest()[:16]}/{name}"


def _input_dir(spark, data_dir, table, name):
    """Work folder for a result derived from one input table, keyed by the
    input file's path, size and modification time."""
    from basketwise.sources.tables import file_signature

    return _keyed_dir(spark, file_signature(spark, f"{data_dir.rstrip('/')}/{table}.parquet"), name)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.valid_sales(clean_layer(spark, data_dir))


# ---------------------------------------------------------------- clean layer


def normalize_text(spark, data_dir):
    """Raw lines with description and customer_id trimmed of spaces; empty results become NULL."""
    return cl.normalize_text(raw_lines(spark, data_dir))


def parse_invoice_time(spark, data_dir):
    """Each line's invoice time text with its parsed timestamp, day and first day of month."""
    return cl.parse_invoice_time(raw_lines(spark, data_dir)).select(
        "invoice_date_text", "invoice_datetime", "invoice_date", "invoice_month"
    )


def line_revenue(spark, data_dir):
    """Each raw line's signed, unrounded revenue, quantity times unit price."""
    return cl.line_revenue(raw_lines(spark, data_dir)).select(
        "invoice", "stock_code", "quantity", "price", "line_revenue"
    )


def quality_flags(spark, data_dir):
    """Each raw line with its four 0/1 problem flags."""
    return cl.quality_flags(raw_lines(spark, data_dir)).select(
        "invoice",
        "quantity",
        "price",
        "customer_id",
        "is_cancelled_invoice",
        "is_negative_quantity",
        "is_zero_or_negative_price",
        "is_missing_customer",
    )


def valid_sales(spark, data_dir):
    """Clean lines that count as valid sales."""
    return sales(spark, data_dir)


def return_lines(spark, data_dir):
    """Clean lines that count as returns or cancellations."""
    return cl.return_lines(clean_layer(spark, data_dir))


def unparseable_date_rows(spark, data_dir):
    """Quarantine of unreadable dates, written as its own table and returned."""
    from basketwise.sources.tables import write_version

    path = write_version(
        cl.unparseable_date_rows(raw_lines(spark, data_dir)),
        _input_dir(spark, data_dir, INVOICE_LINES, "unparseable_date_rows"),
    )
    return spark.read.parquet(path)


def duplicate_line_report(spark, data_dir):
    """Raw lines that occur more than once, with their number of copies."""
    return cl.duplicate_line_report(raw_lines(spark, data_dir))


def description_conflicts(spark, data_dir):
    """Stock codes sold or returned under several descriptions, per description."""
    return cl.description_conflicts(clean_layer(spark, data_dir))


# ------------------------------------------------------------------- checks


def raw_row_count(spark, data_dir):
    """Number of raw lines."""
    return qa.raw_row_count(raw_lines(spark, data_dir))


def row_status_profile(spark, data_dir):
    """Clean rows in total, valid, and under each quality flag."""
    return qa.row_status_profile(clean_layer(spark, data_dir))


def date_range(spark, data_dir):
    """First and last invoice day over all clean rows."""
    return qa.date_range(clean_layer(spark, data_dir))


def entity_counts(spark, data_dir):
    """Distinct customers, invoices, products and countries among valid sales."""
    return qa.entity_counts(sales(spark, data_dir))


def revenue_by_country(spark, data_dir):
    """Valid-sales revenue and orders per country, highest revenue first."""
    return qa.revenue_by_country(sales(spark, data_dir))


def quality_report(spark, data_dir):
    """Write the quality report and the country check table; return the report."""
    from basketwise.plans.refresh import write_quality_checks

    report_path, _ = write_quality_checks(
        clean_layer(spark, data_dir), _input_dir(spark, data_dir, INVOICE_LINES, "checks")
    )
    return spark.read.parquet(report_path)


# ---------------------------------------------------------------------- RFM


def snapshot_date(spark, data_dir):
    """The RFM analysis date: the latest valid sale day plus one."""
    return rfm.snapshot_date(sales(spark, data_dir))


def customer_metrics(spark, data_dir):
    """Per customer: last purchase day, invoices, gross revenue and recency."""
    return rfm.customer_metrics(sales(spark, data_dir))


def rfm_scores(spark, data_dir):
    """Per customer: recency, frequency and monetary scores 1-5 by equal-count tiles."""
    scored = rfm.rfm_scores(rfm.customer_metrics(sales(spark, data_dir), exact=True))
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        "recency_score",
        "frequency_score",
        "monetary_score",
    )


def rfm_customers(spark, data_dir):
    """Per customer: RFM metrics, scores, three-digit code and named segment."""
    return rfm.rfm_customers(sales(spark, data_dir))


def _segment_summary_exact(spark, data_dir):
    customers = rfm.rfm_customers(sales(spark, data_dir), exact=True)
    return rfm.rfm_segment_summary(customers, exact=True)


def rfm_segment_summary(spark, data_dir):
    """Per RFM segment: customers, revenue and mean recency, frequency and monetary value."""
    return _segment_summary_exact(spark, data_dir).withColumn(
        "total_revenue", F.col("total_revenue").cast("double")
    )


def segment_share(spark, data_dir):
    """Each RFM segment's share of customers and of revenue, in percent."""
    return rfm.segment_share(_segment_summary_exact(spark, data_dir))


def approx_rfm_scores(spark, data_dir):
    """RFM scores from approximate tile boundaries, in one pass without a global sort."""
    return rfm.approx_rfm_scores(rfm.customer_metrics(sales(spark, data_dir), exact=True))


def _segments(spark, data_dir):
    """customer_id -> customer_segment, checkpointed once for reuse."""
    seg = rfm.rfm_customers(sales(spark, data_dir)).select("customer_id", "customer_segment")
    return checkpoint(seg)


# ------------------------------------------------------------------ cohorts


def _active(spark, data_dir):
    return co.customer_active_months(sales(spark, data_dir))


def customer_active_months(spark, data_dir):
    """Distinct months in which each customer made a valid purchase."""
    return _active(spark, data_dir)


def customer_cohorts(spark, data_dir):
    """Each customer's acquisition cohort: the month of the first valid purchase."""
    return co.customer_cohorts(_active(spark, data_dir))


def cohort_activity(spark, data_dir):
    """Each customer's active months with cohort month and month number (1 = acquisition)."""
    return co.cohort_activity(_active(spark, data_dir))


def cohort_sizes(spark, data_dir):
    """Customers per acquisition cohort."""
    return co.cohort_sizes(co.customer_cohorts(_active(spark, data_dir)))


def cohort_retention(spark, data_dir):
    """Retention matrix: share of each cohort active in each month number."""
    return co.cohort_retention(co.cohort_activity(_active(spark, data_dir)))


def retention_curve(spark, data_dir):
    """Mean retention by month number across cohorts, with customer totals."""
    return co.retention_curve(cohort_retention(spark, data_dir))


def segment_cohort_retention(spark, data_dir):
    """Retention matrix split by each customer's RFM segment."""
    activity = co.cohort_activity(_active(spark, data_dir))
    return co.segment_cohort_retention(activity, _segments(spark, data_dir))


def cohort_revenue(spark, data_dir):
    """Revenue per cohort and month number, per cohort customer and cumulatively."""
    return co.cohort_revenue(sales(spark, data_dir))


def new_vs_returning_revenue(spark, data_dir):
    """Per month: customers and revenue of first-month versus returning buyers."""
    return co.new_vs_returning_revenue(sales(spark, data_dir))


# ------------------------------------------------------------------- trends


def monthly_revenue_returns(spark, data_dir):
    """Per invoice month: valid-sales revenue and orders, returned value and return orders."""
    return tr.monthly_revenue_returns(clean_layer(spark, data_dir))


def month_over_month_growth(spark, data_dir):
    """Monthly revenue next to the previous calendar month's, with growth in percent."""
    return tr.month_over_month_growth(tr.monthly_revenue_returns(clean_layer(spark, data_dir), exact=True))


def monthly_revenue_by_country(spark, data_dir):
    """Valid-sales revenue, orders and active customers per month and country."""
    return tr.monthly_revenue_by_country(sales(spark, data_dir))


def segment_monthly_revenue(spark, data_dir):
    """Valid-sales revenue, orders and active customers per RFM segment and month."""
    return tr.segment_monthly_revenue(sales(spark, data_dir), _segments(spark, data_dir))


def basket_size_profile(spark, data_dir):
    """Per month: baskets and their mean lines, distinct products and value, and the largest."""
    return tr.basket_size_profile(sales(spark, data_dir))


def basket_value_quantiles(spark, data_dir):
    """Per month: basket count and approximate median, p90 and p99 basket value."""
    return tr.basket_value_quantiles(sales(spark, data_dir))


def approx_monthly_active_customers(spark, data_dir):
    """Per month: estimated distinct customers and invoices."""
    return tr.approx_monthly_active_customers(sales(spark, data_dir))


def customer_return_summary(spark, data_dir):
    """Per customer: valid sales, returns and return share of units."""
    return tr.customer_return_summary(clean_layer(spark, data_dir))


# ----------------------------------------------------------------- products


def product_sales(spark, data_dir):
    """Per product code: description, units, revenue and orders from valid sales."""
    return pr.product_sales(sales(spark, data_dir))


def product_returns(spark, data_dir):
    """Per product code: units returned, net returned value and return orders."""
    return pr.product_returns(cl.return_lines(clean_layer(spark, data_dir)))


def product_return_share(spark, data_dir):
    """One row per validly sold product with its sales, returns and return share."""
    return pr.product_return_share(clean_layer(spark, data_dir))


def _share_exact(spark, data_dir):
    return pr.product_return_share(clean_layer(spark, data_dir), exact=True)


def product_performance(spark, data_dir):
    """Product mart by (code, description), sales groups joined to return groups on code."""
    return pr.product_performance(clean_layer(spark, data_dir))


def revenue_ranking(spark, data_dir):
    """Products ranked by revenue with running and grand totals."""
    return pr.revenue_ranking(_share_exact(spark, data_dir))


def product_labels(spark, data_dir):
    """Display labels 'rank. code - description' for every ranked product."""
    return pr.product_labels(_share_exact(spark, data_dir))


def product_pareto(spark, data_dir):
    """Top 20 products by revenue with their share and cumulative share of all revenue."""
    return pr.product_pareto(_share_exact(spark, data_dir))


def product_return_risk(spark, data_dir):
    """Top 20 established products by share of units returned."""
    return pr.product_return_risk(_share_exact(spark, data_dir))


def products_to_share(spark, data_dir):
    """Number of top products needed for 80 percent of product revenue."""
    return pr.products_to_share(pr.revenue_ranking(_share_exact(spark, data_dir), exact=True))


def top_n_revenue_share(spark, data_dir):
    """Share of product revenue earned by the top 20 products."""
    return pr.top_n_revenue_share(_share_exact(spark, data_dir))


def kpi_summary(spark, data_dir):
    """Headline KPI row for the product dashboard."""
    return pr.kpi_summary(clean_layer(spark, data_dir))


# ------------------------------------------------------------------ baskets


def basket_items(spark, data_dir):
    """Distinct items (code and description) of each valid-sales invoice."""
    return bk.basket_items(sales(spark, data_dir))


def pair_counts(spark, data_dir):
    """Invoices holding both items, for every pair of different products bought together."""
    return bk.pair_counts(bk.basket_items(sales(spark, data_dir)))


def product_pairs(spark, data_dir):
    """Most frequently co-bought product pairs, ranked with ties kept, up to rank 100."""
    return bk.product_pairs(bk.pair_counts(bk.items_of_top_pairs(bk.basket_items(sales(spark, data_dir)))))


def pair_association_rules(spark, data_dir):
    """Support, confidence and lift of both directions of often co-bought code pairs."""
    return bk.pair_association_rules(sales(spark, data_dir))


def frequent_itemsets(spark, data_dir):
    """All code sets bought together in at least 2 percent of invoices, with exact support."""
    return bk.frequent_itemsets(sales(spark, data_dir))


# --------------------------------------------------------------------- feed


def merge_feed_deliveries(spark, data_dir):
    """Apply the delivered files to the stored line table and return its current versions.

    Only deliveries that are newer than what is stored of their file are
    written, each application as one version folder that counts once it is
    complete. Readers take the newest delivery of each file.
    """
    from itertools import count

    from basketwise.operators import feed as fd
    from basketwise.sources.tables import INVOICE_FEED, complete_versions, write_version

    feed = read_table(spark, data_dir, INVOICE_FEED)
    for start in count():
        table_dir = f"{_state_dir(spark, data_dir, INVOICE_FEED, 'feed_lines')}/{start}"
        versions = complete_versions(spark, table_dir)
        stored = spark.read.parquet(*versions) if versions else None
        # If a stored delivery has gone from the feed, the lines are stored anew.
        if stored is None or stored.join(feed, ["file_name", "delivery_id"], "left_anti").isEmpty():
            break
    new = fd.newer_deliveries(stored, feed)
    if stored is None or not new.isEmpty():
        versions.append(write_version(new, table_dir))
    return fd.merge_feed_deliveries(spark.read.parquet(*versions))


def feed_version_diff(spark, data_dir):
    """Lines added and removed by each re-delivered feed file against its previous version."""
    from basketwise.operators import feed as fd
    from basketwise.sources.tables import INVOICE_FEED

    return fd.feed_version_diff(read_table(spark, data_dir, INVOICE_FEED))


def monthly_revenue_as_known(spark, data_dir):
    """Monthly sales as they were known after each day's deliveries, to explain earlier reports."""
    from basketwise.operators import feed as fd
    from basketwise.sources.tables import INVOICE_FEED

    feed = spread(read_table(spark, data_dir, INVOICE_FEED), input_partitions(spark))
    return fd.monthly_revenue_as_known(cl.clean_lines(feed, keep=("delivery_id", "file_name", "delivered_at")))


def refresh_marts_from_feed(spark, data_dir):
    """Bring the stored lines and all marts up to date with new deliveries; return what changed in each mart.

    Deliveries up to 31 days before the latest are taken in by a run of their own,
    so that the report shows what the last month's deliveries changed.
    """
    from basketwise.plans.feed_refresh import refresh_marts_from_feed as refresh
    from basketwise.sources.tables import INVOICE_FEED

    feed = read_table(spark, data_dir, INVOICE_FEED)
    day = F.col("delivered_at").cast("date")
    latest = feed.agg(F.max(day)).first()[0]
    old = F.datediff(F.lit(latest), day) > 30
    workspace = _state_dir(spark, data_dir, INVOICE_FEED, "marts")
    refresh(spark, feed.filter(old), workspace)
    return refresh(spark, feed.filter(~old), workspace)


# ------------------------------------------------------------------ loading


def _run_dir(spark, data_dir, name):
    """Workspace folder for a table derived from the tables in ``data_dir``."""
    import hashlib

    from basketwise.config import workspace_dir

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace_dir(spark)}/{tag}/{name}"


def load_retail_csv(spark, data_dir):
    """Load the CSV export lines into a new version of the raw table, with the
    rejected records and the load reconciliation beside it; return the raw rows."""
    from basketwise.plans.load import load_csv_records, reconcile
    from basketwise.sources.tables import CSV_RECORDS, write_version

    records = read_table(spark, data_dir, CSV_RECORDS)
    result = load_csv_records(
        records, _run_dir(spark, data_dir, "raw_invoice_lines"), _run_dir(spark, data_dir, "csv_rejects")
    )
    raw = spark.read.parquet(result.raw_path)
    write_version(
        reconcile(records, raw, spark.read.parquet(result.rejects_path)),
        _run_dir(spark, data_dir, "load_reconciliation"),
    )
    return raw


def reconcile_load(spark, data_dir):
    """Load the CSV exports and compare source records with loaded and rejected rows."""
    from basketwise.plans.load import load_csv_records, reconcile
    from basketwise.sources.tables import CSV_RECORDS

    records = read_table(spark, data_dir, CSV_RECORDS)
    result = load_csv_records(
        records, _run_dir(spark, data_dir, "raw_invoice_lines"), _run_dir(spark, data_dir, "csv_rejects")
    )
    return reconcile(records, spark.read.parquet(result.raw_path), spark.read.parquet(result.rejects_path))


# ---------------------------------------------------------------- streaming


def _state_dir(spark, data_dir, table, name):
    """State folder for a job that reads only what is new in one input table.

    A table that is a folder of files keeps its state when files arrive; a
    single file that was replaced starts fresh.
    """
    from basketwise.sources.tables import source_identity

    return _keyed_dir(spark, source_identity(spark, f"{data_dir.rstrip('/')}/{table}.parquet"), f"state_{name}")


def stream_monthly_revenue_returns(spark, data_dir):
    """Monthly sales and returns kept current from a stream of invoice lines."""
    from basketwise.schema import RAW_SCHEMA
    from basketwise.streaming import lines as sl
    from basketwise.streaming.ledger import stream_source, table_glob

    state = _state_dir(spark, data_dir, INVOICE_LINES, "monthly_revenue_returns")
    sl.run_monthly_revenue_returns(stream_source(spark, table_glob(data_dir, INVOICE_LINES), RAW_SCHEMA), state)
    return sl.monthly_revenue_returns_result(spark, state)


def stream_new_customers_daily(spark, data_dir):
    """New customers per first-purchase day from a stream of invoice lines."""
    from basketwise.schema import RAW_SCHEMA
    from basketwise.streaming import lines as sl
    from basketwise.streaming.ledger import stream_source, table_glob

    state = _state_dir(spark, data_dir, INVOICE_LINES, "new_customers_daily")
    sl.run_new_customers(stream_source(spark, table_glob(data_dir, INVOICE_LINES), RAW_SCHEMA), state)
    return sl.new_customers_result(spark, state)


def stream_feed_to_raw(spark, data_dir):
    """Current-version line table kept up to date from the stream of feed deliveries."""
    from basketwise.sources.tables import INVOICE_FEED
    from basketwise.streaming import feed as sf
    from basketwise.streaming.ledger import stream_source, table_glob

    state = _state_dir(spark, data_dir, INVOICE_FEED, "feed_to_raw")
    sf.run_feed_to_raw(stream_source(spark, table_glob(data_dir, INVOICE_FEED), sf.FEED_SCHEMA), state)
    return sf.feed_to_raw_result(spark, state)


def stream_delivery_quality(spark, data_dir):
    """Row, validity, flag and unreadable-date counts of each arriving delivery."""
    from basketwise.sources.tables import INVOICE_FEED
    from basketwise.streaming import feed as sf
    from basketwise.streaming.ledger import stream_source, table_glob

    state = _state_dir(spark, data_dir, INVOICE_FEED, "delivery_quality")
    sf.run_delivery_quality(stream_source(spark, table_glob(data_dir, INVOICE_FEED), sf.FEED_SCHEMA), state)
    return sf.delivery_quality_result(spark, state)


def stream_daily_sales_with_cutoff(spark, data_dir):
    """Daily valid-sales totals from the feed stream, dropping lines over 3 days late."""
    from basketwise.sources.tables import INVOICE_FEED
    from basketwise.streaming import feed as sf
    from basketwise.streaming.ledger import stream_source, table_glob

    state = _state_dir(spark, data_dir, INVOICE_FEED, "daily_sales_with_cutoff")
    sf.run_daily_sales_with_cutoff(stream_source(spark, table_glob(data_dir, INVOICE_FEED), sf.FEED_SCHEMA), state)
    return sf.daily_sales_with_cutoff_result(spark, state)


# -------------------------------------------------------------------- graph


def copurchase_components(spark, data_dir):
    """Clusters of products linked by at least 20 shared invoices."""
    from basketwise.operators import graph

    return graph.copurchase_components(sales(spark, data_dir))


def product_copurchase_rank(spark, data_dir):
    """PageRank of each product in the invoice-weighted co-purchase graph."""
    from basketwise.operators import graph

    return graph.product_copurchase_rank(sales(spark, data_dir))


# ------------------------------------------------------------------ learned


def customer_kmeans_segments(spark, data_dir):
    """K-means clusters of customers on scaled recency, frequency and monetary value."""
    from basketwise.operators import learning

    return learning.customer_kmeans_segments(sales(spark, data_dir))


def churn_scores(spark, data_dir):
    """Held-out churn probability for customers active before the last 90 days."""
    from basketwise.operators import learning

    return learning.churn_scores(sales(spark, data_dir))


def product_recommendations(spark, data_dir):
    """Top 10 products per customer from implicit-feedback ALS."""
    from basketwise.operators import learning

    return learning.product_recommendations(sales(spark, data_dir))


def product_categories(spark, data_dir):
    """Categories of products, learned from the words of their descriptions."""
    from basketwise.operators import categories

    return categories.product_categories(pr.product_sales(sales(spark, data_dir)))


def demand_forecast(spark, data_dir):
    """Weekly units of each product for the next four weeks, and the same forecast for the last four."""
    from basketwise.operators import forecast

    return forecast.demand_forecast(sales(spark, data_dir))


# ------------------------------------------------------- customers over time


def returns_to_purchases(spark, data_dir):
    """The purchases that each customer's returns reverse, latest first."""
    from basketwise.operators import settlement

    return settlement.returns_to_purchases(clean_layer(spark, data_dir))


def segment_migration(spark, data_dir):
    """Customers who moved from one RFM segment to another, by month."""
    from basketwise.operators import migration

    return migration.segment_migration(sales(spark, data_dir))


def next_order_products(spark, data_dir):
    """Products that customers buy in the order after one with a given product."""
    from basketwise.operators import next_orders

    return next_orders.next_order_products(clean_layer(spark, data_dir).filter(cl.valid_sale_condition()))


def second_purchase_curve(spark, data_dir):
    """Share of each monthly cohort that has bought again, by days since the first purchase."""
    return co.second_purchase_curve(sales(spark, data_dir))


def revenue_change_drivers(spark, data_dir):
    """Each product's monthly change in revenue, split into units, prices and range."""
    return tr.revenue_change_drivers(sales(spark, data_dir))


def first_purchase_loyalty(spark, data_dir):
    """Products in first purchases, by how many of their buyers return within 30 days."""
    from basketwise.operators import loyalty

    return loyalty.first_purchase_loyalty(sales(spark, data_dir))


def campaign_groups(spark, data_dir):
    """Each RFM segment split into a campaign and a comparable control group."""
    from basketwise.operators import similar

    return similar.campaign_groups(rfm_customers(spark, data_dir))


def anonymous_customer_groups(spark, data_dir):
    """Averages of 10 or more similar customers; publishes them without customers and returns them with."""
    from basketwise.operators import similar
    from basketwise.sources.tables import write_version

    groups = checkpoint(similar.anonymous_customer_groups(rfm_customers(spark, data_dir)))
    write_version(similar.published_groups(groups), _input_dir(spark, data_dir, INVOICE_LINES, "published_customer_groups"))
    return groups


# ----------------------------------------------------------- refresh, export


def refresh_clean_layer(spark, data_dir):
    """Rebuild the clean table the marts read (a new version) and the date quarantine."""
    from basketwise.sources.tables import write_version

    clean_path = write_version(
        cl.clean_lines(raw_lines(spark, data_dir)), _input_dir(spark, data_dir, INVOICE_LINES, "clean_invoice_lines")
    )
    # The quarantine is a filter, so it reads the table as it lies.
    write_version(
        cl.unparseable_date_rows(cl.conform_raw(read_table(spark, data_dir, INVOICE_LINES))),
        _input_dir(spark, data_dir, INVOICE_LINES, "unparseable_date_rows"),
    )
    return spark.read.parquet(clean_path)


def export_dashboard_marts(spark, data_dir):
    """Write every dashboard mart as Parquet and CSV; return the export manifest."""
    from basketwise.plans.refresh import export_dashboard_marts as export

    return export(spark, clean_layer(spark, data_dir), _run_dir(spark, data_dir, "layers"))


def refresh_all(spark, data_dir):
    """Load the CSV exports and rebuild every layer, check and export; return the manifest."""
    from basketwise.plans.refresh import refresh_all as run
    from basketwise.sources.tables import CSV_RECORDS

    return run(spark, read_table(spark, data_dir, CSV_RECORDS), _run_dir(spark, data_dir, "pipeline"))
