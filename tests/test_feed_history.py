"""What reports showed on earlier days, and runs on new deliveries, on made-up files."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketwise import jobs
from basketwise.operators.cleaning import clean_lines
from basketwise.operators.feed import merge_feed_deliveries, monthly_revenue_as_known
from basketwise.plans import feed_refresh
from basketwise.plans.marts import dashboard_marts
from basketwise.sources.tables import INVOICE_FEED
from basketwise.streaming.feed import FEED_SCHEMA
from tests.compare import assert_same_rows
from tests.shop import made_up_lines

DELIVERY = ("delivery_id", "file_name", "delivered_at")


@pytest.fixture(scope="module")
def feed(spark):
    """Files of twenty lines; some come again later, on the same day or twice, with lines changed."""
    r = random.Random(3)
    lines, rows, delivery = made_up_lines(8, lines=1200), [], 0
    for file in range(len(lines) // 20):
        at = dt.datetime(2024, 5, 1) + dt.timedelta(hours=30 * file)
        of_file = lines[file * 20 : file * 20 + 20]
        for _ in range(r.choice([1, 1, 2, 3])):
            delivery += 1
            rows += [(delivery, f"f{file}", at, i, *line) for i, line in enumerate(of_file)]
            of_file = [line for line in of_file if r.random() < 0.8] + [("late", "P1", "THING", 2, "5/1/24 9:00", Decimal("3"), "7", "X")]
            at += dt.timedelta(hours=r.choice([0, 2, 40, 100]))
    return spark.createDataFrame(rows, FEED_SCHEMA).cache()


def test_revenue_as_known(feed):
    clean = clean_lines(feed, keep=DELIVERY)
    by_delivery = defaultdict(list)
    for r in clean.collect():
        by_delivery[r.file_name, r.delivered_at, r.delivery_id].append(r)
    expected = []
    for day in sorted({at.date() for _, at, _ in by_delivery}):
        newest = {}
        for file, at, delivery in by_delivery:
            if at.date() <= day:
                newest[file] = max(newest.get(file, (at, delivery)), (at, delivery))
        months = defaultdict(lambda: [Decimal(0), set()])
        for file, version in newest.items():
            for r in by_delivery[file, *version]:
                if r.is_valid_sales_row:
                    months[r.invoice_month][0] += r.line_revenue
                    months[r.invoice_month][1].add(r.invoice)
        expected += [(day, month, float(revenue), len(orders)) for month, (revenue, orders) in months.items()]
    assert_same_rows(monthly_revenue_as_known(clean).collect(), expected)
    assert monthly_revenue_as_known(clean.filter("false")).count() == 0


def test_table_changes(spark):
    # Equal rows pair off one to one, also those with nulls.
    old = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "n int, s string")
    new = spark.createDataFrame([(1, None), (2, "b"), (2, "b"), (3, None)], "n int, s string")
    assert tuple(feed_refresh.table_changes(old, new).first()) == (4, 2, 2)
    assert tuple(feed_refresh.table_changes(None, new).first()) == (4, 4, 0)
    assert tuple(feed_refresh.table_changes(old, new.filter("false")).first()) == (0, 0, 4)


def test_runs_on_new_deliveries(spark, feed, tmp_path, monkeypatch):
    work = str(tmp_path / "work")
    early = feed.filter("delivery_id <= 40")
    feed_refresh.refresh_marts_from_feed(spark, early, work)
    first = {name: feed_refresh.read_mart(spark, work, name) for name in feed_refresh.MARTS}

    # A run that stops before its last step leaves everything as it was.
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(feed_refresh, "mark_complete", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        feed_refresh.refresh_marts_from_feed(spark, feed, work)
    assert len(feed_refresh.runs(spark, work)) == 1

    changes = {r.mart_name: r for r in feed_refresh.refresh_marts_from_feed(spark, feed, work).collect()}
    current = feed_refresh.current_lines(spark, work)
    assert sorted(current.collect(), key=repr) == sorted(merge_feed_deliveries(feed).collect(), key=repr)
    taken_in = spark.read.parquet(f"{feed_refresh.runs(spark, work)[-1]}/new_lines")
    assert taken_in.filter("delivery_id <= 40").isEmpty()

    marts = dashboard_marts(clean_lines(merge_feed_deliveries(feed)).cache())
    for name, view in feed_refresh.MARTS.items():
        mart = feed_refresh.read_mart(spark, work, name)
        assert_same_rows(mart.collect(), marts[view].collect(), label=name)
        r = changes[name]
        assert r.row_count == mart.count()
        assert r.row_count - r.rows_added + r.rows_removed == first[name].count()
        assert r.rows_added == mart.exceptAll(first[name]).count()

    # Applying deliveries again changes nothing.
    again = feed_refresh.refresh_marts_from_feed(spark, early, work)
    assert {r.mart_name: r for r in again.collect()} == changes
    assert len(feed_refresh.runs(spark, work)) == 2


def test_marts_share_what_they_are_made_from(feed):
    """Customer scores and product shares are computed when the marts are built, not again by each mart."""
    clean = clean_lines(merge_feed_deliveries(feed))
    marts = dashboard_marts(clean)
    for name in ("rfm_customers", "rfm_segment_summary", "retention_curve", "product_return_risk"):
        plan = marts[feed_refresh.MARTS[name]]._jdf.queryExecution().optimizedPlan().toString()
        assert "invoice_date" not in plan and "quantity" not in plan.replace("sales_quantity", "").replace("returned_quantity", ""), name


def test_registered_jobs_read_only_new_deliveries(spark, feed, tmp_path, monkeypatch):
    """A delivery arrives between two runs of the same job."""
    table = tmp_path / "data" / f"{INVOICE_FEED}.parquet"
    monkeypatch.setattr("basketwise.config.workspace_dir", lambda _: str(tmp_path / "work"))
    stream = jobs.stream_feed_to_raw
    plain = lambda df: sorted(df.collect(), key=repr)

    feed.filter("delivery_id <= 50").coalesce(1).write.parquet(str(table))
    for job in (jobs.merge_feed_deliveries, stream):
        assert plain(job(spark, str(tmp_path / "data"))) == plain(merge_feed_deliveries(feed.filter("delivery_id <= 50")))
    feed.filter("delivery_id > 50").coalesce(1).write.mode("append").parquet(str(table))
    for job in (jobs.merge_feed_deliveries, stream):
        assert plain(job(spark, str(tmp_path / "data"))) == plain(merge_feed_deliveries(feed))

    versions = sorted((tmp_path / "work").glob("inputs/*/state_feed_lines/0/v*"))
    assert len(versions) == 2
    assert spark.read.parquet(str(versions[1])).filter("delivery_id <= 50").isEmpty()
    batches = sorted((tmp_path / "work").glob("inputs/*/state_feed_to_raw/current/batch_id=*"))
    assert len(batches) == 2
    assert spark.read.parquet(str(batches[1])).filter("delivery_id <= 50").isEmpty()


def test_deliveries_that_left_the_feed(spark, feed, tmp_path, monkeypatch):
    table = tmp_path / "data" / f"{INVOICE_FEED}.parquet"
    monkeypatch.setattr("basketwise.config.workspace_dir", lambda _: str(tmp_path / "work"))
    feed.filter("delivery_id <= 20").write.parquet(str(table))
    jobs.merge_feed_deliveries(spark, str(tmp_path / "data"))
    feed.filter("delivery_id BETWEEN 10 AND 30").write.mode("overwrite").parquet(str(table))
    got = jobs.merge_feed_deliveries(spark, str(tmp_path / "data"))
    assert got.agg(F.min("delivery_id")).first()[0] >= 10
