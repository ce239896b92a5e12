"""Streaming jobs over many micro-batches and across a restart equal the batch answers."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from basketwise.operators.cleaning import clean_lines
from basketwise.operators.trends import monthly_revenue_returns
from basketwise.schema import RAW_SCHEMA
from basketwise.streaming import feed as feed_jobs
from basketwise.streaming import lines as sl
from basketwise.streaming.ledger import stream_source
from tests.compare import assert_same_rows
from tests.reference_sql import compose, connect


def _split(src, out_dir, parts, sort_cols=None):
    table = pq.read_table(src)
    if sort_cols:
        table = table.sort_by([(c, "ascending") for c in sort_cols])
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def _feed_by_delivery(src, out_dir, parts):
    """Files of whole deliveries, in delivery order."""
    table = pq.read_table(src).sort_by([("delivered_at", "ascending"), ("delivery_id", "ascending"), ("line_no", "ascending")])
    ids = table.column("delivery_id").to_pylist()
    order = list(dict.fromkeys(ids))
    per = -(-len(order) // parts)
    groups = [set(order[i * per:(i + 1) * per]) for i in range(parts)]
    os.makedirs(out_dir, exist_ok=True)
    import pyarrow.compute as pc

    for i, g in enumerate(groups):
        mask = pc.is_in(table.column("delivery_id"), value_set=__import__("pyarrow").array(sorted(g)))
        pq.write_table(table.filter(mask), os.path.join(out_dir, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def sf(sf0001):
    return sf0001


def test_monthly_stream_many_batches_and_restart(spark, sf):
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(tmp, "landing")
    staged = os.path.join(tmp, "staged")
    _split(os.path.join(sf, "invoice_lines.parquet"), staged, 6)
    os.makedirs(landing)
    files = sorted(os.listdir(staged))
    state = os.path.join(tmp, "state")
    # First run sees half of the files, the restart sees the rest.
    for name in files[:3]:
        os.rename(os.path.join(staged, name), os.path.join(landing, name))
    sl.run_monthly_revenue_returns(stream_source(spark, landing, RAW_SCHEMA, 1), state)
    # What is published by then equals the batch answer over the lines seen so far.
    half = sorted(map(str, sl.monthly_revenue_returns_result(spark, state).collect()))
    seen = monthly_revenue_returns(clean_lines(spark.read.schema(RAW_SCHEMA).parquet(landing)))
    assert half == sorted(map(str, seen.collect()))
    for name in files[3:]:
        os.rename(os.path.join(staged, name), os.path.join(landing, name))
    sl.run_monthly_revenue_returns(stream_source(spark, landing, RAW_SCHEMA, 1), state)
    got = sl.monthly_revenue_returns_result(spark, state).collect()
    want = connect(sf).execute(compose("monthly_revenue_returns")).fetchall()
    assert_same_rows(got, want, label="stream monthly")
    sl.run_new_customers(stream_source(spark, landing, RAW_SCHEMA, 2), os.path.join(tmp, "nc"))
    got = sl.new_customers_result(spark, os.path.join(tmp, "nc")).collect()
    want = connect(sf).execute(compose("stream_new_customers_daily")).fetchall()
    assert_same_rows(got, want, label="stream new customers")


def sf_schema():
    return feed_jobs.FEED_SCHEMA


def sf_run(name):
    return getattr(feed_jobs, f"run_{name}"), getattr(feed_jobs, f"{name}_result")
