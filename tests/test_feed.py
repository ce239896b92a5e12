"""Feed versions on hand-built deliveries (made-up files and lines)."""

import datetime as dt
from decimal import Decimal

from basketwise.operators.feed import feed_version_diff, merge_feed_deliveries
from basketwise.streaming.feed import FEED_SCHEMA

T0 = dt.datetime(2024, 1, 2, 6, 0)


def _line(delivery, name, at, line_no, invoice, qty):
    return (delivery, name, at, line_no, invoice, "A", "MUG", qty, "1/1/24 9:00", Decimal("2"), "7", "X")


def _feed(spark):
    rows = [
        # a.csv: version 1, then an identical copy, then a correction.
        _line(1, "a.csv", T0, 1, "100", 1),
        _line(1, "a.csv", T0, 2, "100", 2),
        _line(2, "a.csv", T0 + dt.timedelta(days=1), 1, "100", 1),
        _line(2, "a.csv", T0 + dt.timedelta(days=1), 2, "100", 2),
        _line(3, "a.csv", T0 + dt.timedelta(days=2), 1, "100", 5),
        # b.csv: two versions delivered at the same moment; the greater id wins.
        _line(4, "b.csv", T0, 1, "200", 1),
        _line(5, "b.csv", T0, 1, "200", 9),
        _line(5, "b.csv", T0, 2, "200", 9),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_current_versions(spark):
    got = sorted((r.file_name, r.delivery_id, r.line_no) for r in merge_feed_deliveries(_feed(spark)).collect())
    assert got == [("a.csv", 3, 1), ("b.csv", 5, 1), ("b.csv", 5, 2)]


def test_version_diff(spark):
    got = {r.delivery_id: (r.previous_delivery_id, r.lines, r.lines_added, r.lines_removed)
           for r in feed_version_diff(_feed(spark)).collect()}
    assert got == {2: (1, 2, 0, 0), 3: (2, 1, 1, 2), 5: (4, 2, 2, 1)}
