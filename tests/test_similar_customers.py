"""Campaign halves, anonymous groups and first purchases, on made-up customers and against plain loops."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from basketwise.operators import cleaning, loyalty, similar
from tests.compare import assert_same_rows
from tests.shop import clean_shop

FIGURES = ("recency_days", "frequency", "monetary")


@pytest.fixture(scope="module")
def customers(spark):
    r = random.Random(3)
    sizes = {"Champions": 901, "At Risk": 300, "Lost": 9, "New Customers": 1}
    orders = {s: [int(r.paretovariate(1)) for _ in range(n)] for s, n in sizes.items()}
    # Who orders more often spends more, as in any shop.
    rows = [(f"{s}{i}", s, r.randint(1, 400), k, k * r.lognormvariate(5, 0.6)) for s, often in orders.items() for i, k in enumerate(often)]
    rows += [("undated", "At Risk", None, 1, 5.0)]
    return spark.createDataFrame(rows, "customer_id string, customer_segment string, recency_days int, frequency bigint, monetary double").cache()


@pytest.mark.parametrize("cell", [100, similar.CELL_ROWS])
def test_campaign_halves_are_alike(customers, monkeypatch, cell):
    monkeypatch.setattr(similar, "CELL_ROWS", cell)
    groups = similar.campaign_groups(customers)
    got = {r.customer_id: r.campaign_group for r in groups.collect()}
    assert got == {r.customer_id: r.campaign_group for r in similar.campaign_groups(customers.repartition(5, "monetary")).collect()}
    segments = defaultdict(list)
    for row in customers.collect():
        segments[row.customer_segment].append(row)
    assert len(got) == sum(map(len, segments.values()))
    for rows in segments.values():
        halves = [[r for r in rows if got[r.customer_id] == name] for name in ("campaign", "control")]
        assert abs(len(halves[0]) - len(halves[1])) <= 1
        if len(rows) >= 100:
            for figure in FIGURES:
                logs = [[math.log(r[figure]) for r in half if r[figure]] for half in halves]
                assert abs(fmean(logs[0]) - fmean(logs[1])) <= 2 / math.sqrt(len(rows)) * pstdev(logs[0] + logs[1])


@pytest.mark.parametrize("cell", [100, similar.CELL_ROWS])
def test_groups_hide_single_customers(customers, monkeypatch, cell):
    monkeypatch.setattr(similar, "CELL_ROWS", cell)
    got = similar.anonymous_customer_groups(customers).collect()
    source = {r.customer_id: r for r in customers.collect()}
    groups = defaultdict(list)
    for row in got:
        groups[row.customer_segment, row.group_id].append(row)
    assert {r.customer_segment for r in got} == {"Champions", "At Risk"} and len(got) == 1201
    for rows in groups.values():
        assert 10 <= len(rows) <= 19 and {r.group_customers for r in rows} == {len(rows)}
        for figure in FIGURES:
            assert rows[0][f"mean_{figure}"] == pytest.approx(fmean(source[r.customer_id][figure] for r in rows))
    for figure in FIGURES:
        log = lambda row: math.log(source[row.customer_id][figure])
        within = sum(len(rows) * pstdev(map(log, rows)) ** 2 for rows in groups.values())
        assert within <= 0.1 * len(got) * pstdev(map(log, got)) ** 2
    table = similar.published_groups(similar.anonymous_customer_groups(customers))
    assert "customer_id" not in table.columns and table.count() == len(groups)


def test_no_customers(customers):
    nobody = customers.limit(0)
    assert similar.campaign_groups(nobody).count() == similar.anonymous_customer_groups(nobody).count() == 0


def test_first_purchases_against_loops(spark):
    sales = clean_shop(spark, 5, lines=1500, customers=150).filter(cleaning.valid_sale_condition())
    days = defaultdict(lambda: defaultdict(list))
    for r in sales.filter(F.col("invoice_date").isNotNull()).collect():
        days[r.customer_id][r.invoice_date].append(r)
    latest = max(day for by_day in days.values() for day in by_day)
    months, products = defaultdict(list), defaultdict(list)
    for by_day in days.values():
        first = min(by_day)
        if first > latest - dt.timedelta(30):
            continue
        later = [r for day, rows in by_day.items() if 1 <= (day - first).days <= 30 for r in rows]
        months[first.year, first.month].append(bool(later))
        for code in {r.stock_code for r in by_day[first]} - {None}:
            products[code].append((first, bool(later), float(sum(r.line_revenue for r in later))))
    expected = []
    for code, buyers in products.items():
        chance = sum(fmean(months[first.year, first.month]) for first, _, _ in buyers)
        returned = sum(back for _, back, _ in buyers)
        expected.append((code, len(buyers), returned, sum(spent for *_, spent in buyers), chance, returned / chance if chance else None))
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)
    assert_same_rows(loyalty.first_purchase_loyalty(sales).collect(), expected)
