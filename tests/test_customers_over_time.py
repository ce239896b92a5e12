"""Returns, segment moves, next orders and second purchases against plain loops over made-up lines."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketwise.operators import cleaning, cohorts, migration, rfm, settlement, trends
from tests.compare import assert_same_rows
from tests.edge_rows import edge_frame
from tests.shop import clean_shop


@pytest.fixture(scope="module")
def clean(spark):
    return clean_shop(spark, 1).cache()


@pytest.fixture(scope="module")
def dated(clean):
    return clean.filter(cleaning.valid_sale_condition() & F.col("invoice_date").isNotNull())


# ------------------------------------------------------------------- returns


def settled_by_unit(clean):
    """Each returned unit takes the latest purchased unit that is left."""
    purchases, returns = defaultdict(lambda: [0, Decimal(0)]), Counter()
    for r in clean.collect():
        if None in (r.customer_id, r.stock_code, r.invoice_datetime):
            continue
        key = (r.customer_id, r.stock_code, r.invoice, r.invoice_datetime)
        if r.is_valid_sales_row:
            purchases[key][0] += r.quantity
            purchases[key][1] += r.line_revenue
        elif (r.quantity or 0) < 0 or r.is_cancelled_invoice:
            returns[key] += abs(r.quantity or 0)
    left = {key: units for key, (units, _) in purchases.items()}
    by_time = lambda key: (key[3], key[2] is not None, (key[2] or "").encode())
    taken = Counter()
    for key in sorted(returns, key=by_time):
        for _ in range(returns[key]):
            open_ = [p for p in left if left[p] and p[:2] == key[:2] and p[3] <= key[3]]
            purchase = max(open_, key=by_time, default=None)
            if purchase:
                left[purchase] -= 1
            taken[key, purchase] += 1
    out = []
    for (key, purchase), units in taken.items():
        customer, code, invoice, at = key
        if purchase:
            total, revenue = purchases[purchase]
            out.append((customer, code, invoice, at, purchase[2], purchase[3], units, float(units * revenue / total), (at.date() - purchase[3].date()).days))
        else:
            out.append((customer, code, invoice, at, None, None, units, None, None))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_returns_take_the_latest_units(spark, seed):
    lines = clean_shop(spark, seed, lines=1500, codes=4)
    expected = settled_by_unit(lines)
    assert any(r[4] is None for r in expected)
    assert_same_rows(settlement.returns_to_purchases(lines).collect(), expected)


def test_returns_of_one_moment(spark):
    day = "5/1/24 9:00"
    line = lambda invoice, quantity, when=day: (invoice, "P", "THING", quantity, when, Decimal("2"), "7", "X")
    lines = edge_frame(spark, [line("2", 3), line("1", 3), line("C3", -4), line("4", 9, "5/2/24 9:00"), line("C5", -5, "5/3/24 8:00"), line("C0", -9, "4/1/24 8:00")])
    got = settlement.returns_to_purchases(cleaning.clean_lines(lines)).collect()
    assert sorted((r.return_invoice, r.purchase_invoice or "", r.units, r.days_to_return) for r in got) == [("C0", "", 9, None), ("C3", "1", 1, 0), ("C3", "2", 3, 0), ("C5", "4", 5, 1)]


# ----------------------------------------------------------------- segments


def test_segments_equal_those_of_each_month(dated):
    months = sorted({r[0] for r in dated.select("invoice_month").distinct().collect()})
    before, expected = {}, Counter()
    for month in months:
        now = {r.customer_id: r.customer_segment for r in rfm.rfm_customers(dated.filter(F.col("invoice_month") <= month)).collect()}
        expected.update((month, before.get(customer), segment) for customer, segment in now.items())
        before = now
    got = migration.segment_migration(dated).collect()
    assert {(r.invoice_month, r.previous_segment, r.customer_segment): r.customers for r in got} == dict(expected)


# -------------------------------------------------------------- next orders


# ---------------------------------------------------------- second purchases


def test_second_purchase_curve(dated):
    days = defaultdict(set)
    for r in dated.collect():
        days[r.customer_id].add(r.invoice_date)
    latest = max(max(d) for d in days.values())
    cohorts_ = defaultdict(list)
    for d in days.values():
        first, *rest = sorted(d)
        cohorts_[first.replace(day=1)].append(((rest[0] if rest else latest) - first, bool(rest)))
    expected = []
    for month, waits in cohorts_.items():
        waiting = Fraction(1)
        for wait in sorted({w for w, bought in waits if bought}):
            buyers, at_risk = sum(w == wait and b for w, b in waits), sum(w >= wait for w, _ in waits)
            waiting *= 1 - Fraction(buyers, at_risk)
            expected.append((month, wait.days, at_risk, buyers, float(1 - waiting)))
    assert_same_rows(cohorts.second_purchase_curve(dated).collect(), expected)


def test_share_stays_one_when_everybody_has_bought_again(spark):
    line = lambda customer, day: ("1", "P", "THING", 1, f"5/{day}/24 9:00", Decimal("2"), customer, "X")
    sales = cleaning.valid_sales(cleaning.clean_lines(edge_frame(spark, [line("a", 1), line("a", 1), line("a", 4), line("b", 2), line("b", 9)])))
    got = [tuple(r) for r in cohorts.second_purchase_curve(sales).orderBy("days_since_first").collect()]
    may = dt.date(2024, 5, 1)
    assert got == [(may, 3, 2, 1, 0.5), (may, 7, 1, 1, 1.0)]


# ---------------------------------------------------------- revenue changes


def half_up(x: Fraction) -> Decimal:
    hundredths = int(abs(x) * 100 + Fraction(1, 2))
    return Decimal(hundredths if x > 0 else -hundredths) / 100


def test_revenue_change_drivers(dated):
    sold = defaultdict(lambda: defaultdict(lambda: [0, Decimal(0)]))
    for r in dated.collect():
        sold[r.invoice_month][r.stock_code][0] += r.quantity
        sold[r.invoice_month][r.stock_code][1] += r.line_revenue
    expected = []
    for month, now in sold.items():
        before = sold.get((month - dt.timedelta(days=1)).replace(day=1))
        for code in before.keys() | now.keys() if before else ():
            (q0, r0), (q1, r1) = before.get(code, (0, Decimal(0))), now.get(code, (0, Decimal(0)))
            volume = half_up(Fraction(q1 - q0) * Fraction(r0) / q0) if q0 and q1 else Decimal(0)
            price = r1 - r0 - volume if q0 and q1 else Decimal(0)
            expected.append((month, code, float(r1 - r0), float(volume), float(price), 0.0 if q0 and q1 else float(r1 - r0)))
    assert expected
    got = trends.revenue_change_drivers(dated).collect()
    assert_same_rows(got, expected, rel=0)
