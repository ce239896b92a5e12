"""Learned categories and forecasts: their rules on made-up products, their quality on the sample tables."""

import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketwise import jobs
from basketwise.operators import categories, forecast
from basketwise.operators.cleaning import valid_sales
from tests.shop import clean_shop


def words(text):
    return frozenset(w.lower() for w in re.findall(r"[^\W_]+", text or ""))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_categories_of_the_sample_products(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    names = {r.stock_code: words(r.product_description) for r in jobs.product_sales(spark, folder).collect()}
    rows = jobs.product_categories(spark, folder).collect()
    assert Counter(r.stock_code for r in rows) == Counter(names.keys())
    members = defaultdict(list)
    for r in rows:
        assert (r.category_id is None) == (r.category_label is None) == (not names[r.stock_code])
        if names[r.stock_code]:
            members[r.category_id].append(r)
    named = [names[r.stock_code] for of in members.values() for r in of]
    assert 5 <= len(members) <= 50
    assert max(map(len, members.values())) <= 0.4 * len(named)
    of_words = {}
    for category, of in members.items():
        counts = Counter(w for r in of for w in names[r.stock_code])
        assert {r.category_label for r in of} == {min(counts, key=lambda w: (-counts[w], w.encode()))}
        for r in of:
            assert of_words.setdefault(names[r.stock_code], category) == category
    share = lambda pairs: sum(bool(a & b) for a, b in pairs) / max(len(pairs), 1)
    within = [pair for of in members.values() for pair in combinations([names[r.stock_code] for r in of], 2)]
    assert share(within) >= 3 * share(list(combinations(named, 2)))


def test_descriptions_with_the_same_words(spark):
    rows = [("1", "Red  MUG!"), ("2", "mug, red"), ("3", None), ("4", "?? _"), ("5", "CAFÉ 3"), ("6", "3-café"), (None, "mug")]
    products = spark.createDataFrame(rows, "stock_code string, product_description string")
    got = {r.stock_code: r for r in categories.product_categories(products).collect()}
    assert got["1"].category_id == got["2"].category_id and got["5"].category_id == got["6"].category_id
    assert got["3"].category_id is None and got["4"].category_label is None
    assert len(got) == 7


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecasts_beat_repeating_the_last_week(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    rows = jobs.demand_forecast(spark, folder).collect()
    sales = valid_sales(jobs.clean_layer(spark, folder)).select("stock_code", "invoice_date", "quantity").dropna().collect()
    latest = max(r.invoice_date for r in sales)
    units = Counter()
    for r in sales:
        units[r.stock_code, (latest - r.invoice_date).days // 7] += r.quantity
    sold_before = {code for code, week in units if week >= 4}
    assert Counter(r.stock_code for r in rows) == dict.fromkeys(sold_before, 8)
    squares = {"model": 0.0, "repeat": 0.0}
    for r in rows:
        week = (latest - r.week_start).days // 7
        assert r.forecast_units >= 0 and (latest - r.week_start).days % 7 == 6
        if week < 0:
            assert r.actual_units is None
            continue
        assert r.actual_units == units[r.stock_code, week]
        actual = math.log1p(r.actual_units)
        squares["model"] += (math.log1p(r.forecast_units) - actual) ** 2
        squares["repeat"] += (math.log1p(units[r.stock_code, 4]) - actual) ** 2
    assert math.sqrt(squares["model"]) <= 0.95 * math.sqrt(squares["repeat"])


def test_few_or_no_sales(spark):
    sales = valid_sales(clean_shop(spark, 5, lines=60))
    assert {r.forecast_units >= 0 for r in forecast.demand_forecast(sales).collect()} <= {True}
    assert forecast.demand_forecast(sales.filter("false")).count() == 0
    assert categories.product_categories(spark.createDataFrame([], "stock_code string, product_description string")).count() == 0
