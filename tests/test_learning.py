"""Learned models: held-out churn quality, complete clusterings and well-formed recommendations."""

import pandas as pd
from pyspark.sql import functions as F

from basketwise import jobs


def _auc(labels, scores):
    ranks = pd.Series(list(scores)).rank().values
    y = pd.Series(list(labels)).values
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_scores_rank_churners_first(spark, sf001):
    pdf = jobs.churn_scores(spark, sf001).toPandas()
    assert pdf.customer_id.is_unique
    assert pdf.churn_score.between(0, 1).all()
    assert _auc(pdf.churned, pdf.churn_score) >= 0.65


def test_churn_population(spark, sf001):
    got = jobs.churn_scores(spark, sf001)
    sales = jobs.sales(spark, sf001).filter(F.col("invoice_date").isNotNull())
    cutoff = sales.agg(F.date_sub(F.max("invoice_date"), 89)).first()[0]
    before = {r.customer_id for r in sales.filter(F.col("invoice_date") < cutoff).select("customer_id").distinct().collect()}
    after = {r.customer_id for r in sales.filter(F.col("invoice_date") >= cutoff).select("customer_id").distinct().collect()}
    rows = {r.customer_id: r.churned for r in got.collect()}
    assert set(rows) == before
    assert all(rows[c] == (0 if c in after else 1) for c in rows)


def test_kmeans_covers_every_customer(spark, sf001):
    seg = jobs.customer_kmeans_segments(spark, sf001).toPandas()
    metrics = jobs.customer_metrics(spark, sf001).count()
    assert len(seg) == metrics and seg.customer_id.is_unique
    assert set(seg.cluster) <= set(range(1, 6))
    means = seg.groupby("cluster").monetary.mean()
    assert list(means.index) == sorted(means.index) and means.is_monotonic_increasing


def test_recommendations_are_well_formed(spark, sf0001):
    recs = jobs.product_recommendations(spark, sf0001).toPandas()
    assert recs.groupby("customer_id").recommendation_rank.max().le(10).all()
    assert not recs.duplicated(["customer_id", "stock_code"]).any()
    products = {r.stock_code for r in jobs.product_sales(spark, sf0001).select("stock_code").collect()}
    assert set(recs.stock_code) <= products
