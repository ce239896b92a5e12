import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from basketwise.operators import cleaning as cl
from basketwise.operators import rfm
from basketwise.schema import RAW_SCHEMA
from tests.edge_rows import edge_frame

SEGMENT_CELLS = {
    "Champions": 8, "Loyal Customers": 10, "Potential Loyalists": 20, "New Customers": 5,
    "Cannot Lose Them": 8, "At Risk": 22, "Lost": 10, "Hibernating": 10, "Needs Attention": 32,
}


def test_snapshot_and_recency(spark):
    sales = cl.valid_sales(cl.clean_lines(edge_frame(spark)))
    assert rfm.snapshot_date(sales).first().analysis_date == dt.date(2011, 2, 2)
    rec = {r.customer_id: r.recency_days for r in rfm.customer_metrics(sales).collect()}
    assert rec == {"7": 63, "8": 1, "9": None}


def test_all_score_cells_map_to_expected_segment_counts(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    seg = df.select(rfm.segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s"))
    assert dict(Counter(r.s for r in seg.collect())) == SEGMENT_CELLS


def _customers(spark, n, freq=1):
    rows = []
    for i in range(n):
        rows.append((f"{1000 + i}", "A", "X", 1, "1/5/24 10:00", Decimal("2"), f"cust{i:02d}", "X"))
    return cl.valid_sales(cl.clean_lines(spark.createDataFrame(rows, RAW_SCHEMA)))


def test_equal_customers_split_by_id(spark):
    scored = rfm.rfm_scores(rfm.customer_metrics(_customers(spark, 13), exact=True))
    by_id = sorted((r.customer_id, r.frequency_score) for r in scored.collect())
    assert Counter(s for _, s in by_id) == {1: 3, 2: 3, 3: 3, 4: 2, 5: 2}
    assert [s for _, s in by_id] == sorted(s for _, s in by_id)
    three = rfm.rfm_scores(rfm.customer_metrics(_customers(spark, 3), exact=True))
    assert sorted(r.monetary_score for r in three.collect()) == [1, 2, 3]


def test_scores_equal_a_window_over_all_customers(spark):
    rnd = random.Random(5)
    rows = [(f"c{i}", rnd.choice([None, 1, 2, 3, 40]), rnd.randrange(1, 4), Decimal(rnd.randrange(6))) for i in range(333)]
    metrics = spark.createDataFrame(rows, "customer_id string, recency_days int, frequency long, monetary decimal(20,4)")
    scored = rfm.rfm_scores(metrics)
    want = metrics.selectExpr(
        "*",
        "ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS recency_score",
        "ntile(5) OVER (ORDER BY frequency, customer_id) AS frequency_score",
        "ntile(5) OVER (ORDER BY monetary, customer_id) AS monetary_score",
    )
    assert sorted(map(str, scored.collect())) == sorted(map(str, want.collect()))


def test_summary_laws(spark, sf0001):
    from basketwise import jobs

    summary = jobs.rfm_segment_summary(spark, sf0001)
    metrics = jobs.customer_metrics(spark, sf0001)
    assert summary.agg(F.sum("customer_count")).first()[0] == metrics.count()
    sales = jobs.sales(spark, sf0001)
    total = sales.agg(F.sum("line_revenue")).first()[0]
    assert abs(summary.agg(F.sum("total_revenue")).first()[0] - float(total)) < 1e-6


def test_approx_scores_within_tolerance(spark, sf0001):
    from basketwise import jobs

    exact = jobs.rfm_scores(spark, sf0001)
    approx = jobs.approx_rfm_scores(spark, sf0001)
    n = exact.count()
    pdf = exact.toPandas().merge(approx.toPandas(), on="customer_id", suffixes=("", "_a"))
    for metric, col, asc in [("frequency", "frequency_score", True), ("monetary", "monetary_score", True)]:
        vals = pdf[metric]
        for v, s in zip(vals, pdf[col + "_a"]):
            lo = (vals < v).sum() / n if asc else (vals > v).sum() / n
            hi = (vals <= v).sum() / n if asc else (vals >= v).sum() / n
            assert hi >= (s - 1) / 5 - 0.01 and lo <= s / 5 + 0.01


def test_scores_and_segments_of_made_up_customers(spark):
    # Customer k of 10 bought k times, last on day k, for 100 k in all: every score is ceil(k / 2).
    rows = []
    for k in range(1, 11):
        rows += [(f"{k}-{i}", "A", "X", 1, f"3/{k}/24 10:00", Decimal("100"), f"c{k:02d}", "X") for i in range(k)]
    sales = cl.valid_sales(cl.clean_lines(spark.createDataFrame(rows, RAW_SCHEMA)))
    got = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score, r.customer_segment) for r in rfm.rfm_customers(sales).collect()}
    names = ["Lost", "Hibernating", "Needs Attention", "Champions", "Champions"]
    assert got == {f"c{k:02d}": (s := (k + 1) // 2, s, s, names[s - 1]) for k in range(1, 11)}
