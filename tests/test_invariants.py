"""Cross-mart laws, and results that do not depend on the partition count."""

from pyspark.sql import functions as F

from basketwise import jobs


def test_segment_and_monthly_revenue_agree(spark, sf0001):
    seg = jobs.rfm_segment_summary(spark, sf0001)
    monthly = jobs.monthly_revenue_returns(spark, sf0001)
    a = seg.agg(F.sum("total_revenue")).first()[0]
    b = monthly.agg(F.sum("sales_revenue")).first()[0]
    assert abs(a - b) < 1e-6 * max(1.0, abs(b))
    sizes = jobs.cohort_sizes(spark, sf0001).agg(F.sum("cohort_customers")).first()[0]
    assert seg.agg(F.sum("customer_count")).first()[0] == sizes


def test_pareto_cumulative_share_equals_top_share(spark, sf0001):
    pareto = jobs.product_pareto(spark, sf0001).orderBy("pareto_rank").collect()
    top = jobs.top_n_revenue_share(spark, sf0001).first()[0]
    assert pareto[-1].cumulative_revenue_pct == top


def test_rfm_independent_of_partition_count(spark, sf0001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = set(tuple(r) for r in jobs.rfm_customers(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = set(tuple(r) for r in jobs.rfm_customers(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert few == many
