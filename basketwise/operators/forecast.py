"""Weekly demand forecasts for every product, and how well they did on the last weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint

#: Weeks forecast at a time, weeks that describe a product, and past weeks to learn from.
HORIZON = 4
MEMORY = 12
LESSONS = 12

_FEATURES = ("last_week", "last_month", "last_quarter", "weeks_sold", "ahead")


def weekly_units(sales: DataFrame) -> DataFrame:
    """(stock_code, units, sold_before): logarithms of 1 + weekly units, latest week first.

    The latest week ends on the last day with a sale. ``sold_before`` says whether
    the product was sold before the last ``HORIZON`` weeks. Every product has the
    same number of weeks, whatever the calendar covers.
    """
    dated = sales.filter(F.col("invoice_date").isNotNull() & F.col("stock_code").isNotNull())
    latest = dated.agg(F.max("invoice_date").alias("latest"))
    week = F.floor(F.datediff("latest", "invoice_date") / 7).cast("int")
    weeks = HORIZON + LESSONS + HORIZON + MEMORY
    units = dated.crossJoin(F.broadcast(latest)).groupBy("stock_code", "latest", week.alias("week")).agg(F.sum("quantity").alias("units"))
    in_memory = F.collect_list(F.when(F.col("week") < weeks, F.struct("week", "units")))
    products = units.groupBy("stock_code", "latest").agg(F.map_from_entries(in_memory).alias("sold"), (F.max("week") >= HORIZON).alias("sold_before"))
    every = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.element_at("sold", w), F.lit(0)))
    return products.select("stock_code", "latest", every.alias("units"), "sold_before")


def _described(products: DataFrame, origin: Column, ahead: Column) -> DataFrame:
    """``products`` with what is known ``ahead`` weeks before a week: the weeks from ``origin`` back."""
    known = F.transform(F.slice("units", F.col("origin") + 1, MEMORY), lambda u: F.log1p(u.cast("double")))
    mean = lambda weeks: F.aggregate(F.slice("known", 1, weeks), F.lit(0.0), lambda total, u: total + u) / weeks
    return (
        products.withColumns({"origin": origin, "ahead": ahead})
        .withColumn("known", known)
        .withColumns(
            {
                "last_week": F.element_at("known", 1),
                "last_month": mean(4),
                "last_quarter": mean(MEMORY),
                "weeks_sold": F.size(F.filter("known", lambda u: u > 0)).cast("double"),
                "ahead": F.col("ahead").cast("double"),
            }
        )
        .drop("known")
    )


def _forecast(products: DataFrame, now: int) -> DataFrame:
    """Units of the ``HORIZON`` weeks after week ``now`` (0 is the latest), learned from that week and earlier ones.

    A linear regression on logarithms, for which every product gives a lesson for
    each of the past weeks and each number of weeks ahead.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    ahead = F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("weeks_ahead")
    origins = F.explode(F.sequence(F.lit(now + 1), F.lit(now + LESSONS))).alias("from_week")
    lessons = products.select("*", origins).select("*", ahead).filter(F.col("from_week") - F.col("weeks_ahead") >= now)
    lessons = _described(lessons, F.col("from_week"), F.col("weeks_ahead"))
    target = F.log1p(F.element_at("units", F.col("from_week") - F.col("weeks_ahead") + 1).cast("double"))
    vectors = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    lessons = checkpoint(vectors.transform(lessons).select("features", target.alias("target")))
    wanted = vectors.transform(_described(products.select("*", ahead), F.lit(now), F.col("weeks_ahead")))
    if lessons.isEmpty():
        return wanted.select("stock_code", "latest", "units", "weeks_ahead", F.lit(0.0).alias("forecast_units"))
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=0.001).fit(lessons)
    forecast = F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
    return model.transform(wanted).select("stock_code", "latest", "units", "weeks_ahead", forecast.alias("forecast_units"))


def demand_forecast(sales: DataFrame) -> DataFrame:
    """(stock_code, week_start, actual_units, forecast_units) of the last four weeks and the next four.

    The last weeks' forecasts come from a model that never saw them, so that they
    show how far to trust the next ones, whose actual units are NULL. Products
    sold in the last four weeks only are left out.
    """
    products = checkpoint(weekly_units(sales).filter("sold_before").drop("sold_before"))
    start = lambda weeks: F.date_add("latest", weeks * 7 - 6)
    past = _forecast(products, HORIZON).select(
        "stock_code",
        start(F.col("weeks_ahead") - HORIZON).alias("week_start"),
        F.element_at("units", HORIZON - F.col("weeks_ahead") + 1).cast("bigint").alias("actual_units"),
        "forecast_units",
    )
    future = _forecast(products, 0).select("stock_code", start(F.col("weeks_ahead")).alias("week_start"), F.lit(None).cast("bigint").alias("actual_units"), "forecast_units")
    return past.unionByName(future)
