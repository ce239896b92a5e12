"""Product categories learned from the words of the descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint

#: Categories named by a word, and those of products without any such word.
HEADS = 40
OTHERS = 10
#: Largest share of the products that a head word may have.
LARGEST_SHARE = 0.4


def description_words(products: DataFrame) -> DataFrame:
    """(stock_code, words): the distinct words of each description, in lower case and sorted."""
    runs = F.regexp_extract_all(F.coalesce("product_description", F.lit("")), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return products.select("stock_code", F.array_sort(F.array_distinct(F.transform(runs, F.lower))).alias("words"))


def product_categories(products: DataFrame, heads: int = HEADS, others: int = OTHERS) -> DataFrame:
    """(stock_code, category_id, category_label) for every row of ``products``.

    The most common words head a category each, unless more than two fifths of
    the products have them, as with "set of". A product goes to the rarest head
    word that it has, which says most about it. The others are grouped by their
    most common word, so that products that share it stay together. The label is
    the word that most products of a category have. Products without a word have
    no category.
    """
    named = checkpoint(description_words(products))
    words = named.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("products"))
    total = named.filter(F.size("words") > 0).agg(F.count("*").alias("total"))
    common = words.crossJoin(F.broadcast(total)).filter(F.col("products") <= LARGEST_SHARE * F.col("total"))
    top = common.orderBy(F.desc("products"), "word").limit(heads)
    # One row with at most ``heads`` words; the place in it is the category.
    ranked = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("products")).alias("rarity"), "word"))).alias("heads"))
    place = F.array_max(F.transform("words", lambda w: F.array_position(F.transform("heads", lambda h: h["word"]), w)))
    placed = named.crossJoin(F.broadcast(ranked)).select("stock_code", "words", F.when(F.size("words") > 0, place).alias("place"))

    left = placed.filter("place = 0").select("words").distinct()
    own = left.select("words", F.explode("words").alias("word")).join(words, "word")
    most_common = own.groupBy("words").agg(F.max_by("word", F.struct("products", "word")).alias("word"))
    group = most_common.select("words", (heads + 1 + F.pmod(F.xxhash64("word"), F.lit(others))).alias("group"))
    grouped = checkpoint(
        placed.join(group, "words", "left").select("stock_code", "words", F.when(F.col("place") > 0, F.col("place")).otherwise(F.col("group")).cast("int").alias("category_id"))
    )
    in_category = grouped.filter("category_id IS NOT NULL").select("category_id", F.explode("words").alias("word")).groupBy("category_id", "word").agg(F.count("*").alias("n"))
    labels = in_category.groupBy("category_id").agg(F.min(F.struct((-F.col("n")).alias("rarity"), "word")).alias("best"))
    return grouped.join(F.broadcast(labels), "category_id", "left").select("stock_code", "category_id", F.col("best.word").alias("category_label"))
