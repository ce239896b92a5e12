"""Rules on the shape of a text, and its distance from how its language looks.

All of it is Spark expressions. Next to plain counts, each document gets two
histograms: of character classes, and of the commonest function words of its
language. Their Jensen-Shannon distances from the sums over all documents of
the language tell texts that aren't ordinary prose. A histogram of a short
text says little, so each distance has a least length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.config import checkpoint

SPACE = r"[\x20\x09-\x0D]"
#: Words in a window that counts as repeated.
WINDOW = 5
LEAST_WORDS = 10
#: Most words in repeated windows, in hundredths.
MOST_REPEATED = 20
#: Greatest distances, and the words a text needs for each.
CHARACTER_DISTANCE, CHARACTER_WORDS = 0.28, 100
WORD_DISTANCE, WORD_WORDS = 0.25, 100
#: Common function words of each language.
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se"],
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated(grams: Column) -> Column:
    """How many words stand in windows that occur at least twice."""

    def covered(ranked: Column) -> Column:
        same = lambda x, i: (F.get(ranked, i - 1)["g"] == x["g"]) | (F.get(ranked, i + 1)["g"] == x["g"])
        twice = F.filter(ranked, lambda x, i: F.coalesce(same(x, i), (F.get(ranked, i + 1)["g"] == x["g"]), F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + (WINDOW - 1))))))

    ranked = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(grams)) < F.size(grams), _let(ranked, covered)).otherwise(0)


def _only(text: str, pattern: str) -> Column:
    """The number of characters of a class."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", "")).cast("bigint")


def features(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every document; its text isn't needed afterwards."""
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    words = texts.withColumn("words", F.array_remove(F.split("text", f"{SPACE}+"), ""))
    hashed = words.withColumns({"hashes": F.transform("words", lambda w: F.xxhash64(w)), "n_words": F.size("words").cast("bigint"), "joined": F.array_join("words", "")})
    last = F.col("n_words") - WINDOW
    gram = lambda i: F.xxhash64(*[F.get("hashes", (i + k).cast("int")) for k in range(WINDOW)])
    grams = hashed.withColumn("grams", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last.cast("int")), gram)).otherwise(F.array().cast("array<bigint>")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = F.create_map(*[x for lang, ws in FUNCTION_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, ws)))])
    list_of = F.try_element_at(common, F.coalesce("lang", F.lit("")))
    times = [F.coalesce(F.col("n_words") - F.size(F.array_remove("words", F.get(list_of, F.lit(i)))), F.lit(0)) for i in range(8)]
    counted = grams.select(
        "doc_id",
        "lang",
        "n_words",
        F.length("joined").cast("bigint").alias("word_chars"),
        _only("joined", "#*$%&|<>").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeated(F.col("grams")).cast("bigint").alias("n_repeat_words"),
        _only("joined", r"\p{Lu}").alias("upper"),
        _only("joined", r"\p{Nd}").alias("digits"),
        _only("joined", r"\p{P}\p{S}").alias("signs"),
        F.array(*times).alias("common"),
    )
    rest = lambda total, parts: F.greatest(total - reduce(Column.__add__, parts), F.lit(0))
    classes = [F.col(c) for c in ("upper", "digits", "n_symbols")] + [F.greatest(F.col("signs") - F.col("n_symbols"), F.lit(0)), F.col("n_words")]
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*[c.cast("double") for c in classes], rest(F.col("word_chars"), [F.col("upper"), F.col("digits"), F.col("signs")]).cast("double")).alias("characters"),
        F.array(*[F.get("common", F.lit(i)).cast("double") for i in range(8)], rest(F.col("n_words"), [F.get("common", F.lit(i)) for i in range(8)]).cast("double")).alias("function_words"),
    )


def jensen_shannon(a: Column, b: Column) -> Column:
    """The distance (0 to 1) of two histograms of equal size; null if one is empty."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda x, y: x + y)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def divergence(sums: Column) -> Column:
        terms = F.zip_with(a, b, lambda x, y: _let(F.struct((x / sums["a"]).alias("p"), (y / sums["b"]).alias("q")), lambda v: part(v["p"], (v["p"] + v["q"]) / 2) + part(v["q"], (v["p"] + v["q"]) / 2)))
        return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))

    return _let(F.struct(total(a).alias("a"), total(b).alias("b")), lambda s: F.when((s["a"] > 0) & (s["b"] > 0), divergence(s)))


def quality_rules(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, counts, base_failed, kept, distances) for every document.

    ``docs`` has doc_id, text and lang. A null text has no words and fails, as
    do texts of fewer than LEAST_WORDS words. Documents without a language are
    compared with each other; a language without listed function words is
    judged by its characters only. Repeated rows and null ids come back as
    they are.
    """
    counted = checkpoint(features(docs).withColumn("of", F.coalesce("lang", F.lit(""))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    sums = lambda name, n: F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(n)]).alias(f"all_{name}")
    language = counted.filter(~failed).groupBy("of").agg(sums("characters", 6), sums("function_words", 9))
    near = lambda distance, least, most: (F.col("n_words") < least) | F.coalesce(F.col(distance) <= most, F.lit(True))
    return (
        counted.join(language, "of", "left")
        .withColumn("character_distance", jensen_shannon(F.col("characters"), F.col("all_characters")))
        .withColumn("word_distance", jensen_shannon(F.col("function_words"), F.col("all_function_words")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & near("character_distance", CHARACTER_WORDS, CHARACTER_DISTANCE) & near("word_distance", WORD_WORDS, WORD_DISTANCE))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")
    )
