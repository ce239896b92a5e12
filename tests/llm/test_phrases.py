"""Collocations against counts of all phrases of all texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from basketwise.llm import phrases


def all_collocations(rows, best, least):
    counts, words, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        within = {p[i : i + size] for p in often for size in range(2, len(p)) for i in range(len(p) - size + 1) if often[p[i : i + size]] <= often[p]}
        scored = []
        for p in often.keys() - within:
            score, cut = min((1000 * of[p] * words[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -of[p], " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts with fixed phrases, phrases within phrases, overlaps and ties."""
    r = random.Random(4)
    fixed = ["red green", "red green blue", "one two three four five six", "Ba ba ba", "über  alles\tda", "x. y", "to be", "not to be"]
    rows = []
    for i in range(300):
        picks = [r.choice(fixed) if r.random() < 0.3 else r.choice("abcdefghij") * r.randint(1, 2) for _ in range(40)]
        rows.append((i, "".join(p + r.choice([" ", " ", " ", ", ", "\n"]) for p in picks), r.choice(["en", "de", None]), 1))
    rows += [(900, None, "en", 1), (901, "", None, 1), (902, " .,\t", "fr", 1), (903, "red green " * 20_000, "en", 1), (0, *rows[0][1:])]
    return spark.createDataFrame(rows, "doc_id int, text string, lang string, rank int").repartition(5)


@pytest.mark.parametrize(("best", "least"), [(2000, 5), (7, 5), (1, 40)])
def test_equal_counts_of_all_phrases(texts, best, least):
    expected = all_collocations([(r.text, r.lang) for r in texts.collect()], best, least)
    assert sorted(tuple(r) for r in phrases.collocations(texts, best, least).collect()) == expected
    assert expected


def test_no_texts(texts):
    assert phrases.collocations(texts.filter("false")).count() == 0


def test_tasks_hold_few_texts_at_a_time(spark, monkeypatch):
    """Long texts in one partition, 16 MB in all; every pass gets them in parts."""
    limit = 2 * phrases.BLOCK_BYTES

    def small(batch):
        assert batch.nbytes < limit, batch.nbytes
        return batch

    def checked(step):
        return lambda batches, *rest: step(map(small, batches), *rest)

    for name in ("_words", "_pairs", "_grown"):
        monkeypatch.setattr(phrases, name, checked(getattr(phrases, name)))
    setting = spark.conf.get(phrases._BATCH_BYTES, None)
    texts = spark.range(400, numPartitions=1).selectExpr("repeat('to be or not ', 3000) AS text", "'en' AS lang")
    assert [r.phrase for r in phrases.collocations(texts, best=1).collect()] == ["to be or not"]
    assert spark.conf.get(phrases._BATCH_BYTES, None) == setting


def test_scores_beyond_64_bits(spark):
    big = 3 * 10**12
    row = spark.createDataFrame([("en", "a b", big, 10**13)], "lang string, phrase string, a bigint, n_words bigint")
    counted = spark.createDataFrame([("en", "a", big + 1), ("en", "b", big + 2)], "lang string, phrase string, n bigint")
    assert phrases._scored(row, counted, 2).first().score == 1000 * big * 10**13 // ((big + 1) * (big + 2))
