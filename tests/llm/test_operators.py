"""Corpus operators against brute-force answers, on made-up rows with odd cases."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from basketwise.llm import (
    decontamination,
    language_id,
    language_model,
    licences,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    repeated_spans,
    secrets,
)
from tests.llm.conftest import prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def texts(documents):
    return {r.doc_id: r.text for r in documents.collect()}


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for doc, text in texts(documents).items():
        w = words(text, lower=True)
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
        if all(label[label[a]] == label[a] for a in label):
            break
    got = near_duplicates.near_duplicates(documents).collect()
    assert len(got) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {d: (len(s), label[d], label[d] == d) for d, s in sets.items()}


def test_copies_that_resemble_only_the_original(spark):
    r = random.Random(0)
    original = [f"w{i}" for i in range(300)]
    rows = [(700, " ".join(original))]
    for doc in range(1000, 4000):
        changed = {*r.sample(range(300), 4)}
        rows.append((doc, " ".join(f"x{doc}y{i}" if i in changed else w for i, w in enumerate(original))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    groups = Counter(row.component_id for row in near_duplicates.near_duplicates(docs).collect())
    assert groups == {700: len(rows)}


def test_repeated_spans_equal_brute_force(documents):
    split = {doc: words(text) for doc, text in texts(documents).items()}
    first = {}
    for doc in sorted(split):
        for i in range(len(split[doc]) - 49):
            first.setdefault(tuple(split[doc][i : i + 50]), doc)
    want = {}
    for doc, w in split.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < doc for j in range(i, i + 50)}
        want[doc] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = repeated_spans.without_repeats(documents).collect()
    assert len(got) == documents.count()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 500


def test_one_id_with_two_texts(spark):
    long = prose(1, 90)
    rows = spark.createDataFrame([(1, long), (2, long), (2, "short"), (None, long)], "doc_id bigint, text string")
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in repeated_spans.without_repeats(rows).collect())
    assert got == {(1, 90, 0): 1, (2, 90, 90): 1, (2, 1, 0): 1}


def test_language_model_counts_and_sums(documents):
    held_out = F.col("doc_id") % 7 == 2
    got = language_model.score_texts(documents, held_out).collect()
    assert len(got) == documents.count()
    rows = documents.collect()
    tokens = lambda text: [*words(text, lower=True), "\n"]
    counts = Counter(t for r in rows if r.doc_id % 7 != 2 for t in tokens(r.text))
    total, types = sum(counts.values()), len(counts)
    by = {r.doc_id: r for r in got}
    for r in rows:
        t, g = tokens(r.text), by[r.doc_id]
        base = sum(math.log10((counts[x] + 1) / (total + types + 1)) for x in t)
        assert (g.n_tokens, g.n_known, g.train_tokens) == (len(t), sum(counts[x] > 0 for x in t), total)
        assert g.base_score == pytest.approx(base) and -math.inf < g.score < 0
    new = [r for r in got if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_language_model_sums_to_one(spark, documents):
    rows = [words(r.text, lower=True) for r in documents.filter("doc_id IN (3, 20, 904)").collect()]
    vocabulary = sorted({w for r in documents.collect() for w in words(r.text, lower=True)})
    # Every word, a new one and the end after the same history.
    histories = [text[:at] for text in rows for at in range(0, len(text), 37)]
    asked = [(1000 + i, " ".join([*h, w])) for i, h in enumerate(histories) for w in [*vocabulary, "newword", ""]]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(asked, "doc_id bigint, text string"))
    got = language_model.score_texts(docs, F.col("doc_id") >= 1000, each=True).filter("held_out").collect()
    sums = Counter()
    for r in got:
        sums[r.doc_id] += 10 ** r.token_scores[len(histories[r.doc_id - 1000])]
    assert len(sums) == len(histories) > 5 and all(p == pytest.approx(1) for p in sums.values())


def test_discounts_where_counts_of_counts_do_not_fall():
    # More n-grams occur five times than four times, as when many texts are repeated.
    factors = language_model._discounts({1: 2285827, 2: 260089, 3: 29372, 4: 8851, 5: 11549, 6: 2763})
    assert factors[0] == 1 and all(0 < a < b < 1 for a, b in zip(factors[1:], factors[2:]))
    # A power law gives the same factors with and without the line.
    law = {r: 10**9 / r**3 for r in range(1, 7)}
    a = 6 * law[6] / law[1]
    assert language_model._discounts(law)[1:] == pytest.approx([((r + 1) * law[r + 1] / (r * law[r]) - a) / (1 - a) for r in range(1, 6)])


def test_repeated_texts_sum_to_one(spark):
    docs = spark.createDataFrame([(i, "a b c") for i in range(10)] + [(10, "a"), (11, "b"), (12, "c"), (13, ""), (14, "new")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") >= 10, order=1).collect()}
    end = got[13]
    assert sum(10 ** (got[i] - end) for i in (10, 11, 12, 14)) + 10**end == pytest.approx(1)


def katz(train, texts):
    """A plain recursive Katz model of three words: log10 probabilities of ``texts``."""
    padded = lambda text: ["\n", "\n", *words(text, lower=True), "\n"]
    # Histories of a text's first words begin with its ends, which are no tokens themselves.
    counts = [Counter() for _ in range(3)]
    for t in train:
        w = padded(t)
        for at in range(2, len(w)):
            for k in range(3):
                counts[k][tuple(w[at - k : at + 1])] += 1
    factors = [language_model._discounts(Counter(c.values())) for c in counts]
    part = lambda k, gram: counts[k][gram] * (factors[k][counts[k][gram]] if counts[k][gram] <= 5 else 1)
    following = defaultdict(list)
    for k in (1, 2):
        for gram in counts[k]:
            following[gram[:-1]].append(gram)

    def p(gram):
        k = len(gram) - 1
        if not k:
            kept = sum(part(0, g) for g in counts[0])
            tokens = sum(counts[0].values())
            total = tokens if kept < tokens * (1 - 1e-12) else tokens + 1
            return part(0, gram) / total if gram in counts[0] else 1 - kept / total
        seen = following.get(gram[:-1])
        if not seen:
            return p(gram[1:])
        n, kept = sum(counts[k][g] for g in seen), sum(part(k, g) for g in seen)
        total = n + (n - kept < 1e-9 * n)
        if gram in counts[k]:
            return part(k, gram) / total
        return (1 - kept / total) / max(1 - sum(p(g[1:]) for g in seen), 1e-12) * p(gram[1:])

    return [sum(math.log10(p(tuple(w[at - 2 : at + 1]))) for at in range(2, len(w))) for w in map(padded, texts)]


@pytest.mark.parametrize("bucket", [400, 1 << 21])
def test_language_model_equals_plain_katz(spark, monkeypatch, bucket):
    monkeypatch.setattr(language_model, "BUCKET_KEYS", bucket)
    r = random.Random(2)
    draw = lambda: " ".join(f"w{min(int(r.paretovariate(0.9)), 60)}" for _ in range(r.randint(0, 40)))
    rows = [(i, draw()) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = {row.doc_id: row.score for row in language_model.score_texts(docs, F.col("doc_id") >= 250).collect()}
    expected = katz([t for i, t in rows if i < 250], [t for _, t in rows])
    assert [got[i] for i, _ in rows] == pytest.approx(expected)


def test_language_model_keeps_rare_ngrams_of_large_corpora(spark):
    # Over 2^20 tokens; each word follows few others, so that many n-grams occur once to six times.
    r = random.Random(0)
    texts = [" ".join(f"w{int(r.paretovariate(0.7)) % 50_000}" for _ in range(27_000)) for _ in range(41)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    got = {row.doc_id: row for row in language_model.score_texts(docs, F.col("doc_id") == 40).collect()}
    counts = Counter(gram for text in texts[:40] for w in [["\n", "\n", *text.split(), "\n"]] for gram in zip(w, w[1:], w[2:], strict=False))
    histories = Counter()
    for gram, n in counts.items():
        histories[gram[:2]] += n
    factors = language_model._discounts(Counter(counts.values()))
    assert got[0].train_tokens > 1 << 20 and factors[1] < 1
    part = lambda n: n * factors[n] if n <= 5 else n
    kept = Counter()
    for gram, n in counts.items():
        kept[gram[:2]] += part(n)
    total = lambda h: histories[h] + (histories[h] - kept[h] < 1e-9 * histories[h])
    w = ["\n", "\n", *texts[0].split(), "\n"]
    want = sum(math.log10(part(counts[g]) / total(g[:2])) for g in zip(w, w[1:], w[2:], strict=False))
    assert got[0].score == pytest.approx(want)


def test_language_of_held_out_texts(documents):
    got = {r.doc_id: r for r in language_id.identify_languages(documents, F.col("doc_id") % 4 == 2).collect()}
    rows = [r for r in documents.collect() if r.doc_id < 900]
    assert all(got[r.doc_id].lang_pred == r.lang for r in rows)
    assert {got[d].lang_pred for d in (900, 901, 902, 904)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())


def test_words_of_switched_text():
    import numpy as np
    import pyarrow as pa

    model = language_id.train([prose(i, 100, lang) for i in range(20) for lang in ("en", "de")], ["en", "de"] * 20)
    data, found = language_id._letters(*language_id.text_bytes(pa.array([prose(50, 40, "en") + " " + prose(51, 40, "de")])))
    features, at = language_id._features(data, found, np.arange(80), model.lexicon)
    emission = np.add.reduceat(model.weights[features], at)
    chance = language_id.word_chances(found, np.exp(emission - emission.max(axis=1, keepdims=True)), model.transitions)
    assert (chance.argmax(axis=1) == np.repeat([1, 0], 40)).mean() > 0.95


def test_quality_model_tells_noise_from_prose(spark, documents):
    # Made-up noise: invented words no trusted text has.
    noise = [(2000 + i, " ".join(f"q{i}x{j}" for j in range(90)), "en") for i in range(5)]
    docs = documents.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(noise, "doc_id bigint, text string, lang string"))
    got = {r.doc_id: r.kept for r in quality_model.quality(docs, documents.filter("doc_id < 60")).collect()}
    assert not any(got[2000 + i] for i in range(5))
    assert all(kept for doc, kept in got.items() if doc < 400)


def test_quality_model_counts_all_trusted_text(spark):
    # Made-up texts: one of them is long, and only its last words are like the text that is judged.
    r = random.Random(5)
    long = " ".join(r.choice("abcdefgh") for _ in range(60_000)) + " x y z" * 400
    docs = [(i, long if i % 2 else " ".join(r.choice("abcdefgh") for _ in range(300)), "en") for i in range(12)] + [(99, "x y z " * 50, "en")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    half = docs.filter("doc_id < 12 AND pmod(xxhash64(doc_id), 1 << 20) < 1 << 19").collect()
    pairs = Counter(pair for row in half for w in [row.text.split()] for pair in zip(["", *w], w))
    discount = lambda n: [0.5, 0.75, 0.9][min(n, 3) - 1] if n else 0
    after, total = Counter(b for _, b in pairs), Counter()
    for (a, _), n in pairs.items():
        total[a] += n
    left = lambda a: sum(discount(n) for (b, _), n in pairs.items() if b == a) / total[a]
    given = sum(discount(n) for n in after.values()) / len(pairs)
    lower = lambda w: (after[w] - discount(after[w])) / len(pairs) + given / (len(after) + 1)
    p = lambda a, w: (pairs[a, w] - discount(pairs[a, w])) / total[a] + left(a) * lower(w)
    words = ("x y z " * 50).split()
    want = math.exp(-sum(math.log(p(a, w)) for a, w in zip(["", *words], words)) / len(words))
    got = quality_model.quality(docs, docs.filter("doc_id < 12")).filter("doc_id = 99").first()
    assert got.n_words == 150 and got.perplexity == pytest.approx(want, rel=1e-5)


def test_quality_model_in_passes(spark, documents, monkeypatch):
    docs = documents.select("doc_id", "text", "lang")
    score = lambda: {r.doc_id: r for r in quality_model.quality(docs, docs.filter("doc_id < 60")).collect()}
    whole, rows = score(), []
    monkeypatch.setattr(quality_model, "BUCKET_BYTES", 1 << 17)
    copy = quality_model.temporary_copy

    @contextmanager
    def counted(df):
        with copy(df) as stored:
            if "words" in stored.columns:
                rows.append(stored.selectExpr("sum(size(doc_id))").first()[0] or 0)
            yield stored

    monkeypatch.setattr(quality_model, "temporary_copy", counted)
    parts = score()
    # Encoded texts lie on disk a share at a time, and the scores are those of one pass.
    assert sum(rows) == docs.count() and max(rows) < sum(rows) / 2
    assert parts.keys() == whole.keys()
    assert all(parts[d].perplexity == pytest.approx(whole[d].perplexity, rel=1e-9) and parts[d].kept == whole[d].kept for d in whole)


def test_quality_rules_equal_brute_force(spark, documents):
    shaped = [(3000, "a b c d e f a b c d e\n\nx $5\nx $5\n"), (3001, "w " * 40), (3002, "a b c d e a b c d e a")]
    docs = documents.select("doc_id", "text", "lang").unionByName(spark.createDataFrame([(*r, None) for r in shaped], "doc_id bigint, text string, lang string"))
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    for doc, text in texts(docs).items():
        w = words(text)
        grams = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if grams[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", "".join(w))), len(lines) - len(set(lines)), len(repeated))
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, doc
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert all(got[d].kept for d in range(60))


def test_jensen_shannon(spark):
    row = spark.createDataFrame([([1.0, 1.0], [2.0, 2.0], [0.0, 3.0], [5.0, 0.0], [0.0, 0.0])], "a array<double>, b array<double>, c array<double>, d array<double>, e array<double>")
    js = quality_rules.jensen_shannon
    same, apart, none = row.select(js(F.col("a"), F.col("b")), js(F.col("c"), F.col("d")), js(F.col("a"), F.col("e"))).first()
    assert same == pytest.approx(0) and apart == pytest.approx(1) and none is None


def test_licences(spark, documents):
    mit = dict(licences.KNOWN[1:2])["MIT"]
    rows = [(1, "Copyright (c) 2020 Ann\n" + mit.upper().replace("LICENSE", "LICENCE")), (2, "Some text.\nreleased under the MIT licence\n"), (3, mit + " Except on Sundays.")]
    docs = documents.filter("doc_id >= 900").select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(tuple(r) for r in licences.licences(docs).collect() if r.doc_id != 3) == [(1, "MIT", True), (2, "MIT", False)]
    assert not any(r.whole_text for r in licences.licences(docs).collect() if r.doc_id == 3)


def test_whole_texts_of_long_licences(spark):
    import textwrap

    texts = {path.stem: path.read_text() for path in licences.TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(texts)
    names = sorted(texts)
    rows = [(i, texts[name]) for i, name in enumerate(names)]
    apache = texts["Apache-2.0"]
    rows += [(100 + width, "\n\n".join(textwrap.fill(part, width) for part in apache.split("\n\n"))) for width in (50, 65, 100, 10_000)]
    rows += [(99, apache[: apache.index("APPENDIX")])]
    got = {r.doc_id: r.licence for r in licences.licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.whole_text}
    assert got == {i: names[i] if i < len(names) else "Apache-2.0" for i, _ in rows}


def test_packing_round_trip(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = packing.pack(documents, TOKENIZER, with_ids=True).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append(r)
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) == r.ids_crc32
    total = 0
    for doc, text in texts(documents).items():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        rows = sorted(pieces[doc], key=lambda r: r.piece)
        if doc == 905:
            rows = rows[:1]
            total += len(want)
        assert [i for r in rows for i in r.ids] == want
        assert all(r.length == 1024 for r in rows[1:])
        total += len(want)
    for rows in places.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert len(places) <= -(-total // 1024) + 2


def test_patterns_never_use_more_than_there_is():
    import numpy as np

    counts = np.random.default_rng(0).integers(0, 1000, 1025)
    where = packing.plan(counts)
    assert len(np.unique(where["key"])) == len(where["key"])
    used = np.zeros(1025, np.int64)
    for lengths, times in packing.fit_patterns(counts):
        assert sum(lengths) == 1024 and times > 0
        np.add.at(used, list(lengths), times)
    assert (used <= counts).all() and used.sum() > 0.5 * counts[1:].sum()


def test_benchmark_questions(spark, documents):
    question = "If Tom buys 12 apples and each apple costs 3 dollars then how many dollars does the whole basket of apples cost him today"
    other = question.replace("Tom", "Eva").replace("12", "40").replace(" 3 ", " 7 ")
    torn = question.replace("apples and", "pears, plums and").replace("whole basket of apples", "thing")
    inside = lambda text: f"{prose(1, 30)} {text} {prose(2, 30)}"
    docs = spark.createDataFrame([(1, inside(question)), (2, inside(other)), (3, inside(torn)), (4, None)], "doc_id bigint, text string")
    docs = docs.unionByName(documents.select("doc_id", "text").filter("doc_id > 10"))
    benchmark = spark.createDataFrame([(7, question), (8, None), (None, question), (9, "too short")], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()) == [(1, 7), (2, 7)]


def test_benchmark_questions_with_replacements_of_other_lengths(spark):
    # Made-up question; the replacement in its middle has another number of words.
    question = "A courier who leaves the old town hall every morning must bring all letters to {} before the bakery opens and then walks slowly back along the river until the lamps are lit"
    pairs = [("Paris", "New York"), ("1200", "1 200"), ("5 km", "5km"), ("the harbour", "the small grey harbour")]
    docs = spark.createDataFrame([(i, f"{prose(i, 30)} {question.format(new)} {prose(i + 50, 30)}") for i, (_, new) in enumerate(pairs)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, question.format(old)) for i, (old, _) in enumerate(pairs)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert {(i, i) for i in range(len(pairs))} <= got


def test_short_benchmark_questions(spark):
    # Made-up questions: one of few words, one of numbers and names, one short but with enough plain words.
    questions = ["what is 12 times 31", "add 3 then 4 or 5 and 6 to 7 by 8 at 9 in 10", "how many legs do 7 spiders have"]
    inside = lambda i, text: f"{prose(i, 30)} {text} {prose(i + 50, 30)}"
    texts = [*questions, "what is 13 times 31", "how many legs do 9 spiders have"]
    docs = spark.createDataFrame([(i, inside(i, text)) for i, text in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2), (4, 2)}


def _der(tag, *content):
    """Made-up ASN.1 element."""
    body = b"".join(content)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets(spark, documents):
    import base64

    # All secrets here are made up for the test.
    integers = [_der(2, b"\0"), *[_der(2, bytes(range(1, 60 + i))) for i in range(8)]]
    key = base64.b64encode(_der(0x30, *integers)).decode()
    broken = base64.b64encode(_der(0x30, *integers)[:-1]).decode()
    part = lambda text: base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
    token = ".".join([part('{"alg":"HS256","typ":"JWT"}'), part('{"sub":"someone"}'), "c2lnbmF0dXJl"])
    rows = [
        (1, 'é Api-Key api_key = "abcdefghijklmnop" x'),
        (2, "AKIAABCDEFGHIJKLMN é 0123456789abcdef0"),
        (3, f"é {token} {part('{1:2}')}.{part('{}')}.x"),
        (4, key),
        (5, broken),
        (6, "token=short token=secret=abcdefghijkl"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").unionByName(documents.filter("doc_id >= 900").select("doc_id", "text"))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.secret_spans(docs).collect()}
    assert got[1] == [("assign", 10, 37)]
    assert got[2] == [("access", 0, 18), ("hex", 21, 38)]
    assert got[3] == [("token", 2, 2 + len(token))]
    assert got[4] == [("key", 0, len(key))] and got[5] == []
    assert got[6] == [("assign", 12, 37)]
    clean = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert clean[2] == "[access] é [hex]" and clean[4] == "[key]" and clean[900] is None


def test_keys_in_indented_and_escaped_lines():
    import base64

    # All keys here are made up for the test.
    der = _der(0x30, _der(2, b"\0"), *[_der(2, bytes(range(1, 60 + i))) for i in range(8)])
    part = lambda data: len(data).to_bytes(4, "big") + data
    openssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\1" + part(bytes(51)) + part(bytes(range(137)))
    for data in (der, openssh):
        encoded = base64.b64encode(data)
        lines = [encoded[i : i + 64] for i in range(0, len(encoded), 64)]
        for between in (b"\n", b"\r\n", b"\n    ", b"\n\t", b"\\n", b"\\r\\n", b"\\\\n"):
            key = between.join(lines)
            for after in (b"-----END PRIVATE KEY-----", b"other words"):
                text = b"-----BEGIN PRIVATE KEY-----" + between + key + between + after
                start = text.index(key)
                assert [s for s in secrets.find_secrets(text) if s[0] == "key"] == [("key", start, start + len(key))], (between, after)


def test_keys_after_other_encoded_lines():
    import base64

    # All keys and digests here are made up for the test.
    encoded = [base64.b64encode(_der(0x30, _der(2, b"\0"), *[_der(2, bytes(range(1, n + i))) for i in range(8)])) for n in (60, 61, 62)]
    whole = next(key for key in encoded if not key.endswith(b"="))
    padded = next(key for key in encoded if key.endswith(b"="))
    lined = lambda key: b"\n".join(key[i : i + 64] for i in range(0, len(key), 64))
    for before in (b"0123456789abcdef0123456789abcdef01234567", b"/home/someone/projects/keys/private/server", b"M" * 40, lined(whole), lined(padded)):
        for key in (lined(whole), lined(padded)):
            text = before + b"\n" + key + b"\nwords"
            found = [text[a:b] for kind, a, b in secrets.find_secrets(text) if kind == "key"]
            assert found == ([before, key] if before.startswith(b"MI") else [key])


def test_base_secrets_equal_brute_force():
    """Made-up text of the letters that matter, against a scan from every place."""
    r = random.Random(5)
    parts = ["password", "Secret", "api_key", "APIKEY", "token", "=", ":", " ", "'", '"', "AKIA", "ABCD1234", "abcdef0123456789", "0f", "é", "\n", "Zz9+/_.=-", "-", "tok"]

    def assigned(text, at):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:].lower().startswith(n)), None)
        if not name:
            return None
        rest = text[at + len(name) :]
        rest = rest[1:] if rest[:1] in ("'", '"') else rest
        rest = rest.lstrip(" ")
        if rest[:1] not in (":", "="):
            return None
        rest = rest[1:].lstrip(" ")
        rest = rest[1:] if rest[:1] in ("'", '"') else rest
        size = next((i for i, c in enumerate(rest) if not (c.isascii() and c.isalnum()) and c not in "+/_.=-"), len(rest))
        return (len(text) - len(rest) + size, size >= 12) if size else None

    def run(letters, start, least):
        def scan(text, at):
            if not text.startswith(start, at):
                return None
            end = next((i for i in range(at + len(start), len(text)) if text[i] not in letters), len(text))
            return (end, end - at >= least) if end > at + len(start) or not start else None

        return scan

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    scans = {"assign": assigned, "access": run(upper, "AKIA", 18), "hex": run("0123456789abcdef", "", 16)}
    for _ in range(400):
        text = "".join(r.choices(parts, k=40))
        expected = []
        for kind, scan in scans.items():
            at = 0
            while at < len(text):
                hit = scan(text, at)
                if hit and hit[0] > at:
                    if hit[1]:
                        expected.append((kind, at, hit[0]))
                    at = hit[0]
                else:
                    at += 1
        places = [len(text[:i].encode()) for i in range(len(text) + 1)]
        got = [(kind, places.index(a), places.index(b)) for kind, a, b in secrets.find_secrets(text.encode()) if kind in secrets.BASE_KINDS]
        assert sorted(got) == sorted(expected), text


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicates.near_duplicates,
        repeated_spans.without_repeats,
        lambda docs: language_model.score_texts(docs, F.lit(False)),
        lambda docs: language_id.identify_languages(docs, F.lit(False)),
        lambda docs: quality_model.quality(docs, docs),
        quality_rules.quality_rules,
        licences.licences,
        lambda docs: packing.pack(docs, TOKENIZER),
        lambda docs: decontamination.contaminated(docs, docs.withColumnRenamed("doc_id", "item_id")),
        secrets.secret_spans,
    ],
)
def test_empty_table(empty, operator):
    assert operator(empty).count() == 0


def test_pipeline_drops_documents_of_similarity_80(spark):
    import corpus_pipeline

    numbered = lambda n: " ".join(f"w{i}" for i in range(n))
    # 96 of 118 and 96 of 122 shingles are shared: 0.81 and 0.79.
    other = numbered(100).replace("w", "v")
    docs = spark.createDataFrame([(1, numbered(100)), (2, numbered(122)), (3, other), (4, numbered(126).replace("w", "v"))], "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {1, 3, 4}


def test_pipeline(spark, documents, tmp_path):
    import corpus_pipeline

    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = documents.filter("doc_id < 60").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents.filter("doc_id = 30").select(F.col("doc_id").alias("item_id"), "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(60)) - kept == {30}
    assert not kept & {*range(100, 105), *range(205, 210)}
    assert {300, 301, 302, 303} <= kept
