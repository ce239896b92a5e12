import random

import pytest

WORDS = {
    "en": "the of and to in is that it was for on are with as his they be at one have this from".split(),
    "de": "der die und den von zu das mit sich des auf nicht ein ist im dem eine als auch es an".split(),
}


def prose(seed: int, length: int, lang: str = "en") -> str:
    """Made-up prose: common words between invented ones."""
    r = random.Random(seed)
    syllables = ["ran", "tel", "mis", "ork", "ven", "dul"] if lang == "en" else ["sch", "ung", "keit", "ber", "zug", "ach"]
    word = lambda: r.choice(WORDS[lang]) if r.random() < 0.5 else "".join(r.choices(syllables, k=r.randint(2, 4)))
    return " ".join(word() for _ in range(length)) + "."


#: Null and empty texts, white space, one word, repeated rows, a null id and a very long text.
ODD = [
    (900, None, None),
    (901, "", "en"),
    (902, " \t\n", None),
    (903, "word", "en"),
    (904, "12 34 !!", "de"),
    (905, "same row twice", "en"),
    (905, "same row twice", "en"),
    (906, "ÀÉÎ ß x <|endoftext|> 'tis", "de"),
    (907, prose(7, 30_000), "en"),
]


@pytest.fixture(scope="session")
def documents(spark):
    """Prose in two languages with copies, near copies and odd rows; extra columns clash with results."""
    rows = [(i, prose(i, 80 + i, "de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en") for i in range(60)]
    rows += [(100 + i, rows[i][1], rows[i][2]) for i in range(5)]
    rows += [(200 + i, rows[i][1] + " and one more", rows[i][2]) for i in range(5, 10)]
    rows += [(300 + i, prose(1000 + i, 40) + " " + rows[20][1], "en") for i in range(4)]
    rows += ODD
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, lang string, n int, kept string").repartition(4)


@pytest.fixture(scope="session")
def empty(documents):
    return documents.filter("false")
