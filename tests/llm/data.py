"""Small document tables with the odd rows that every text operator must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard int, part double"
SYLLABLES = {"en": "the and ing er th on ha st wh".split(), "de": "ung sch keit ö der ß und ver".split(), "fr": "eau aux é la tre oi ment".split()}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def rows(seed=1, n=60):
    """Invented texts with copies, near copies, shared passages, nulls, blanks and a long text; columns
    named like the operators' own must not disturb them."""
    rng = random.Random(seed)
    texts = []
    passage = prose(rng, "en", 60)
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        text = prose(rng, lang, rng.randint(30, 200))
        if i % 5 == 0:
            text += "\n" + passage
        texts.append((text, lang))
    base = prose(rng, "en", 300).split(" ")
    for i in range(12):  # a family of near copies, and exact copies of its first
        words = list(base)
        words[20 * i] = "changed"
        texts += [(" ".join(words), "en")] + [(" ".join(base), "en")] * (i % 2)
    texts += [(None, "en"), ("", "de"), (" \n\t ", None), ("12 34 !!", "fr"), ("one", None), ("One two", "en"), ("a a a a", "en"), (prose(rng, "de", 30_000), "de"), ("b\r\nc\x0bd\x00e f \U0001F600", None)]
    return [(i, t, lang, None if i % 11 == 0 else f"s{i % 3 if i % 2 else 0}", None, "x", 9, 0.5) for i, (t, lang) in enumerate(texts)]


def documents(spark, seed=1, n=60):
    return spark.createDataFrame(rows(seed, n), SCHEMA).repartition(4)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
