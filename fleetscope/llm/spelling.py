"""Spelling variants: words one edit apart, found by pivotal grams, and the usual form of each."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.storage import written

#: Runs of Latin letters; two of them follow each other in at most some 8,100 ways.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Different words a task counts before it hands them on.
HELD_WORDS = 500_000
#: Texts from this length on are not split into words all at once.
LONG_TEXT = 1 << 20


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word, n.  Only A-Z are lower-cased; null texts have no words."""

    def handed_on(counts: Counter) -> pa.RecordBatch:
        lower = Counter()
        for word, n in counts.items():
            lower[word.translate(_LOWER)] += n
        return pa.record_batch({"word": pa.array(lower.keys(), pa.string()), "n": pa.array(lower.values(), pa.int64())})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch["text"]:
                text = value.as_py() or ""
                counts.update(RUN.findall(text) if len(text) < LONG_TEXT else (m[0] for m in RUN.finditer(text)))
                if len(counts) > HELD_WORDS:
                    yield handed_on(counts)
                    counts = Counter()
        yield handed_on(counts)

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signature(word: str, frequency: dict[str, int]) -> list[tuple[str, int, bool]]:
    """The rarest bigrams of a word of four letters or more: gram, position and whether it is a pivot.

    These are the three rarest and any equal to the third.  The two pivots share no letter, and no two such
    grams are rarer together; one edit leaves at least one of them whole.
    """
    grams = [(frequency[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1)]
    limit = sorted(grams)[2][:2]
    rare = [g for g in grams if g[:2] <= limit]
    # first[i]: the rarest gram up to the i-th one, so that each later gram finds its best partner at once.
    first, best = [], None
    for i, (n, _, at) in enumerate(rare):
        free = next((j for j in range(i - 1, -1, -1) if rare[j][2] + 2 <= at), None)
        if free is not None and (best is None or n + first[free][0] < best[0]):
            best = (n + first[free][0], {first[free][2], at})
        first.append(min(first[-1], rare[i]) if first else rare[i])
    return [(gram, at, at in best[1]) for _, gram, at in rare]


def _keys_after(end: Column, rest: Column) -> list[Column]:
    """Keys that a word shares with a near one if the edit lies behind letter ``end`` and the near word has
    ``rest`` letters there: the edit leaves one half of them, with all letters up to ``end``, as it is."""
    half = F.shiftright(rest, 1)
    return [F.xxhash64(F.lit(0), F.left("word", end + half)), F.xxhash64(F.lit(1), F.left("word", end), F.right("word", rest - half))]


def _keys_before(kept: Column, rest: Column) -> list[Column]:
    """The same if the edit lies before the last ``kept`` letters and the near word has ``rest`` letters there."""
    half = F.shiftright(rest, 1)
    return [F.xxhash64(F.lit(2), F.left("word", half), F.right("word", kept)), F.xxhash64(F.lit(3), F.right("word", kept + rest - half))]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: word, n, near, near_n.

    ``words`` has word (unique, at least four letters) and n.  Each pair appears in both directions.  Of two
    near words, the one whose rare grams end earlier in the order of rarity has its whole pivots among the rare
    grams of the other.  The edit lies behind its first pivot or before its second, so one of them stands at
    the same distance from the start or the end, with the same letters up to there.
    """
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    frequency = {r["gram"]: r["count"] for r in words.select(F.explode(bigrams).alias("gram")).groupBy("gram").count().collect()}

    @F.pandas_udf("array<struct<at:int,pivot:int>>")
    def rare_grams(word: pd.Series) -> pd.Series:
        def of(w: str) -> list[dict]:
            grams = signature(w, frequency)
            first = min(at for _, at, pivot in grams if pivot)
            return [{"at": at, "pivot": 1 + (at > first) if pivot else 0} for _, at, pivot in grams]

        return word.map(of)

    grams = written(words.select("word", "n", F.explode(rare_grams("word")).alias("g")).select("word", "n", "g.*"), "grams")
    end, kept = F.col("at") + 2, F.length("word") - F.col("at")
    behind, before = F.length("word") - end, F.col("at")
    others = grams.select("word", "n", F.explode(F.array(*_keys_after(end, behind), *_keys_before(kept, before))).alias("key"))
    near_lengths = lambda keys, place, rest: F.array(*(k for d in (-1, 0, 1) for k in keys(place, F.greatest(rest + d, F.lit(0)))))
    sought = F.when(F.col("pivot") == 1, near_lengths(_keys_after, end, behind)).otherwise(near_lengths(_keys_before, kept, before))
    pivots = grams.where("pivot > 0").select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(F.array_distinct(sought)).alias("key"))
    met = pivots.join(others, "key").where(F.levenshtein("a", "word", 1) == 1)
    a, b = F.struct(F.col("a").alias("word"), F.col("a_n").alias("n")), F.struct("word", "n")
    pairs = met.select(F.least(a, b).alias("x"), F.greatest(a, b).alias("y")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("p"))
    return both.select(F.col("p.x.word").alias("word"), F.col("p.x.n").alias("n"), F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where a chain of forms ends, per word: word, root.  Each round doubles how far a word looks."""
    known = written(forms, "roots")
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        known = written(known.select("word", "root").join(further, "root", "left"), "roots")
        if known.where("further is not null").isEmpty():
            return known.select("word", "root")
        known = known.select("word", F.coalesce("further", "root").alias("root"))


def variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Every word of ``docs`` (column text) with the form it is a variant of.

    Words have at least ``min_letters`` (four or more) letters and occur ``min_count`` times.  A word's form is
    the most frequent word one edit away, if that occurs ``ratio`` times as often; ties go to the first in code
    point order.  Result: word, n, n_near (words one edit away), form and form_n (null if it has none) and
    root, where following the forms ends.  Null and empty texts have no words; repeated rows count repeatedly.
    """
    words = written(count_words(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    nearest = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), nearest.alias("best"), F.first("n").alias("n"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    near = written(near.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "near")
    roots = _roots(near.where("form is not null").select("word", F.col("form").alias("root")))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
