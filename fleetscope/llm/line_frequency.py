"""Quality rules: per-document measures, and lines that too many documents of one host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.storage import written
from fleetscope.llm.text import WORD, words

#: A hot line's rows are spread over so many keys when they meet the table of frequent lines.
SALTS = 16

# Word positions lie in the low bits and the window's hash above them, so that sorting plain numbers
# brings equal windows together.
_WINDOWS = """transform(slice(_words, 1, greatest(n_words_ - 2, 0)), (w, i) ->
    shiftleft(xxhash64(w, _words[i + 1], _words[i + 2]), _bits) | i)"""
_REPEATED = """transform(filter(_sorted, (x, i) ->
    coalesce(shiftrightunsigned(x ^ get(_sorted, i - 1), _bits) = 0, false)
    or coalesce(shiftrightunsigned(x ^ get(_sorted, i + 1), _bits) = 0, false)),
    x -> x & (shiftleft(1L, _bits) - 1))"""
# Every repeated window adds its words that the one before it did not cover.
_COVERED = """aggregate(sort_array(_repeated), named_struct('last', -3L, 'n', 0L),
    (a, x) -> named_struct('last', x, 'n', a.n + least(3L, x - a.last)), a -> a.n)"""


def _line_key(line: Column) -> Column:
    """Hash of a line without case, digits' values and differences in white space."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]", "0"), r"[\x20\x09-\x0D]+", " ")
    return F.xxhash64(F.btrim(plain))


def measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document with its word, symbol and repetition counts and the keys of its lines.

    ``docs`` has doc_id, text and the host column; null and empty texts have no words and no lines.
    Result: doc_id, host, n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words (words inside 3-word
    windows that occur twice or more), text_key, and lines (distinct keys with their number of words).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = (
        docs.select("doc_id", F.col(host).alias("host"), text.alias("_text"), words(text).alias("_words"))
        .withColumn("n_words_", F.size("_words"))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD)))
        .withColumn("_bits", F.expr("coalesce(length(bin(n_words_)), 1)"))
        .withColumn("_sorted", F.expr(f"sort_array({_WINDOWS})"))
        .withColumn("_repeated", F.expr(_REPEATED)))
    per_line = F.transform("_lines", lambda x: F.struct(_line_key(x).alias("line"), F.size(words(x)).alias("words")))
    return counted.select(
        "doc_id", "host", F.col("n_words_").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_COVERED).alias("n_repeat_words"), F.xxhash64("_text").alias("text_key"), per_line.alias("lines"))


def frequent_lines(measured: DataFrame, max_share: float, max_documents: int) -> DataFrame:
    """Lines (host, line) that stand in more than ``max_share`` of the different texts of their host, and
    in more than ``max_documents`` of them.

    Copies of one text count once: exact copies are a matter for deduplication, not a sign of a
    template.  Texts without lines do not count.
    """
    texts = measured.where(F.size("lines") > 0).select("host", "text_key").distinct().groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("texts"))
    lines = measured.select("host", "text_key", F.explode(F.array_distinct("lines.line")).alias("line"))
    return (lines.groupBy("host", "line", "text_key").agg(F.lit(1).alias("one"))
            .groupBy("host", "line").agg(F.sum("one").alias("documents"))
            .where(F.col("documents") > max_documents)
            .join(texts, F.col("host").eqNullSafe(F.col("_host")))
            .where(F.col("documents") > max_share * F.col("texts")).select("host", "line", "documents"))


def removed_lines(measured: DataFrame, frequent: DataFrame) -> DataFrame:
    """Per document with frequent lines: doc_id, text_key, words_removed and the keys of those lines."""
    rows = measured.select("doc_id", "text_key", "host", F.explode("lines").alias("l")).groupBy(
        "doc_id", "text_key", "host", F.col("l.line").alias("line")).agg(F.max("l.words").alias("words"), F.count("*").alias("n"))
    salted = frequent.select(F.col("host").alias("_host"), F.col("line").alias("_line"),
                             F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    hit = rows.join(salted, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line"))
                    & (F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)) == F.col("_salt")))
    return hit.groupBy("doc_id", "text_key", "host").agg(
        F.sum(F.col("words") * F.col("n")).alias("words_removed"), F.collect_set("line").alias("removed"))


def judge(docs: DataFrame, host: str = "source", max_share: float = 0.05, max_documents: int = 3, least_left: float = 0.2) -> DataFrame:
    """Measures of every document, with ``base_failed``, ``words_removed``, ``removed`` and ``kept``.

    A document fails the base rules with fewer than 50 words or when over half of its words repeat.
    Lines in more than ``max_share`` of the different texts of a host count as removed, so that the verdict
    does not depend on the host's size; those in ``max_documents`` texts or fewer always stay.  A document
    that keeps less than ``least_left`` of its words is depleted and not kept.  Null hosts form one host.
    Repeated rows give repeated results; an empty table gives an empty table.
    """
    measured = written(measures(docs, host), "measures")
    removed = removed_lines(measured, written(frequent_lines(measured, max_share, max_documents), "frequent")).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("host").alias("_host"),
        "words_removed", "removed")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    gone = F.coalesce("words_removed", F.lit(0))
    # A copy of a row in the same host has the same lines, so this finds one row at most.
    return measured.join(removed, (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key"))
                         & F.col("host").eqNullSafe(F.col("_host")), "left").select(
        *(c for c in measured.columns if c != "lines"), failed.alias("base_failed"), gone.alias("words_removed"),
        "removed", (~failed & (F.col("n_words") - gone >= least_left * F.col("n_words"))).alias("kept"))


def clean(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """``docs`` without rejected documents, and without the frequent lines of those that stay.

    Columns are kept as they are; only ``text`` changes.
    """
    verdicts = judge(docs, host, **limits).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("host").alias("_host"), "removed").distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text_key"))
    kept = rows.join(verdicts, (F.col("_row.doc_id") == F.col("_id")) & (F.col("_text_key") == F.col("_key"))
                     & F.col(f"_row.{host}").eqNullSafe(F.col("_host")))
    left = F.array_join(F.filter(F.split("_row.text", "\n"), lambda x: ~F.array_contains("removed", _line_key(x))), "\n")
    return kept.select(*(F.when(F.col("removed").isNull(), F.col("_row.text")).otherwise(left).alias("text") if c == "text"
                         else F.col(f"_row.`{c}`").alias(c) for c in docs.columns))
