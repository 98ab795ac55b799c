"""Personal data in texts: patterns with checks, and boosted trees that judge further candidates."""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.storage import written

KINDS = ("email", "ip", "card", "phone")
# Possessive groups keep long runs of digits from filling the stack.  A local part or number begins
# where its run of characters does, or right after the previous match; that keeps the search linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: High-recall generators: spelled-out addresses, and anything that looks like a longer number.
GENERATORS = {
    "address": r"(?i)(?:(?<![A-Z0-9._%+-])|\G)[A-Z0-9._%+-]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?[A-Z0-9-]{1,63}\x20?(?:\.|[\[(]dot[\])])\x20?[A-Z]{2,}+(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Z]{2,}+)*+",
    "number": r"[+(]?[0-9][().\x20/0-9-]{5,40}[0-9]",
}
#: Characters of a text in which spans are replaced at once.
BLOCK = 4096
#: For each checked find, at most so many in another spelling are thought possible.
MOST_RESPELLED = 20
FEATURES = ("digits", "length", "groups", "longest", "dots", "dashes", "spaces", "slashes", "brackets", "at_sign",
            "luhn", "named", "letter_before", "letter_after")


def _luhn(digits: Column) -> Column:
    """Whether the check digit holds; ``digits`` has digits only."""
    total = F.aggregate(
        F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(0).alias("i")),
        lambda a, x: F.struct((a.sum + F.when(a.i % 2 == 0, F.coalesce(x.try_cast("int"), F.lit(0))).otherwise(
            F.coalesce(x.try_cast("int"), F.lit(0)) * 2 - F.when(F.coalesce(x.try_cast("int"), F.lit(0)) > 4, 9).otherwise(0))).alias("sum"),
            (a.i + 1).alias("i")), lambda a: a.sum)
    return total % 10 == 0


def _valid(kind: Column, hit: Column) -> Column:
    """The check that a match of the pattern of its kind must pass."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    n = F.length(digits)
    part = lambda x: F.regexp_replace(x, "^0+", "")
    small = F.forall(F.split(hit, r"\."), lambda x: F.when(F.length(part(x)) <= 3, F.coalesce(part(x).try_cast("int"), F.lit(0)) <= 255).otherwise(False))
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when(kind == "card", F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def _matches(text: Column, name: str, pattern: str) -> Column:
    """All matches of a pattern with the length of the text before each, counted from the match before,
    and a little context."""
    both = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    return F.flatten(F.transform(F.array(both), lambda m: F.transform(m.hits, lambda hit, i: F.struct(
        F.lit(name).alias("kind"), i.alias("i"), F.length(F.get(m.gaps, i)).alias("gap"), hit.alias("hit"),
        F.right(F.get(m.gaps, i), F.lit(16)).alias("left"), F.left(F.get(m.gaps, i + 1), F.lit(1)).alias("right")))))


def _key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def candidates(docs: DataFrame) -> DataFrame:
    """All matches of all patterns and generators: doc_id, text_key, kind, start, end, hit, left, right.

    Positions count code points; the end is exclusive.  Rows with equal doc_id and text count once.
    """
    text = F.col("text")
    found = reduce(F.concat, (
        F.when(text.contains("@") if name == "email" else text.rlike("[0-9@]") if name != "address" else text.rlike("(?i)@|[\\[(]at[\\])]"), _matches(text, name, p))
        .otherwise(F.array().cast("array<struct<kind:string,i:int,gap:int,hit:string,left:string,right:string>>"))
        for name, p in {**PATTERNS, **GENERATORS}.items()))
    keyed = docs.select("doc_id", _key(text).alias("text_key"), found.alias("found"))  # one hash per text, not one per match
    rows = keyed.select("doc_id", "text_key", F.explode("found").alias("m")).select("doc_id", "text_key", "m.*").dropDuplicates(
        ["doc_id", "text_key", "kind", "i"])
    until = Window.partitionBy("doc_id", "text_key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("hit")).over(until)
    return rows.withColumn("end", end.cast("long")).withColumn("start", F.col("end") - F.length("hit")).drop("i", "gap")


def features(found: DataFrame) -> DataFrame:
    """Format and context of candidates as numbers."""
    hit, left = F.col("hit"), F.col("left")
    digits = F.regexp_replace(hit, "[^0-9]", "")
    count = lambda p: F.regexp_count(hit, F.lit(p)).cast("double")
    runs = F.regexp_extract_all(hit, F.lit("[0-9]+"), F.lit(0))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return found.withColumns({
        "digits": F.length(digits).cast("double"), "length": F.length(F.ltrim(hit, F.lit("+"))).cast("double"), "groups": F.size(runs).cast("double"),
        "longest": F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)).cast("double"), "dots": count(r"\."), "dashes": count("-"),
        "spaces": count(r"\x20"), "slashes": count("/"), "brackets": count(r"[()\[\]]"), "at_sign": count("@"),
        "luhn": flag(F.when(F.length(digits).between(12, 19), _luhn(digits))),
        "named": flag(left.rlike(r"(?i)(tel|phone|call|fax|mobile|card|visa|mail|contact|ip|addr)\w*\W*$")),
        "letter_before": flag(left.rlike(r"\p{L}$")), "letter_after": flag(F.col("right").rlike(r"^\p{L}"))})


def respelled(base: DataFrame) -> DataFrame:
    """Checked finds in spellings that the patterns miss, as the generators would find them."""
    hit = F.col("hit")
    address = lambda at, dot: F.concat(F.split_part(hit, F.lit("@"), F.lit(1)), F.lit(at), F.replace(F.split_part(hit, F.lit("@"), F.lit(2)), F.lit("."), F.lit(dot)))
    plain = F.substring(hit, 2, 100)
    other = (F.when(F.col("kind") == "email", F.array(address(" (at) ", "."), address(" (at) ", " (dot) "), address("(at)", "(dot)"), address(" @ ", ".")))
             .when(F.col("kind") == "phone", F.array(plain, F.concat(F.lit("00"), plain)))
             .when(F.col("kind") == "card", F.array(F.regexp_replace(F.regexp_replace(hit, "[^0-9]", ""), "([0-9]{4})(?=[0-9])", "$1."))))
    kind = F.when(F.col("kind") == "email", "address").otherwise("number")
    return base.withColumns({"hit": F.explode(other), "kind": kind}).where(
        reduce(Column.__or__, ((F.col("kind") == k) & F.col("hit").rlike(f"^(?:{p})$") for k, p in GENERATORS.items())))


def _counted(rows: DataFrame) -> DataFrame:
    """How many of ``rows`` (n) share half, label, kind, features, form and first digit."""
    hit = F.lower("hit")
    form = F.when(F.col("kind") == "number", F.regexp_replace(F.ltrim(hit, F.lit("+")), "[0-9]", "9")).otherwise(
        F.regexp_replace(F.regexp_replace(F.translate(hit, "[]", "()"), r"\x20?([()])\x20?", "$1"), r"[a-z0-9._%+-]+(?<!\.)", "a"))
    first = F.regexp_extract("hit", r"^[+(]*([0-9]?)", 1)
    return rows.groupBy("half", "label", "respelled", "kind", *FEATURES, form.alias("form"), first.alias("first")).agg(F.count("*").alias("n"))


def _chances(counted: DataFrame) -> DataFrame:
    """``counted`` with ``chance``, how likely each of its rows is personal data; 1 for known ones.

    Personal data is taken to stand in the same contexts however it is spelled.  So of the unknown
    candidates of one form, those that are personal data spread over the contexts as the respelled finds of
    that form do, and the context with the fewest unknown ones for its finds bounds their number.
    """
    cell = Window.partitionBy("form", "luhn", "named", "letter_before", "letter_after", "first")
    unknown, finds = F.col("unknown"), F.col("finds")
    bound = F.when(finds > 0, F.pow(F.sqrt(unknown) + 2, 2) / finds)  # four standard deviations above the count
    ratio = F.least(F.lit(MOST_RESPELLED), F.min(bound).over(Window.partitionBy("form")))
    number = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0)).over(cell)
    return (counted.withColumns({"unknown": number(F.col("label") == 0), "finds": number(F.col("respelled"))})
            .withColumn("chance", F.when(F.col("label") == 1, 1.0).otherwise(F.coalesce(F.least(F.lit(1.0), ratio * finds / unknown), F.lit(0.0))))
            .drop("unknown", "finds"))


def overlapping(others: DataFrame, base: DataFrame) -> DataFrame:
    """``others`` with ``label``: 1 if the span overlaps one of ``base`` in the same text, else 0.

    A span overlaps one that begins before its end if the greatest end of all those lies behind its start.
    So one sorted pass over a text's spans is enough, however many it has.
    """
    borders = others.select("doc_id", "text_key", F.col("end").alias("at"), F.lit(0).alias("from_base"), F.lit(None).cast("long").alias("reach"), F.struct(*others.columns).alias("other"))
    borders = borders.unionByName(base.select("doc_id", "text_key", F.col("start").alias("at"), F.lit(1).alias("from_base"), F.col("end").alias("reach")), allowMissingColumns=True)
    before = Window.partitionBy("doc_id", "text_key").orderBy("at", "from_base").rowsBetween(Window.unboundedPreceding, -1)
    marked = borders.withColumn("reach", F.max("reach").over(before)).where("from_base = 0")
    return marked.select("other.*", F.coalesce(F.col("reach") > F.col("other.start"), F.lit(False)).cast("double").alias("label"))


def _trees(examples: DataFrame, seed: int) -> GBTClassificationModel:
    """Boosted trees for weighted ``examples`` (features, label, n).

    Spark looks for the places where trees may split in a sample of 10,000 rows, or of the square of the
    number of bins if that is more.  So there are enough bins for the sample to be all rows.
    """
    rows = examples.count()
    bins = 32 if rows <= 10_000 else isqrt(rows) + 1
    return GBTClassifier(maxIter=8, maxDepth=4, maxBins=bins, seed=seed, weightCol="n").fit(examples)


def judged(base: DataFrame, others: DataFrame, precision: float = 0.95, seed: int = 3) -> DataFrame:
    """Those of ``others`` that the trees take for personal data and that overlap no span of ``base``.

    Candidates that overlap a checked span are examples of personal data, and so are checked finds
    rewritten into other spellings.  The rest are unknown: they count by their chance of being personal
    data.  All candidates are examples; equal ones are one row with a weight.  The documents form two halves.
    Each half is judged by trees that learned from the other, and sets their threshold for each generator: the
    lowest score at which ``precision`` of its unknown candidates above it are personal data.  With too few
    examples of either kind nothing is added.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")
    marked = written(features(overlapping(others, base)).select(*others.columns, "label", half.alias("half"), *FEATURES), "candidates")
    known = features(respelled(base)).select(*others.columns, F.lit(1.0).alias("label"), half.alias("half"), *FEATURES)
    counted = written(_counted(marked.withColumn("respelled", F.lit(False)).unionByName(known.withColumn("respelled", F.lit(True)))), "counted")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    sums = _chances(counted).groupBy("half", "kind", *FEATURES, F.round("chance").alias("label"), (F.col("label") == 0).alias("unknown")).agg(
        F.sum("n").cast("double").alias("n"), F.sum(F.col("n") * F.col("chance")).alias("right"))
    examples = written(vectors.transform(sums).select("half", "kind", "features", "label", "unknown", "n", "right"), "examples")
    counts = {(r["half"], r["label"]): r["n"] for r in examples.groupBy("half", "label").agg(F.sum("n").alias("n")).collect()}  # four rows at most
    if min(counts.get((h, x), 0) for h in (0, 1) for x in (0.0, 1.0)) < 10:
        return marked.where(F.lit(False)).select(*others.columns)

    def found(half: int) -> DataFrame:
        trees = _trees(examples.where(F.col("half") != half), seed)
        scored = lambda rows: trees.transform(rows.where(F.col("half") == half)).withColumn("score", vector_to_array("probability")[1])
        above = Window.partitionBy("kind").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
        weight = F.when(F.col("unknown"), 1.0).otherwise(1e-6)  # known ones decide only where no unknown one scores as high
        scores = scored(examples).groupBy("kind", "score").agg(F.sum(weight * F.col("n")).alias("n"), F.sum(weight * F.col("right")).alias("right"))
        limits = scores.select("kind", "score", (F.sum("right").over(above) / F.sum("n").over(above)).alias("share")).where(
            F.col("share") >= precision).groupBy("kind").agg(F.min("score")).collect()  # one row per generator
        enough = reduce(Column.__or__, ((F.col("kind") == kind) & (F.col("score") >= limit) for kind, limit in limits), F.lit(False))
        return scored(vectors.transform(marked.where("label = 0"))).where(enough).select(*others.columns)

    return found(0).union(found(1))


def spans(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """Per document with personal data: doc_id, text_key and spans, an array of (start, kind_no, end, kind,
    base, covered) in order of start and kind; ``covered`` is the last end of all spans before it.

    ``docs`` has doc_id and text; null texts have no spans.  Matches of the patterns that pass their check
    are base spans and always stay; the trees add others.
    """
    found = written(candidates(docs), "matches")
    number = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    base = found.where(F.col("kind").isin(*KINDS) & _valid(F.col("kind"), F.col("hit")))
    others = judged(base, found.where(~F.col("kind").isin(*KINDS)), precision)
    digits = F.length(F.regexp_replace("hit", "[^0-9]", ""))
    kind = F.when(F.col("kind") == "address", "email").when(F.col("hit").rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "ip").when(digits >= 12, "card").otherwise("phone")
    every = base.withColumn("base", F.lit(True)).unionByName(others.withColumn("kind", kind).withColumn("base", F.lit(False)))
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", "kind_no", "end").rowsBetween(Window.unboundedPreceding, -1)
    every = every.withColumn("kind_no", number(F.col("kind"))).withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return every.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind_no", "end", "kind", "base", "covered"))).alias("spans"))


def with_spans(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its ``spans``; an empty array where there are none."""
    found = written(spans(docs, precision), "spans").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans")
    rows = docs.select(F.struct("*").alias("row"), _key(F.col("text")).alias("_text_key"))
    # The spans grow with the documents, so both sides are shuffled at every size.
    return rows.join(found.hint("merge"), (F.col("row.doc_id") == F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left").select(
        "row", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))


def _covered(text: Column, spans: Column) -> Column:
    """``text`` with its spans replaced.  It is cut into blocks first, as reaching a place in a string takes
    time in proportion to what lies before it."""
    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, (start % BLOCK + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

    def clean(m: Column) -> Column:
        pieces = F.transform(m["spans"], lambda x: F.when(x["start"] >= x["covered"], F.concat(
            between(m["blocks"], x["covered"], x["start"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(""))
        end = F.array_max(F.transform(m["spans"], lambda x: x["end"]))
        return F.concat(F.array_join(pieces, ""), between(m["blocks"], end, m["length"].cast("long")))

    blocks = F.regexp_extract_all(text, F.lit(f"[\\s\\S]{{1,{BLOCK}}}"), F.lit(0))
    bound = F.struct(blocks.alias("blocks"), spans.alias("spans"), F.length(text).alias("length"))
    return F.transform(F.array(bound), clean)[0]  # an array of one, so that the blocks are cut once


def redacted(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[EMAIL]``; all other columns stay.

    Overlapping spans are covered together.  Null texts stay null.
    """
    found = with_spans(docs, precision)
    clean = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(_covered(F.col("row.text"), F.col("spans")))
    return found.select(*(clean.alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
