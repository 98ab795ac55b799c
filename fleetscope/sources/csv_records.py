"""Records of CSV texts that arrive in blocks, cut anywhere.

A block can end inside a quoted field, a doubled quote or a line break, so where its records begin depends on
all blocks before it.  Each block first reports, for each of the four places in which it could begin, where it
would end: a short word.  Following these words through a file tells where every block really begins.  Then all
blocks are parsed side by side, and only the records that a border cuts are put together again.  No task holds a
file, so one file may be larger than any worker's memory; a single record may not.

The dialect: commas separate fields and spaces before a field are dropped.  A field that then starts with a
double quote runs to its closing quote, with commas and line breaks as text and a doubled quote as one quote;
text after the closing quote is kept.  Other quotes are plain text.  LF or CRLF outside quotes ends a record, as
does the end of the text.  Lines of nothing but spaces are no records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.plans.materialize import shared

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'  # without its closing quote
_FIELD = rf' *+(?:{_QUOTED}"[^,\n]*+|(?!")[^,\n]*+)'
_RECORD = rf"\G(?:{_FIELD},)*+{_FIELD}\n"
_LAST_OPEN = rf' *+(?:{_QUOTED}(?:"[^,\n]*+|\z)|(?!")[^,\n]*+)'  # the end of the text also closes a quote

#: Where a block can begin, and a text that leads there from the start of a field: at that start, in an unquoted
#: field, inside quotes, and after a quote that the next character may double.
_PLACES = {"s": "", "u": "x", "q": '"', "c": '""'}
_LETTERS = "".join(_PLACES)
#: Blocks whose words are followed in one go.
_RUN = 1024


def _line_breaks(text: Column | str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def _letter(word: Column, place: Column) -> Column:
    """The letter of ``word`` for a block that begins at ``place``."""
    return F.substr(word, F.position(place, F.lit(_LETTERS)), F.lit(1))


def _follow(words: Column, start: Column) -> Column:
    """The places at which blocks begin, one letter each, and the place at which the last one ends."""
    return F.aggregate(words, start, lambda path, word: F.concat(path, _letter(word, F.right(path, F.lit(1)))))


def _summaries(blocks: DataFrame) -> DataFrame:
    """Per block: ``ends``, the place it ends at for each place it may begin at; ``cuts``, whether a record ends
    in it (1 or 0, likewise); its line breaks; and those before its first character that is not blank."""
    rest = {p: F.regexp_replace(F.concat(F.lit(lead), "texto"), _RECORD, "") for p, lead in _PLACES.items()}
    left = blocks.withColumns({f"rest_{p}": r for p, r in rest.items()})
    left = left.withColumns({f"field_{p}": F.regexp_replace(f"rest_{p}", rf"\G{_FIELD},", "") for p in _PLACES})

    def place(p: str) -> Column:
        field = F.col(f"field_{p}")
        return (F.when(field.rlike(r"\A *+\z"), "s").when(field.rlike(rf"\A *+{_QUOTED}\z"), "q")
                .when(field.rlike(rf'\A *+{_QUOTED}"\z'), "c").otherwise("u"))

    cut = lambda p: F.when(F.length(f"rest_{p}") < F.length("texto") + len(_PLACES[p]), "1").otherwise("0")
    blank = F.regexp_extract("texto", r"\A[ \r\n]*+", 0)
    return left.select("arquivo", "bloco", F.concat(*map(place, _PLACES)).alias("ends"), F.concat(*map(cut, _PLACES)).alias("cuts"),
                       _line_breaks("texto").alias("breaks"),
                       F.when(F.length(blank) < F.length("texto"), _line_breaks(blank)).alias("blank_lines"))


def _beginnings(summaries: DataFrame) -> DataFrame:
    """(arquivo, bloco, place): where each block begins.  Runs of blocks are followed first, then the runs of a file."""
    run = F.floor(F.col("bloco") / _RUN).alias("run")
    runs = summaries.groupBy("arquivo", run).agg(F.array_sort(F.collect_list(F.struct("bloco", "ends"))).alias("blocks"))
    through = F.concat(*(F.right(_follow(F.col("blocks.ends"), F.lit(p)), F.lit(1)) for p in _PLACES))
    files = (runs.select("arquivo", F.struct("run", through.alias("ends")).alias("r"))
             .groupBy("arquivo").agg(F.array_sort(F.collect_list("r")).alias("runs")))
    starts = (files.withColumn("path", _follow(F.col("runs.ends"), F.lit("s")))
              .select("arquivo", "path", F.posexplode("runs.run").alias("i", "run"))
              .select("arquivo", "run", F.substr("path", F.col("i") + 1, F.lit(1)).alias("start")))
    return (runs.join(starts, ["arquivo", "run"]).withColumn("path", _follow(F.col("blocks.ends"), F.col("start")))
            .select("arquivo", "path", F.posexplode("blocks.bloco").alias("i", "bloco"))
            .select("arquivo", "bloco", F.substr("path", F.col("i") + 1, F.lit(1)).alias("place")))


def _placed(summaries: DataFrame) -> DataFrame:
    """Per block its ``place``, the line it begins on, the block in which the record that it continues began
    (``since``; -1 for the start of the file) and the file's first line and block that are not blank."""
    before = Window.partitionBy("arquivo").orderBy("bloco").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("arquivo")
    cuts = _letter(F.col("cuts"), F.col("place")) == "1"
    lines = summaries.join(_beginnings(summaries), ["arquivo", "bloco"]).withColumns({
        "line": F.coalesce(F.sum("breaks").over(before), F.lit(0)) + 1,
        "since": F.coalesce(F.max(F.when(cuts, F.col("bloco"))).over(before), F.lit(-1))})
    return lines.select("arquivo", "bloco", "place", "line", "since",
                        F.min(F.col("line") + F.col("blank_lines")).over(file).alias("first_line"),
                        F.min(F.when(F.col("blank_lines").isNotNull(), F.col("bloco"))).over(file).alias("first_block"))


def _records(blocks: DataFrame, carry: str) -> DataFrame:
    """(arquivo, linha, record, ``carry``) of placed blocks; ``carry`` is a column that is equal in all blocks of a file."""
    lead = F.element_at(F.create_map(*(F.lit(x) for pair in _PLACES.items() for x in pair)), F.col("place"))
    opened = blocks.withColumns({"lead": F.length(lead), "text": F.concat(lead, "texto")})
    parts = opened.select("arquivo", "bloco", "line", carry, F.posexplode(F.regexp_extract_all("text", F.lit(f"({_RECORD})"), F.lit(0))).alias("pos", "record"))
    earlier = Window.partitionBy("arquivo", "bloco").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    whole = (parts.withColumn("linha", F.col("line") + F.sum(_line_breaks("record")).over(earlier)).where("pos > 0")
             .select("arquivo", "linha", "record", carry))

    # What stands before a block's first record end continues an earlier block; what follows its last one begins a record.
    head, tail = F.regexp_extract("text", _RECORD, 0), F.regexp_replace("text", _RECORD, "")
    own = lambda text: F.substr(text, F.col("lead") + 1)
    edges = opened.withColumns({"head": head, "tail": tail})
    piece = lambda key, line, text, ended: F.struct(key.alias("key"), F.col("bloco"), line.alias("line"), text.alias("text"), F.lit(ended).alias("ended"))
    tail_line = F.col("line") + _line_breaks("texto") - _line_breaks("tail")
    pieces = F.when(F.col("head") == "", F.array(piece(F.col("since"), F.col("line"), own("tail"), False))).otherwise(
        F.array(piece(F.col("since"), F.col("line"), own("head"), True), piece(F.col("bloco"), tail_line, F.col("tail"), False)))
    # A record that no border cuts has one piece.  Pieces of a record come from different blocks.
    joined = (edges.select("arquivo", carry, F.explode(pieces).alias("p")).groupBy("arquivo", "p.key")
              .agg(F.min("p.line").alias("linha"), F.array_sort(F.collect_list(F.struct("p.bloco", "p.text"))).alias("texts"),
                   F.max("p.ended").alias("ended"), F.first(carry).alias(carry))
              .withColumn("record", F.array_join("texts.text", "")))
    ends = lambda df, ended: df.withColumn("record", F.when(ended, F.regexp_replace("record", r"\r?\n\z", "")).otherwise(F.col("record")))
    return (ends(whole, F.lit(True)).unionByName(ends(joined, F.col("ended")).select("arquivo", "linha", "record", carry))
            .where(~F.col("record").rlike(r"\A *+\z")))


def _fields(record: str) -> Column:
    return F.regexp_extract_all(record, F.lit(rf"\G({_LAST_OPEN})(?:,|\z)"), F.lit(1))


def _value(field: Column) -> Column:
    """The text that a field stands for; null when empty."""
    text = F.ltrim(field)
    quoted = rf'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?(.*)\z'
    inner = F.replace(F.regexp_extract(text, quoted, 1), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(text.startswith('"'), F.concat(inner, F.regexp_extract(text, quoted, 2))).otherwise(text), F.lit(""))


def csv_records(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The records of all files, with ``columns`` as text.

    ``blocks`` has arquivo, bloco (a whole number that rises through the file) and texto; a repeated block counts
    once and a null text is empty.  A file's first record is its header: names are trimmed, the first of equal
    names counts.  ``linha`` is the line that a record starts on, the file's first being 1.  Missing columns and
    missing or empty fields are null; other columns and surplus fields are ignored.
    """
    blocks = blocks.groupBy("arquivo", "bloco").agg(F.coalesce(F.first("texto", ignorenulls=True), F.lit("")).alias("texto"))
    placed = shared(_placed(_summaries(blocks)))
    # Blocks up to the first record end after the header's start hold the whole header.
    opening = _records(blocks.join(placed.where("since <= first_block"), ["arquivo", "bloco"]), "first_line")
    names = F.transform(_fields("record"), lambda f: F.trim(_value(f)))
    headers = (opening.where("linha = first_line").withColumn("names", names)
               .select("arquivo", F.array(*(F.array_position("names", c).cast("int") for c in columns)).alias("at")))
    start = placed.select("arquivo", "bloco", "place", "line", "since", "first_line").join(headers, "arquivo")
    found = _records(blocks.join(start.withColumn("header", F.struct("first_line", "at")), ["arquivo", "bloco"]), "header")
    fields = found.where("linha > header.first_line").withColumn("fields", _fields("record"))
    value = lambda i: F.when(F.col("header.at")[i] > 0, _value(F.get("fields", F.col("header.at")[i] - 1)))
    return fields.select("arquivo", "linha", *(value(i).alias(c) for i, c in enumerate(columns)))
