"""Parsing of the agents' text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sample times are written day first, with or without seconds, and carry no zone.
DAY_FIRST_FORMATS = ("dd-MM-yyyy HH:mm:ss", "dd-MM-yyyy HH:mm")

# Landing files are named raw/{feed}_{MAC}_{dd_MM_yyyy}_gw{NNN}.csv; the date is the file (landing) day.
FILE_DAY_PATTERN = r"_(\d{2}_\d{2}_\d{4})_"


def _parse_sql(name: str) -> str:
    cases = " ".join(f"WHEN length(`{name}`) = {len(fmt)} THEN try_to_timestamp(`{name}`, '{fmt}')"
                     for fmt in DAY_FIRST_FORMATS)
    return f"CASE {cases} END"


def parse_day_first(text: Column | str) -> Column:
    """Timestamp of a ``dd-MM-yyyy HH:mm[:ss]`` text; null when empty or in any other format.

    The pattern is chosen by the text's length, so each line is parsed once; a failed parse is an
    exception inside the parser and costs far more than the length test."""
    if isinstance(text, str):
        # The same logic as one SQL expression: a named column costs a single call from Python.
        return F.expr(_parse_sql(text))
    n = F.length(text)
    out = None
    for fmt in DAY_FIRST_FORMATS:
        attempt = F.try_to_timestamp(text, F.lit(fmt))
        out = F.when(n == len(fmt), attempt) if out is None else out.when(n == len(fmt), attempt)
    return out


def written_on(text: Column | str, days) -> Column:
    """True for texts that start with one of ``days`` written day first: every sample time on those
    days does, so this exact pre-filter can be pushed to the file scan before any parsing."""
    c = F.col(text) if isinstance(text, str) else text
    out = None
    for d in days:
        cond = c.startswith(d.strftime("%d-%m-%Y"))
        out = cond if out is None else out | cond
    return out


def minute_of(text: Column | str) -> Column:
    """The parsed sample time cut to its minute (seconds dropped, never rounded up)."""
    if isinstance(text, str):
        return F.expr(f"date_trunc('MINUTE', {_parse_sql(text)})")
    return F.date_trunc("minute", parse_day_first(text))


def file_day(path: Column | str) -> Column:
    """The ``dd_MM_yyyy`` landing day written in a raw file name, as a date."""
    c = F.col(path) if isinstance(path, str) else path
    raw = F.regexp_extract(c, FILE_DAY_PATTERN, 1)
    return F.try_to_date(F.nullif(raw, F.lit("")), "dd_MM_yyyy")


def boot_key(boot_time: Column | str) -> Column:
    """The boot marker: ``boot_time`` text before its second comma, kept as written."""
    c = F.col(boot_time) if isinstance(boot_time, str) else boot_time
    return F.substring_index(c, ",", 2)


def nan_to_null(c: Column | str) -> Column:
    """NaN readings become null, so that comparisons with limits treat them as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
