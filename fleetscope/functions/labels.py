"""Human-readable labels for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.rounding import decimal_text

KIB = 1024.0
MIB = 1024.0 ** 2
GIB = 1024.0 ** 3


def speed_text(rate_mb_per_s: Column) -> Column:
    """A rate in MB/s as ``GB/s`` (2 dp), ``MB/s`` (2 dp), ``KB/s`` (1 dp) or ``B/s`` (0 dp) of bytes/s."""
    b = rate_mb_per_s * F.lit(MIB)
    return (F.when(b.isNull(), F.lit(None))
             .when(b >= GIB, F.concat(decimal_text(b / GIB, 2), F.lit(" GB/s")))
             .when(b >= MIB, F.concat(decimal_text(b / MIB, 2), F.lit(" MB/s")))
             .when(b >= KIB, F.concat(decimal_text(b / KIB, 1), F.lit(" KB/s")))
             .otherwise(F.concat(decimal_text(b, 0), F.lit(" B/s"))))


def hours_minutes(minutes: Column, pad: bool = True) -> Column:
    """``{h}h {mm}min`` of a whole number of minutes (hours floored, minutes modulo 60)."""
    m = minutes.cast("long")
    h = F.floor(m / F.lit(60)).cast("long")
    mm = F.pmod(m, F.lit(60))
    fmt = "%dh %02dmin" if pad else "%dh %dmin"
    return F.format_string(fmt, h, mm)


def signed_hours_minutes(minutes: Column) -> Column:
    """``+{h}h {m}min`` / ``-{h}h {m}min`` of a signed whole number of minutes."""
    m = minutes.cast("long")
    sign = F.when(m >= 0, F.lit("+")).otherwise(F.lit("-"))
    a = F.abs(m)
    return F.concat(sign, F.format_string("%dh %dmin", F.floor(a / F.lit(60)).cast("long"), F.pmod(a, F.lit(60))))


def signed_percent(value_2dp: Column) -> Column:
    """``+1.5%`` / ``-0.25%``: a signed percentage with Python's shortest float text."""
    sign = F.when(value_2dp >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(sign, value_2dp.cast("string"), F.lit("%"))


def arrow(current: Column, baseline: Column) -> Column:
    """``▲`` when the figure is at or above the baseline, ``▼`` below it."""
    return F.when(current >= baseline, F.lit("▲")).otherwise(F.lit("▼"))
