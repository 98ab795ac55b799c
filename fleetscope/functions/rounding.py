"""The two rounding rules the published figures follow.

``round_half_even`` scales, rounds to the nearest integer with ties to even and scales back; it is the rule
for unit conversions and most report percentages.  ``round_binary_exact`` rounds the exact binary value
of the double (so 2.675, stored as 2.67499..., gives 2.67); it is the rule for availability and ticket
figures.  They differ on about 4 % of two-decimal inputs, and rounded values feed thresholds, so each
operator states which one it uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """``rint(x * 10^d) / 10^d``: ties of the scaled value go to the even integer."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def decimal_text(c: Column | str, digits: int) -> Column:
    """Fixed-point text of the exact binary value, ``.`` as separator and no grouping."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", _col(c), F.lit(pattern))


def round_binary_exact(c: Column | str, digits: int) -> Column:
    """Round the exact binary value of a double to ``digits`` decimals (ties to even)."""
    return decimal_text(c, digits).try_cast("double")


def hundredths(c: Column | str) -> Column:
    """An already rounded 2-dp value as an exact count of hundredths, for drift-free sums and means."""
    return F.rint(_col(c) * F.lit(100.0)).cast("long")
