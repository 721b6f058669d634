"""Exact rounded ratios.

Every rate and average in the reports is "rounded to two decimals, halves away
from zero, from exact values".  Dividing in floating point and then rounding
gets halves wrong (23 / 160 * 100 is 14.374999... as a double), and dividing
decimals rounds the quotient once before the final rounding.  Here the whole
computation is integer arithmetic on ``DECIMAL(38,0)``:

    round2(n / d) = sign(n) * floor((|n| * 200 + d) / (2 * d)) / 100

for an integer numerator ``n`` and a positive integer denominator ``d``.  A
zero or null denominator gives null instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_cents(amount: str | Column) -> Column:
    """A DECIMAL(p,2) money value as an exact integer number of cents."""
    return (_col(amount) * 100).cast(_WIDE)


def round_ratio(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """``round(scale * num / den, 2)`` exactly, as a double.

    ``num`` and ``den`` must hold integers (counts, cents, or products of
    them) and ``den`` must not be negative.  Null if ``den`` is 0 or null.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    valid = d.isNotNull() & (d > 0) & n.isNotNull()
    safe_d = F.when(valid, d).otherwise(F.lit(1).cast(_WIDE))
    scaled = F.abs(n) * F.lit(200 * scale).cast(_WIDE) + safe_d
    # `div` is SQL's exact integral division; both operands are non-negative.
    hundredths = F.call_function("div", scaled, safe_d * 2).cast(_WIDE)
    signed = F.when(n < 0, -hundredths).otherwise(hundredths)
    # Exact decimal with two places, converted to the nearest double once.
    value = (signed / F.lit(100).cast("decimal(3,0)")).cast("double")
    return F.when(valid, value).otherwise(F.lit(None).cast("double"))


def pct(part: str | Column, whole: str | Column) -> Column:
    """Percentage ``100 * part / whole`` with two decimals, halves away from zero."""
    return round_ratio(part, whole, 100)


def pct_change(
    current_num: Column, current_den: Column, prior_num: Column, prior_den: Column
) -> Column:
    """Relative change in percent of the ratio c/d against the prior ratio p/q.

    (c/d - p/q) / (p/q) = (c*q - p*d) / (p*d), computed exactly from the
    unrounded parts.  Null when either ratio is undefined or the prior is 0.
    For a plain count pass a denominator of 1.
    """
    c, d = current_num.cast(_WIDE), current_den.cast(_WIDE)
    p, q = prior_num.cast(_WIDE), prior_den.cast(_WIDE)
    defined = (d > 0) & (q > 0) & (p > 0) & c.isNotNull()
    return F.when(defined, round_ratio(c * q - p * d, p * d, 100)).otherwise(
        F.lit(None).cast("double")
    )
