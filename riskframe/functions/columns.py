"""Null-aware Column expressions used across the jobs.

All are built from Spark built-ins so they stay inside whole-stage code
generation.  Spark's ``least``/``greatest`` skip nulls, which would turn a
missing value into the cap; the caps here keep nulls null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cap_upper(c: str | Column, hi) -> Column:
    """``min(c, hi)``; null stays null."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(c, F.lit(hi)))


def cap_lower(c: str | Column, lo) -> Column:
    """``max(c, lo)``; null stays null."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(c, F.lit(lo)))


def clamp(c: str | Column, lo, hi) -> Column:
    """``c`` limited to ``[lo, hi]``; null stays null."""
    return cap_upper(cap_lower(c, lo), hi)


def band_right_closed(c: str | Column, edges: Sequence[float]) -> Column:
    """Band number 1..len(edges)+1 with right-closed bands ``(e[i-1], e[i]]``."""
    c = col_of(c)
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(edges):
        expr = expr.when(c <= F.lit(edge), F.lit(i + 1))
    return expr.otherwise(F.lit(len(edges) + 1))


def title_trim(c: str | Column) -> Column:
    """Trim blanks and write the word in title case, so ``' DIESEL'`` is ``Diesel``."""
    return F.initcap(F.trim(col_of(c)))


def safe_ln(c: str | Column) -> Column:
    """Natural log, null unless the argument is positive."""
    c = col_of(c)
    return F.when(c > 0, F.ln(c))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, null when the denominator is zero or null."""
    return F.try_divide(col_of(num), col_of(den))


def xlogy_over(y: str | Column, mu: str | Column) -> Column:
    """``y * ln(y / mu)`` with the convention ``0 * ln 0 = 0``."""
    y, mu = col_of(y), col_of(mu)
    return F.when(y == 0, F.lit(0.0)).otherwise(y * F.ln(F.try_divide(y, mu)))


def poisson_unit_deviance(y: str | Column, mu: str | Column) -> Column:
    """``2 (mu - y + y ln(y/mu))``."""
    y, mu = col_of(y), col_of(mu)
    return F.lit(2.0) * (mu - y + xlogy_over(y, mu))


def gamma_unit_deviance(y: str | Column, mu: str | Column) -> Column:
    """``2 ((y - mu)/mu + ln(mu/y))``."""
    y, mu = col_of(y), col_of(mu)
    return F.lit(2.0) * ((y - mu) / mu + F.ln(mu / y))


def tweedie_unit_deviance(y: str | Column, mu: str | Column, p: float) -> Column:
    """Tweedie unit deviance of power ``p``; Poisson at 1 and gamma at 2."""
    y, mu = col_of(y), col_of(mu)
    if p == 1.0:
        return poisson_unit_deviance(y, mu)
    if p == 2.0:
        return gamma_unit_deviance(y, mu)
    a, b = 1.0 - p, 2.0 - p
    y_term = F.when(y == 0, F.lit(0.0)).otherwise(F.pow(y, F.lit(b)) / F.lit(a * b)) if b > 0 \
        else F.pow(y, F.lit(b)) / F.lit(a * b)
    return F.lit(2.0) * (y_term - y * F.pow(mu, F.lit(a)) / F.lit(a)
                         + F.pow(mu, F.lit(b)) / F.lit(b))


def hash_unit(seed, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) that depends only on ``seed`` and the columns.

    It is the first eight hex digits of ``md5`` of the values joined by ``|``
    (a null is written ``\\N``),
    read as an unsigned 32-bit integer and divided by 2**32.  Reruns, row order
    and partitioning never change it, and SQL engines with ``md5`` agree.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("\\N")) for c in cols]
    text = F.concat_ws("|", F.lit(str(seed)), *parts)
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return word.cast("double") / F.lit(4294967296.0)


def hash_normal(seed, *cols: str | Column) -> Column:
    """A standard normal number from two hash uniforms by the Box-Muller transform."""
    u1 = hash_unit(f"{seed}:a", *cols)
    u2 = hash_unit(f"{seed}:b", *cols)
    # 1 - u1 lies in (0, 1], so the log is finite.
    return F.sqrt(F.lit(-2.0) * F.ln(F.lit(1.0) - u1)) * F.cos(F.lit(6.283185307179586) * u2)


def weekday_monday1(c: str | Column) -> Column:
    """Day of week with Monday 1 to Sunday 7."""
    return F.weekday(col_of(c)) + F.lit(1)


def log_factorial(n: str | Column) -> Column:
    """``ln(n!)`` of a non-negative whole number, as a sum of logs (0 for 0 and 1)."""
    n = col_of(n).cast("int")
    terms = F.aggregate(F.sequence(F.lit(2), n), F.lit(0.0), lambda acc, k: acc + F.ln(k))
    return F.when(n <= 1, F.lit(0.0)).otherwise(terms)
