"""Column helpers for rounding, safe division and missing values.

All helpers build JVM-side expressions, so they stay inside whole-stage
codegen.  Two rounding modes exist because the pipeline mixes two conventions:
SQL-style columns round halves away from zero, and the recurrences (RSI, MACD)
and dashboard figures round halves to even.  Both scale by ``10**n`` in double
first, which is what makes them reproducible to the last bit; Spark's
``round``/``bround`` work on the decimal expansion instead and disagree on
about 6% of ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _half_away(y: Column) -> Column:
    """Nearest integer of a double, halves away from zero.

    Spark's ``round`` at scale 0 rounds the shortest decimal form of the
    double half-up.  A double's shortest form ends in ``.5`` only when the
    double is that exact tie, so this is exact, and it reads ``y`` once, which
    keeps a window or aggregate argument from being evaluated several times.
    """
    return F.round(y, 0)


def round_half_away(x, n: int = 0) -> Column:
    """Round to ``n`` places, halves away from zero: ``x * 10**n`` rounded, over ``10**n``."""
    x = _col(x)
    if n == 0:
        return _half_away(x) + F.lit(0.0)
    scale = float(10**n)
    return _half_away(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_even(x, n: int = 0) -> Column:
    """Round to ``n`` places, halves to even: ``rint(x * 10**n) / 10**n``."""
    x = _col(x)
    scale = float(10**n)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def nan_to_null(x) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    x = _col(x)
    return F.nanvl(x, F.lit(None).cast("double"))


def is_missing(x) -> Column:
    """True for NULL or NaN."""
    x = _col(x)
    return x.isNull() | F.isnan(x)


def safe_divide(num, den) -> Column:
    """``num / den``, NULL when either is NULL or ``den`` is 0 (never an error)."""
    return F.try_divide(_col(num), _col(den))


def pct_change(value, base) -> Column:
    """``(value - base) / base * 100``, NULL for a zero or missing base."""
    value, base = _col(value), _col(base)
    return safe_divide(value - base, base) * F.lit(100.0)


def clip(x, lower=None, upper=None) -> Column:
    """Bound a value; NULL stays NULL (``greatest``/``least`` would skip it)."""
    x = _col(x)
    out = x
    if lower is not None:
        out = F.when(x < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(x > F.lit(upper), F.lit(upper)).otherwise(out)
    return out


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0; an unknown condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def whole_shares(x) -> Column:
    """Volume as BIGINT: nearest integer, halves away from zero; NULL and NaN give NULL."""
    v = nan_to_null(x)
    return _half_away(v).cast("bigint")
