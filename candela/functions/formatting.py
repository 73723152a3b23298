"""Display labels for the dashboard header figures.

``format_number`` rounds the exact binary value of a double with ties to
even, which is how the labels are meant to read (2.675 shows as 2.67).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def fixed_2(x) -> Column:
    """Exactly two decimals, no thousands separator; NULL reads ``nan``."""
    x = _col(x)
    return F.coalesce(F.regexp_replace(F.format_number(x, 2), ",", ""), F.lit("nan"))


def grouped_0(x) -> Column:
    """No decimals, commas between groups of three digits; NULL reads ``nan``."""
    x = _col(x)
    return F.coalesce(F.format_number(x, 0), F.lit("nan"))


def shortest_decimal(x) -> Column:
    """Shortest decimal that reads back as the same double, with a digit after the point.

    Below 1e7 in magnitude this is the plain string form of a double.  Larger
    values (only reachable from two-decimal figures here) print with two
    decimals and lose trailing zeros, which gives the same digits.
    """
    x = _col(x)
    big = F.regexp_replace(F.format_string("%.2f", x), "(\\.[0-9]*?)0+$", "$1")
    big = F.regexp_replace(big, "\\.$", ".0")
    return F.coalesce(
        F.when(F.abs(x) >= F.lit(1e7), big).otherwise(x.cast("string")),
        F.lit("nan"),
    )


def price_label(x) -> Column:
    return F.concat(F.lit("$"), fixed_2(x))


def percent_label(x) -> Column:
    return F.concat(fixed_2(x), F.lit("%"))


def return_label(x) -> Column:
    return F.concat(shortest_decimal(x), F.lit("%"))


def volume_label(x) -> Column:
    return grouped_0(x)
