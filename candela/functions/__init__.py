"""Scalar column functions shared by every layer."""

from candela.functions.formatting import (
    percent_label,
    price_label,
    return_label,
    shortest_decimal,
    volume_label,
)
from candela.functions.numeric import (
    clip,
    flag,
    is_missing,
    nan_to_null,
    pct_change,
    round_half_away,
    round_half_even,
    safe_divide,
    whole_shares,
)

__all__ = [
    "clip",
    "flag",
    "is_missing",
    "nan_to_null",
    "pct_change",
    "percent_label",
    "price_label",
    "return_label",
    "round_half_away",
    "round_half_even",
    "safe_divide",
    "shortest_decimal",
    "volume_label",
    "whole_shares",
]
