"""Shared column expressions: exact ratios and rounding, calendar helpers and text cleaning."""

from hirelens.functions.columns import (
    as_count,
    days_between,
    filled_exact,
    mean_of,
    month_start,
    rate_pct,
    ratio,
    rounded,
    sorted_small,
    week_start,
)
from hirelens.functions.text import (
    ascii_title_case,
    iso_from_us_date,
    pack_fields,
    parse_fee,
    strict_iso_date,
    strip_space,
    unpack_fields,
)

__all__ = [
    "as_count",
    "ascii_title_case",
    "days_between",
    "filled_exact",
    "iso_from_us_date",
    "mean_of",
    "month_start",
    "pack_fields",
    "parse_fee",
    "rate_pct",
    "ratio",
    "rounded",
    "sorted_small",
    "strict_iso_date",
    "strip_space",
    "unpack_fields",
    "week_start",
]
