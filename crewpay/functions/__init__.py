"""Column expressions shared by the operators."""

from crewpay.functions.columns import (
    digits_to_int,
    explode_days,
    explode_days_inclusive,
    is_live,
    is_placeholder,
    pad_short_store,
    parse_month_day_year,
    period_code,
    set_number,
    share_units,
    span_dates,
    truncate_decimal,
    units_to_share,
)

__all__ = [
    "digits_to_int",
    "explode_days",
    "explode_days_inclusive",
    "is_live",
    "is_placeholder",
    "pad_short_store",
    "parse_month_day_year",
    "period_code",
    "set_number",
    "share_units",
    "span_dates",
    "truncate_decimal",
    "units_to_share",
]
