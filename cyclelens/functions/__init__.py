"""Reusable Column expressions."""

from cyclelens.functions.columns import (
    delivery_rank,
    is_missing,
    month_index,
    nan_to_null,
    parse_partial_date_end,
    parse_partial_date_start,
    sigmoid,
    sign_int,
    to_decimal_half_up,
    whole_months_between,
)

__all__ = [
    "delivery_rank",
    "is_missing",
    "month_index",
    "nan_to_null",
    "parse_partial_date_end",
    "parse_partial_date_start",
    "sigmoid",
    "sign_int",
    "to_decimal_half_up",
    "whole_months_between",
]
