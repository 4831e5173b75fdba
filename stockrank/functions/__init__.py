"""Column expressions shared by the scoring and extraction jobs."""
from stockrank.functions.columns import (
    demand_index_from_json,
    demand_periods_from_json,
    first_price_from_json,
    flag,
    leadtime_weeks,
    nested_demand_index,
    nested_demand_periods,
    strict_decimal,
    strict_integer,
    trimmed,
    utc_date,
    utc_day_start,
)

__all__ = [
    "demand_index_from_json",
    "demand_periods_from_json",
    "first_price_from_json",
    "flag",
    "leadtime_weeks",
    "nested_demand_index",
    "nested_demand_periods",
    "strict_decimal",
    "strict_integer",
    "trimmed",
    "utc_date",
    "utc_day_start",
]
