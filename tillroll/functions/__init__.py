"""Column functions: lenient readers of raw retail text and JSON comparisons."""

from tillroll.functions.jsonvalues import (
    canonical_json,
    canonical_policy,
    json_equal,
    json_is_malformed,
    json_number_at,
    json_string_at,
    json_value_at,
    parse_json_strict,
    patch_document,
    policy_equal,
)
from tillroll.functions.parsing import (
    blank_to_null,
    epoch_seconds_to_date,
    large_order_flag,
    month_label,
    price_per_unit,
    read_date,
    read_double,
    read_integer,
    tidy_name,
    trim_whitespace,
)

__all__ = [
    "blank_to_null",
    "canonical_json",
    "canonical_policy",
    "epoch_seconds_to_date",
    "json_equal",
    "json_is_malformed",
    "json_number_at",
    "json_string_at",
    "json_value_at",
    "large_order_flag",
    "month_label",
    "parse_json_strict",
    "patch_document",
    "policy_equal",
    "price_per_unit",
    "read_date",
    "read_double",
    "read_integer",
    "tidy_name",
    "trim_whitespace",
]
