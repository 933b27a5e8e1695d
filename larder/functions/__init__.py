"""Column expressions shared by the operators (all built-in, JVM-side)."""

from larder.functions.dates import day_from_epoch, day_key, iso_week_label
from larder.functions.numbers import (
    parse_decimal,
    parse_integer,
    round_half_up_ratio,
    round_half_up_steps,
    to_money,
)
from larder.functions.text import fold, first_list_entry, strip_spaces

__all__ = [
    "day_from_epoch",
    "day_key",
    "iso_week_label",
    "parse_decimal",
    "parse_integer",
    "round_half_up_ratio",
    "round_half_up_steps",
    "to_money",
    "fold",
    "first_list_entry",
    "strip_spaces",
]
