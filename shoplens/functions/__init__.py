"""Column-level helpers shared by the operators: time parsing, money and rounding."""

from shoplens.functions.money import (
    MONEY,
    money_mean,
    money_sum,
    money_times,
    ratio_half_up,
    to_money,
)
from shoplens.functions.times import (
    as_event_time,
    day_key,
    epoch_millis,
    iso_text,
    month_of,
    parse_time,
)

__all__ = [
    "MONEY",
    "as_event_time",
    "day_key",
    "epoch_millis",
    "iso_text",
    "money_mean",
    "money_sum",
    "money_times",
    "month_of",
    "parse_time",
    "ratio_half_up",
    "to_money",
]
