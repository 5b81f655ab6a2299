"""Column expressions shared by the jobs, and the Avro codec."""

from runlens.functions.columns import (
    agent_bucket,
    hour_floor,
    hour_minute_label,
    minute_floor,
    one_decimal_pct,
    round_half_up,
    truncating_div,
    utc_date,
    utc_literal,
    window_floor,
)

__all__ = [
    "agent_bucket",
    "hour_floor",
    "hour_minute_label",
    "minute_floor",
    "one_decimal_pct",
    "round_half_up",
    "truncating_div",
    "utc_date",
    "utc_literal",
    "window_floor",
]
