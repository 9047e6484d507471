"""Column expressions shared by operators and reports."""

from tierlake.functions.columns import (
    closed_range,
    display_text,
    dollars,
    parse_utc_timestamp,
    utc_date,
    utc_month,
    utc_timestamp_literal,
    version_time,
)

__all__ = [
    "closed_range",
    "display_text",
    "dollars",
    "parse_utc_timestamp",
    "utc_date",
    "utc_month",
    "utc_timestamp_literal",
    "version_time",
]
