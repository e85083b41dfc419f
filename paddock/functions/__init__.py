"""Column expressions shared by the jobs."""

from paddock.functions.columns import (
    RACE_START_PATTERN,
    combine_date_time,
    concat_text,
    load_time,
)

__all__ = [
    "RACE_START_PATTERN",
    "combine_date_time",
    "concat_text",
    "load_time",
]
