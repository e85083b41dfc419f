"""Column expressions used by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock pattern of a race start: the date, one space, then HH:mm:ss.
RACE_START_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(parts: Sequence[str | Column], sep: str = " ") -> Column:
    """Join texts with ``sep``; NULL when any part is NULL (unlike ``concat_ws``)."""
    cols: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(part))
    return F.concat(*cols)


def combine_date_time(date: str | Column, time: str | Column, pattern: str = RACE_START_PATTERN) -> Column:
    """A DATE and a clock text read together as one wall-clock timestamp.

    The result is NULL, never an error and never an invented midnight, when
    the time is NULL, a text null marker, or does not match the pattern.
    """
    text = F.concat(_col(date).cast("string"), F.lit(" "), _col(time))
    return F.try_to_timestamp(text, F.lit(pattern))





def load_time(at: _dt.datetime | None = None) -> Column:
    """One load time per query: ``at`` if given, else the query's start time."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
