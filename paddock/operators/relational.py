"""Generic relational steps: filters, equi-joins, grouped measures, sorts.

Each is a thin, declarative DataFrame call so that Catalyst can push filters
into the scans, prune columns and pick the join strategy at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where a SQL equality holds, e.g. ``"race_year = 2020"``; NULL never matches."""
    return df.where(predicate)


def filter_all(df: DataFrame, predicates: Sequence[str | Column]) -> DataFrame:
    """Rows where every predicate holds (an AND of the list)."""
    cond: Column | None = None
    for p in predicates:
        c = F.expr(p) if isinstance(p, str) else p
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def join_inner(left: DataFrame, right: DataFrame, key: str | Sequence[str], cols: Sequence[str | Column] | None = None) -> DataFrame:
    """Inner equi-join on shared key name(s); NULL and unmatched keys drop out.

    A repeated key on either side multiplies rows. No strategy is forced:
    Spark broadcasts a side whose size is known to be small and otherwise
    sort-merges, and adaptive execution revisits the choice (and splits
    skewed keys) with run-time sizes.
    """
    joined = left.join(right, on=key, how="inner")
    return joined if cols is None else joined.select(*cols)


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Join a fact table to each ``(dimension, key)`` in turn, inner."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, on=key, how="inner")
    return out




def points_and_wins(df: DataFrame, keys: Sequence[str], points: str = "points", position: str = "position") -> DataFrame:
    """Season-style totals per group in one aggregate: ``total_points`` (DOUBLE) and ``win``.

    Both measures share one partial/final hash aggregate, so each group is
    combined on the map side before the shuffle; a hot key sends one row per
    map task, not all of its rows.
    """
    return df.groupBy(*keys).agg(
        F.sum(F.col(points).cast("double")).alias("total_points"),
        F.count_if(F.col(position) == 1).alias("win"),
    )


def sort_desc(df: DataFrame, key: str) -> DataFrame:
    """The whole table sorted by ``key`` descending, NULLs last; order among ties is open."""
    return df.orderBy(F.col(key).desc_nulls_last())


def top_rows(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows under ``order`` (planned as a per-partition top-n, then a merge)."""
    return df.orderBy(*order).limit(n)
