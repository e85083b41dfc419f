"""Generic relational operators over DataFrames."""

from paddock.operators.ranking import competition_rank
from paddock.operators.relational import (
    filter_all,
    filter_equals,
    join_inner,
    join_star,
    points_and_wins,
    sort_desc,
    top_rows,
)

__all__ = [
    "competition_rank",
    "filter_all",
    "filter_equals",
    "join_inner",
    "join_star",
    "points_and_wins",
    "sort_desc",
    "top_rows",
]
