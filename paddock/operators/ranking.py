"""Competition ranking (1, 1, 3) that holds up under skew.

A plain ``rank().over(Window.partitionBy(season).orderBy(points))`` sends
every group of a season to one task, and with no partition at all the whole
table goes to one task. The rank of a row only depends on how many rows have
a strictly better score, so it is computed on the *distinct scores* instead:

1. count rows per (partition keys, score) - a partial aggregate, so a score
   shared by millions of rows shuffles one row per map task;
2. rank each distinct score by the running count of better scores - this
   table is bounded by the score domain (points x wins), not by the data;
3. join that rank back to the rows on the score (null-safe). The score
   table is small, so adaptive execution broadcasts it after measuring it,
   and sort-merges with skew splitting if it is not.

With no partition keys, step 2 would again be one task, so the scores are
first spread over monotone value buckets of the leading score column and the
bucket offsets (one row per bucket) are added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from paddock.sources.sinks import store_scratch

# Sub-buckets per doubling of the leading score, for ranks with no partition.
_BUCKETS_PER_OCTAVE = 16


def _ordering(order_by: Sequence[tuple[str, str]]) -> list[Column]:
    out = []
    for name, direction in order_by:
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out


def _value_bucket(name: str, direction: str) -> Column:
    """A bucket number that never decreases along the sort order.

    NULL sorts after every value; NaN, which Spark orders above every number,
    comes first when descending and just before NULL when ascending.
    """
    v = F.col(name).cast("double")
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(_BUCKETS_PER_OCTAVE)).cast("double")
    signed = F.signum(v) * mag
    desc = direction == "desc"
    ordered = -signed if desc else signed
    nan_bucket = F.lit(-1.0e308 if desc else 1.0e308)
    return F.when(v.isNull(), F.lit(float("inf"))).when(F.isnan(v), nan_bucket).otherwise(ordered)


def competition_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[tuple[str, str]],
    name: str = "rank",
    stored: bool = False,
) -> DataFrame:
    """Add ``name``: 1 plus the number of rows of the same partition ordered strictly before.

    ``order_by`` is a list of ``(column, "asc" | "desc")``; NULLs sort after
    every value in both directions. Rows with equal scores share a rank and
    leave a gap after them.

    With ``stored`` the rows and then the ranked score table are written to the
    shared work folder and read back. Scores that are sums of fractions need
    this: added up anew for the join back, a sum may differ in its last digit
    and match no rank. Spark then broadcasts the score table if its stored size
    allows.
    """
    if stored:
        df = store_scratch(df, "rank-rows")
    partition_by = list(partition_by)
    score_cols = [c for c, _ in order_by]
    keys = partition_by + score_cols
    scores = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ordering = _ordering(order_by)

    if partition_by:
        before = (
            Window.partitionBy(*partition_by)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        ranked = scores.withColumn("_r", F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1)
    else:
        lead, direction = order_by[0]
        if not isinstance(df.schema[lead].dataType, NumericType):
            raise TypeError(f"leading rank column {lead!r} must be numeric for a global rank")
        bucketed = scores.withColumn("_b", _value_bucket(lead, direction))
        per_bucket = bucketed.groupBy("_b").agg(F.sum("_n").alias("_bn"))
        # One row per bucket: a few hundred at most, whatever the data size.
        offsets = per_bucket.select(
            "_b",
            F.coalesce(
                F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_off"),
        )
        within = Window.partitionBy("_b").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
        ranked = (
            bucketed.withColumn("_w", F.coalesce(F.sum("_n").over(within), F.lit(0)))
            .join(F.broadcast(offsets), "_b")
            .withColumn("_r", F.col("_off") + F.col("_w") + 1)
        )

    renamed = {k: f"_s{i}" for i, k in enumerate(keys)}
    lookup = ranked.select(*[F.col(k).alias(renamed[k]) for k in keys], F.col("_r").cast("int").alias(name))
    if stored:
        lookup = store_scratch(lookup, "rank-scores")
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    return df.join(lookup, cond, "inner").drop(*renamed.values())
