"""competition_rank against a brute-force rank, with ties, NULLs and a hot score."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from paddock.operators.ranking import competition_rank

SCHEMA = StructType(
    [
        StructField("grp", StringType()),
        StructField("id", LongType()),
        StructField("pts", DoubleType()),
        StructField("win", LongType()),
    ]
)


def _key(pts, win):
    # Sort key: points descending with NULL last (NaN above every number), then wins descending.
    if pts is None:
        return (2, 0.0, -win)
    if math.isnan(pts):
        return (0, 0.0, -win)
    return (1, -pts, -win)


def brute_rank(rows, partitioned):
    out = {}
    for g, i, p, w in rows:
        peers = [r for r in rows if (not partitioned or r[0] == g)]
        out[i] = 1 + sum(1 for r in peers if _key(r[2], r[3]) < _key(p, w))
    return out


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.sampled_from([0.0, -0.0, 0.5, 1.0, 2.5, 10.0, 1e6, -3.0, float("nan"), float("inf")])),
        st.integers(0, 3),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_partitioned_rank_matches_brute_force(spark, rows):
    data = [(g, i, p, w) for i, (g, p, w) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.id: r.rank for r in competition_rank(df, ["grp"], [("pts", "desc"), ("win", "desc")]).collect()}
    assert got == brute_rank(data, partitioned=True)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_global_rank_matches_brute_force(spark, rows):
    data = [(g, i, p, w) for i, (g, p, w) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.id: r.rank for r in competition_rank(df, [], [("pts", "desc"), ("win", "desc")]).collect()}
    assert got == brute_rank(data, partitioned=False)


def test_hot_score_keeps_every_row(spark):
    rnd = random.Random(7)
    # A third of the rows share one score; the rest are spread out.
    data = [("s", i, 0.0 if i % 3 == 0 else float(rnd.randint(1, 400)) / 2, rnd.randint(0, 2)) for i in range(3000)]
    df = spark.createDataFrame(data, SCHEMA)
    ranked = competition_rank(df, ["grp"], [("pts", "desc"), ("win", "desc")])
    assert ranked.count() == len(data)
    got = {r.id: r.rank for r in ranked.collect()}
    assert got == brute_rank_fast(data)


def brute_rank_fast(rows):
    keys = sorted(_key(p, w) for _, _, p, w in rows)
    import bisect

    return {i: 1 + bisect.bisect_left(keys, _key(p, w)) for _, i, p, w in rows}


def test_ascending_rank_puts_null_last(spark):
    data = [("r", 1, 3.0, 0), ("r", 2, None, 0), ("r", 3, 1.0, 0), ("r", 4, 1.0, 0), ("r", 5, float("nan"), 0)]
    df = spark.createDataFrame(data, SCHEMA)
    for partition in (["grp"], []):
        got = {r.id: r.rank for r in competition_rank(df, partition, [("pts", "asc")]).collect()}
        assert got == {3: 1, 4: 1, 1: 3, 5: 4, 2: 5}


def test_score_table_broadcast_is_size_checked(spark, scratch):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b"]), i, float(rnd.randint(0, 20)) / 2, rnd.randint(0, 3)) for i in range(400)]
    path = f"{scratch}/totals"
    spark.createDataFrame(data, SCHEMA).write.parquet(path)
    stored = spark.read.parquet(path)
    expected = brute_rank(data, partitioned=True)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        for limit, join in (("10MB", "BroadcastHashJoin"), ("-1", "SortMergeJoin")):
            spark.conf.set(key, limit)
            ranked = competition_rank(stored, ["grp"], [("pts", "desc"), ("win", "desc")], stored=True)
            assert {r.id: r.rank for r in ranked.collect()} == expected
            assert join in ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
