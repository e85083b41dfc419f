"""Generic column functions and relational operators on small invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.operators import relational as O


def test_concat_text_is_null_when_any_part_is(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None)], "x STRING, y STRING")
    assert [r[0] for r in df.select(C.concat_text(["x", "y"])).collect()] == ["a b", None, None]


def test_combine_date_time_rules(spark):
    rows = [(dt.date(2020, 1, 5), t) for t in ("06:10:00", "14:10", "TBC", "", "15:00:00Z", "\\N", None, "25:00:00")]
    df = spark.createDataFrame(rows, "d DATE, t STRING")
    got = [r[0] for r in df.select(C.combine_date_time("d", "t")).collect()]
    assert got == [dt.datetime(2020, 1, 5, 6, 10)] + [None] * 7





def test_filters(spark):
    df = spark.createDataFrame([(2020, "A"), (2020, "a"), (None, "A"), (2021, "A")], "y INT, n STRING")
    assert O.filter_equals(df, "y = 2020").count() == 2
    assert O.filter_all(df, ["y = 2020", F.col("n") == "A"]).count() == 1


def test_joins_drop_unmatched_and_multiply_repeated_keys(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "k INT, v INT")
    dim = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z")], "k INT, d STRING")
    assert sorted(r.d for r in O.join_inner(fact, dim, "k").collect()) == ["x", "y"]
    other = spark.createDataFrame([("x", 1.5)], "d STRING, w DOUBLE")
    assert O.join_star(fact, [(dim, "k"), (other, "d")]).count() == 1


def test_group_measures(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1), ("a", None, 2), ("b", None, None), (None, 2.0, 1)], "g STRING, p DOUBLE, pos INT"
    )
    both = {r.g: (r.total_points, r.win) for r in O.points_and_wins(df, ["g"], "p", "pos").collect()}
    assert both == {"a": (1.0, 1), "b": (None, 0), None: (2.0, 1)}


def test_sorts_and_top_rows(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (3, 5.0), (4, 3.0)], "id INT, p DOUBLE")
    assert [r.id for r in O.sort_desc(df, "p").collect()][-1] == 2
    top = O.top_rows(df, [F.col("p").desc_nulls_last(), F.col("id").asc()], 3)
    assert [r.id for r in top.collect()] == [3, 1, 4]
