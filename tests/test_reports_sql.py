"""Every report job over the sf0.01 and odd tables equals its reference SQL run by DuckDB."""

import os

import pytest

import paddock.jobs as J
from paddock.plans import reports as RP

from sqlcheck import assert_same, connect


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return connect(folder)


def test_race_report_of_a_real_race(spark, folder, con):
    year, name = con.execute(
        "SELECT year, name FROM races WHERE raceId IN (SELECT raceId FROM results) ORDER BY raceId LIMIT 1"
    ).fetchone()
    df = J.race_report(spark, folder, year, name).drop("created_date")
    assert_same(df, con, RP.race_report_sql(year, name))
    points = [r.points for r in df.collect()]
    known = [p for p in points if p is not None]
    assert known == sorted(known, reverse=True)
    assert points[len(known):] == [None] * (len(points) - len(known))


def test_race_report_of_the_default_race_is_empty(spark, folder):
    assert J.race_report(spark, folder).count() == 0


def test_history_is_in_date_order(spark, folder):
    dates = [r.race_date for r in J.driver_race_history(spark, folder).collect()]
    known = [d for d in dates if d is not None]
    assert known == sorted(known) and dates[len(known):] == [None] * (len(dates) - len(known))


def test_wide_table_and_orphans_partition_the_results(spark, folder, con):
    total = con.execute("SELECT count(*) FROM results").fetchone()[0]
    wide = J.build_race_results(spark, folder)
    assert wide.count() + J.orphan_results(spark, folder).count() == total
    assert wide.select("created_date").distinct().count() == 1


def test_create_only_refuses_an_existing_target(spark, folder, scratch):
    target = f"{scratch}/standings"
    first = J.create_only_standings(spark, folder, target)
    n = first.count()
    with pytest.raises(Exception, match="(?i)already exists"):
        J.create_only_standings(spark, folder, target)
    assert spark.read.parquet(target).count() == n


def test_driver_and_team_totals_agree_per_season(spark, folder):
    from pyspark.sql import functions as F

    drivers = {r.race_year: r.p for r in J.driver_standings(spark, folder).groupBy("race_year").agg(F.sum("total_points").alias("p")).collect()}
    teams = {r.race_year: r.p for r in J.constructor_standings(spark, folder).groupBy("race_year").agg(F.sum("total_points").alias("p")).collect()}
    assert drivers.keys() == teams.keys()
    for year in drivers:
        assert (drivers[year] or 0.0) == pytest.approx(teams[year] or 0.0)


def test_wide_table_equals_reference_sql(spark, folder, con):
    from paddock.plans.race_results import RACE_RESULTS_SQL

    assert_same(J.build_race_results(spark, folder).drop("created_date"), con, RACE_RESULTS_SQL)


def test_top_rows_come_in_the_total_order(spark, folder, con):
    from sqlcheck import norm

    got = [tuple(norm(x) for x in r) for r in J.top_rows(spark, folder).collect()]
    expected = [tuple(norm(x) for x in r) for r in con.execute(J.TOP_ROWS_SQL).fetchall()]
    assert got == expected


def test_qualifying_sheet_is_in_grid_order(spark, folder):
    positions = [r.position for r in J.qualifying_report(spark, folder).collect()]
    known = [p for p in positions if p is not None]
    assert known == sorted(known) and positions[len(known):] == [None] * (len(positions) - len(known))


def test_team_season_report_order(spark, folder):
    rows = [(r.race_date, r.points) for r in J.team_season_report(spark, folder).collect()]

    def key(row):
        date, points = row
        return (date is None, date or 0, points is None, -(points or 0.0))

    assert rows == sorted(rows, key=key)
