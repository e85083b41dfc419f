"""Approximate lap statistics against exact brute-force answers."""

import math
import os
from collections import defaultdict

import pytest

import paddock.jobs as J
from paddock.plans import laps as L

from sqlcheck import connect


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_exact_rank(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    values = defaultdict(list)
    con = connect(folder)
    for race, ms in con.execute("SELECT raceId, milliseconds FROM lap_times WHERE milliseconds IS NOT NULL").fetchall():
        values[race].append(ms)
    got = {r.race_id: r for r in J.approx_lap_time_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for race, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[race]
        assert row.laps == n
        for q, v in ((0.5, row.median_ms), (0.9, row.p90_ms)):
            target = math.ceil(q * n)
            # Ranks (1-based) at which v occurs in the sorted race.
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (race, q, v)


def test_small_race_quantiles_are_exact(spark):
    rows = [(1, 7, i, 1, "t", ms) for i, ms in enumerate([5, 1, 4, 2, 3, None, 9, 9])]
    df = spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT")
    r = L.approx_lap_time_quantiles(df).first()
    vals = sorted([5, 1, 4, 2, 3, 9, 9])
    assert r.laps == 7
    assert r.median_ms == vals[math.ceil(0.5 * 7) - 1]
    assert r.p90_ms == vals[math.ceil(0.9 * 7) - 1]


def test_distinct_drivers_within_five_percent(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, sf)
        con = connect(folder)
        exact = dict(
            con.execute(
                "SELECT r.year, count(DISTINCT l.driverId) FROM lap_times l JOIN races r ON r.raceId = l.raceId GROUP BY 1"
            ).fetchall()
        )
        got = {r.race_year: r.drivers for r in J.approx_distinct_drivers_by_season(spark, folder).collect()}
        assert set(got) == set(exact)
        for year, n in exact.items():
            assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)
