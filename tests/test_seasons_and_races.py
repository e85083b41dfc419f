"""How races and seasons unfold, on small made-up rows and against exact counts."""

import datetime as dt
import os

import pytest

import paddock.jobs as J
from paddock.plans.race_flow import DRIVERS_IN_ANY_PERIOD_EXACT_SQL, position_at_pit_stop, race_stints

from sqlcheck import connect

LAPS = "raceId LONG, driverId LONG, lap INT, position INT, milliseconds INT"
STOPS = "raceId LONG, driverId LONG, stop STRING, lap INT"


def test_a_stop_finds_the_nearest_laps(spark):
    laps = spark.createDataFrame([(1, 5, 1, 4, 90), (1, 5, 2, 3, 80), (1, 5, 2, 2, 80), (1, 5, 5, 6, None), (1, 5, 6, 6, 70), (1, 6, 3, 1, 60)], LAPS)
    stops = spark.createDataFrame([(1, 5, "1", 4), (1, 5, "1", 4), (1, 5, "2", 1), (1, 7, "1", 3), (None, 5, "1", 3), (1, 5, "3", 6)], STOPS)
    found = {(r.race_id, r.driver_id, r.lap): tuple(r)[4:] for r in position_at_pit_stop(stops, laps).collect()}
    none = (None,) * 5
    assert found == {(1, 5, 4): (2, 2, 5, 6, 4), (1, 5, 1): (None, None, 2, 2, None), (1, 7, 3): none, (None, 5, 3): none, (1, 5, 6): (5, 6, None, None, None)}
    stints = sorted(tuple(r)[2:] for r in race_stints(laps, stops).where("driver_id = 5").collect())
    assert stints == [(1, 1, 1, 1, 90.0), (2, 2, 2, 1, 80.0), (3, 5, 6, 2, 70.0)]


OFFICIAL = "race_id LONG, driver_id LONG, position INT, points FLOAT"


def test_strengths_account_for_all_results(spark, data_dir):
    rows = [(r.race_id, r.driver_id, r.position) for r in J._official(spark, os.path.join(data_dir, "sf0.001")).collect() if r.race_id is not None and r.position is not None]
    found = {r.driver_id: r for r in J.driver_strength(spark, os.path.join(data_dir, "sf0.001")).collect()}
    expected = {i: 2 * r.strength / (r.strength + 1) for i, r in found.items()}
    for race, i, p in rows:
        for other, j, q in rows:
            if race == other and i != j and p != q:
                expected[i] += found[i].strength / (found[i].strength + found[j].strength)
    assert all(abs(expected[i] - r.wins - 1) < 0.01 for i, r in found.items())


def test_any_period_is_near_the_exact_count(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    exact = {(a, b): n for a, b, n in connect(folder).execute(DRIVERS_IN_ANY_PERIOD_EXACT_SQL).fetchall()}
    found = {(r.from_year, r.to_year): r.drivers for r in J.drivers_in_any_period(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(found[k] == pytest.approx(n, rel=0.05) for k, n in exact.items())
