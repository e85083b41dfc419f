"""A hand-worked standings case: ties, NULL points, team changes and an orphan result."""

import datetime as dt

import pytest
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paddock.plans.race_results import RaceTables, race_results
from paddock.plans.standings import constructor_standings, driver_standings

DRIVERS = {"Ash": 1, "Bo": 2, "Cy": 3, "Di": 4, "Eli": 5}  # Zed (6) is not in the driver file
TEAMS = {"Red": 10, "Blue": 11, "Green": 12, "Grey": 13}

# race, driver, team, position, points
RESULTS = [
    (1, "Ash", "Red", 1, 10.0),
    (2, "Ash", "Red", None, 0.0),
    (1, "Bo", "Blue", 2, 5.0),
    (2, "Bo", "Blue", 2, 5.0),
    (1, "Cy", "Red", 3, 2.5),
    (2, "Cy", "Blue", 3, 2.5),
    (1, "Di", "Green", 4, 0.0),
    (2, "Eli", "Grey", None, None),
    (2, "Zed", "Green", 1, 10.0),
    (3, "Ash", "Red", 2, 4.0),
    (3, "Bo", "Blue", 3, 4.0),
    (3, "Di", "Green", 4, 1.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    circuits = spark.createDataFrame(
        [(7, "Testville")], StructType([StructField("circuit_id", LongType()), StructField("location", StringType())])
    )
    races = spark.createDataFrame(
        [
            (1, 2030, 1, 7, "Opening Grand Prix", dt.datetime(2030, 3, 1, 14, 0)),
            (2, 2030, 2, 7, "Second Grand Prix", None),
            (3, 2031, 1, 7, "Opening Grand Prix", dt.datetime(2031, 3, 1, 14, 0)),
        ],
        StructType(
            [
                StructField("race_id", LongType()),
                StructField("race_year", IntegerType()),
                StructField("round", IntegerType()),
                StructField("circuit_id", LongType()),
                StructField("name", StringType()),
                StructField("races_timestamp", TimestampType()),
            ]
        ),
    )
    drivers = spark.createDataFrame(
        [(i, name, None, "Testland") for name, i in DRIVERS.items()],
        StructType(
            [
                StructField("driver_id", LongType()),
                StructField("name", StringType()),
                StructField("number", IntegerType()),
                StructField("nationality", StringType()),
            ]
        ),
    )
    constructors = spark.createDataFrame(
        [(i, name) for name, i in TEAMS.items()],
        StructType([StructField("constructor_id", LongType()), StructField("name", StringType())]),
    )
    ids = dict(DRIVERS, Zed=6)
    results = spark.createDataFrame(
        [(race, ids[d], TEAMS[t], 1, None, "\\N", pts, pos) for race, d, t, pos, pts in RESULTS],
        StructType(
            [
                StructField("race_id", LongType()),
                StructField("driver_id", LongType()),
                StructField("constructor_id", LongType()),
                StructField("grid", IntegerType()),
                StructField("fastest_lap", IntegerType()),
                StructField("time", StringType()),
                StructField("points", FloatType()),
                StructField("position", IntegerType()),
            ]
        ),
    )
    return RaceTables(results, races, circuits, drivers, constructors)


def test_wide_table_drops_the_orphan(tables):
    rr = race_results(tables)
    assert rr.count() == 11
    assert rr.where("driver_name IS NULL").count() == 0
    assert rr.select("created_date").distinct().count() == 1


def test_driver_standings(tables):
    got = {
        (r.race_year, r.driver_name, r.team): (r.total_points, r.win, r.rank)
        for r in driver_standings(race_results(tables)).collect()
    }
    assert got == {
        (2030, "Ash", "Red"): (10.0, 1, 1),
        (2030, "Bo", "Blue"): (10.0, 0, 2),
        (2030, "Cy", "Red"): (2.5, 0, 3),
        (2030, "Cy", "Blue"): (2.5, 0, 3),
        (2030, "Di", "Green"): (0.0, 0, 5),
        (2030, "Eli", "Grey"): (None, 0, 6),
        (2031, "Ash", "Red"): (4.0, 0, 1),
        (2031, "Bo", "Blue"): (4.0, 0, 1),
        (2031, "Di", "Green"): (1.0, 0, 3),
    }


def test_constructor_standings(tables):
    got = {
        (r.race_year, r.team): (r.total_points, r.win, r.rank)
        for r in constructor_standings(race_results(tables)).collect()
    }
    assert got == {
        (2030, "Red"): (12.5, 1, 1),
        (2030, "Blue"): (12.5, 0, 2),
        (2030, "Green"): (0.0, 0, 3),
        (2030, "Grey"): (None, 0, 4),
        (2031, "Red"): (4.0, 0, 1),
        (2031, "Blue"): (4.0, 0, 1),
        (2031, "Green"): (1.0, 0, 3),
    }


def test_standing_types(tables):
    types = dict(driver_standings(race_results(tables)).dtypes)
    assert types == {
        "race_year": "int",
        "driver_name": "string",
        "driver_nationality": "string",
        "team": "string",
        "total_points": "double",
        "win": "bigint",
        "rank": "int",
    }
