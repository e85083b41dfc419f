"""Standings from stored totals, and refusal of targets that exist."""

import os
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paddock.plans import laps as L
from paddock.plans import standings as ST


@pytest.fixture()
def fractional(spark):
    """Invented results whose points don't add up the same in every order."""
    rnd = random.Random(5)
    rows = [(2000 + i % 3, f"d{i % 300}", "X", f"t{i % 20}", rnd.choice([0.1, 1.33, 0.7]), 1 + i % 9) for i in range(6000)]
    schema = "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, points DOUBLE, position INT"
    return spark.createDataFrame(rows, schema).repartition(7)


def test_fractional_points_keep_every_group(fractional):
    assert ST.driver_career_totals(fractional).count() == 300
    assert ST.constructor_career_totals(fractional).count() == 20
    assert ST.nationality_standings(fractional).count() == 3


def test_existing_target_is_refused_before_any_work(spark, scratch, fractional):
    from paddock.zones import work_root

    target = f"{scratch}/standings"
    ST.write_standings_new(spark, fractional, target)
    files = lambda: sum(len(names) for _, _, names in os.walk(work_root(spark).removeprefix("file:")))
    before = files()
    with pytest.raises(AnalysisException, match="already exists"):
        ST.write_standings_new(spark, fractional, target)
    assert files() == before


def test_lap_reports_aggregate_without_sorting(spark):
    laps = spark.range(100).select(
        F.lit(1).cast("long").alias("raceId"), (F.col("id") % 5).alias("driverId"), F.col("id").cast("int").alias("lap"),
        F.lit(2).alias("position"), F.lit("1:30.000").alias("time"), F.lit(90000).alias("milliseconds"),
    )
    for report in (L.fastest_lap_per_race, L.lap_position_changes):
        assert "SortAggregate" not in report(laps)._jdf.queryExecution().executedPlan().toString()
