"""The wide race_results table: every result with its race, circuit, driver and team.

Inputs are processed-shaped tables (as the ingestion jobs store them).
``RaceTables`` loads them either from a processed zone or straight from a
folder of raw Parquet tables, applying the same shaping step as ingestion,
so a report can run over either without a separate load.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import load_time
from paddock.operators.relational import join_inner, join_star
from paddock.plans import datasets as D
from paddock.plans.ingest import read_processed
from paddock.sources.readers import scan_table
from paddock.sources.sinks import write_overwrite
from paddock.zones import Zones

RACE_RESULTS_COLUMNS = [
    "race_year",
    "race_name",
    "race_date",
    "circuit_location",
    "driver_name",
    "driver_number",
    "driver_nationality",
    "team",
    "grid",
    "fastest_lap",
    "race_time",
    "points",
    "position",
]


@dataclass(frozen=True)
class RaceTables:
    """The five processed tables the wide table is built from."""

    results: DataFrame
    races: DataFrame
    circuits: DataFrame
    drivers: DataFrame
    constructors: DataFrame

    @classmethod
    def from_processed(cls, spark: SparkSession, zones: Zones, every_row: bool = False) -> "RaceTables":
        """The tables as stored; ``every_row`` as in ``read_processed``, for jobs that take all results."""
        return cls(
            results=read_processed(spark, zones, "results", every_row),
            races=read_processed(spark, zones, "races"),
            circuits=read_processed(spark, zones, "circuits"),
            drivers=read_processed(spark, zones, "drivers"),
            constructors=read_processed(spark, zones, "constructors"),
        )

    @classmethod
    def from_raw_tables(
        cls, spark: SparkSession, folder: str, data_source: str = "", at: _dt.datetime | None = None
    ) -> "RaceTables":
        """Shape raw tables stored as ``<folder>/<name>.parquet`` without writing them."""

        def shaped(spec: D.DatasetSpec) -> DataFrame:
            return spec.prepare(scan_table(spark, folder, D.RAW_TABLE[spec.table]), data_source, at)

        return cls(
            results=shaped(D.RESULTS),
            races=shaped(D.RACES),
            circuits=shaped(D.CIRCUITS),
            drivers=shaped(D.DRIVERS),
            constructors=shaped(D.CONSTRUCTORS),
        )


def races_with_circuits(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races whose circuit is in the current circuit file, with the circuit's location."""
    circ = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    race = races.select(
        "race_id",
        "race_year",
        F.col("name").alias("race_name"),
        F.col("races_timestamp").alias("race_date"),
        "circuit_id",
    )
    return join_inner(race, circ, "circuit_id", ["race_id", "race_year", "race_name", "race_date", "circuit_location"])


def race_results(t: RaceTables, at: _dt.datetime | None = None) -> DataFrame:
    """Inner-join results to races (with circuits), drivers and teams.

    Results whose race, circuit, driver or team is unknown drop out, NULL
    ids never match, and repeated results stay repeated. No strategy is
    forced: a side is broadcast only when Spark knows it is small (file
    statistics at planning, measured sizes under adaptive execution),
    otherwise the join sort-merges and hot ids (the catch-all driver holds a
    tenth of all entries) are split across tasks by adaptive skew handling.
    """
    fact = t.results.select(
        "race_id",
        "driver_id",
        "constructor_id",
        "grid",
        "fastest_lap",
        F.col("time").alias("race_time"),
        "points",
        "position",
    )
    drv = t.drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team = t.constructors.select("constructor_id", F.col("name").alias("team"))
    joined = join_star(
        fact, [(races_with_circuits(t.races, t.circuits), "race_id"), (drv, "driver_id"), (team, "constructor_id")]
    )
    return joined.select(*RACE_RESULTS_COLUMNS, load_time(at).alias("created_date"))


def build_race_results(
    spark: SparkSession, zones: Zones, tables: RaceTables | None = None, at: _dt.datetime | None = None
) -> DataFrame:
    """Write race_results to the presentation zone (replacing it) and return it as stored."""
    t = tables or RaceTables.from_processed(spark, zones, every_row=True)
    path = zones.presentation_path("race_results")
    write_overwrite(race_results(t, at), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the wide table over the raw tables, without
# created_date. Reports below use it as a common table expression.
RACE_RESULTS_SQL = """
SELECT ra.year AS race_year,
       ra.name AS race_name,
       try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
       c.location AS circuit_location,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       d.number AS driver_number,
       d.nationality AS driver_nationality,
       co.name AS team,
       r.grid,
       r.fastestLap AS fastest_lap,
       r.time AS race_time,
       r.points,
       r.position
FROM results r
JOIN races ra ON ra.raceId = r.raceId
JOIN circuits c ON c.circuitId = ra.circuitId
JOIN drivers d ON d.driverId = r.driverId
JOIN constructors co ON co.constructorId = r.constructorId
"""

RACES_WITH_CIRCUITS_SQL = """
SELECT ra.raceId AS race_id,
       ra.year AS race_year,
       ra.name AS race_name,
       try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
       c.location AS circuit_location
FROM races ra JOIN circuits c ON c.circuitId = ra.circuitId
"""
