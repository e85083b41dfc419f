"""The eight racing datasets as declarative specs.

A spec says where a raw input lives, how it is read (format and declared
schema), how its rows become the processed table (renames, derived columns,
dropped columns), how it is stored (partition keys) and which keys are
required. ``plans.ingest`` runs any spec; the ``prepare_*`` functions are the
shaping step alone, so the same cleaning applies to rows from any source.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import combine_date_time, concat_text, load_time
from paddock.sources import schemas as S

Prepare = Callable[[DataFrame, str, "_dt.datetime | None"], DataFrame]


def _audit(data_source: str | None, at: _dt.datetime | None) -> dict:
    return {
        "data_source": F.lit("" if data_source is None else data_source),
        "ingestion_date": load_time(at),
    }


def prepare_circuits(raw: DataFrame, data_source: str = "", at: _dt.datetime | None = None) -> DataFrame:
    """Snake-case the ids, spell out the coordinates, drop ``url``, add audit columns."""
    a = _audit(data_source, at)
    return raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        a["data_source"].alias("data_source"),
        a["ingestion_date"].alias("ingestion_date"),
    )


def prepare_races(raw: DataFrame, data_source: str = "", at: _dt.datetime | None = None) -> DataFrame:
    """Merge date and start time into ``races_timestamp``; keep the source label; season last."""
    a = _audit(data_source, at)
    return raw.select(
        F.col("raceId").alias("race_id"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        a["ingestion_date"].alias("ingestion_date"),
        combine_date_time("date", "time").alias("races_timestamp"),
        a["data_source"].alias("data_source"),
        F.col("year").alias("race_year"),
    )


def prepare_constructors(raw: DataFrame, data_source: str = "", at: _dt.datetime | None = None) -> DataFrame:
    """Snake-case id and ref, drop ``url``, add audit columns."""
    a = _audit(data_source, at)
    return raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
        a["data_source"].alias("data_source"),
        a["ingestion_date"].alias("ingestion_date"),
    )


def prepare_drivers(raw: DataFrame, data_source: str = "", at: _dt.datetime | None = None) -> DataFrame:
    """Flatten the name struct to 'forename surname' (NULL if either part is), snake-case, audit."""
    a = _audit(data_source, at)
    return raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        concat_text([F.col("name.forename"), F.col("name.surname")]).alias("name"),
        "dob",
        "nationality",
        a["data_source"].alias("data_source"),
        a["ingestion_date"].alias("ingestion_date"),
    )


def prepare_results(raw: DataFrame, data_source: str = "", at: _dt.datetime | None = None) -> DataFrame:
    """Snake-case every column, drop ``statusId``, audit; ``race_id`` last (the partition key)."""
    a = _audit(data_source, at)
    return raw.select(
        F.col("resultId").alias("result_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "grid",
        "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points",
        "laps",
        "time",
        "milliseconds",
        F.col("fastestLap").alias("fastest_lap"),
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
        a["data_source"].alias("data_source"),
        a["ingestion_date"].alias("ingestion_date"),
        F.col("raceId").alias("race_id"),
    )


def prepare_pit_stops(raw: DataFrame, data_source: str = "", at: _dt.datetime | None = None) -> DataFrame:
    """Snake-case the two ids, audit; texts stay as read."""
    a = _audit(data_source, at)
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "lap",
        "time",
        "duration",
        "milliseconds",
        a["data_source"].alias("data_source"),
        a["ingestion_date"].alias("ingestion_date"),
    )


def prepare_lap_times(raw: DataFrame, data_source: str = "", at: _dt.datetime | None = None) -> DataFrame:
    """Snake-case the two ids, audit; the time text stays as read."""
    a = _audit(data_source, at)
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
        a["data_source"].alias("data_source"),
        a["ingestion_date"].alias("ingestion_date"),
    )


def prepare_qualifying(raw: DataFrame, data_source: str = "", at: _dt.datetime | None = None) -> DataFrame:
    """Snake-case the four ids, audit; the q texts stay as read."""
    a = _audit(data_source, at)
    return raw.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "position",
        "number",
        "q1",
        "q2",
        "q3",
        a["data_source"].alias("data_source"),
        a["ingestion_date"].alias("ingestion_date"),
    )


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw input becomes one processed table."""

    table: str  # processed table name
    source: str  # raw file or folder name (and the raw table's name)
    reader: str  # csv | csv_folder | json | json_ddl | json_nested | json_multiline | json_folder
    schema: StructType | str
    prepare: Prepare
    stored_schema: StructType
    partition_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()  # processed columns that must not be NULL
    header: bool = True


CIRCUITS = DatasetSpec(
    table="circuits",
    source="circuits.csv",
    reader="csv",
    schema=S.CIRCUITS,
    prepare=prepare_circuits,
    stored_schema=S.PROCESSED_CIRCUITS,
    required=("circuit_id",),
)

RACES = DatasetSpec(
    table="races",
    source="races.csv",
    reader="csv",
    schema=S.RACES,
    prepare=prepare_races,
    stored_schema=S.PROCESSED_RACES,
    partition_by=("race_year",),
    required=("race_id",),
)

CONSTRUCTORS = DatasetSpec(
    table="constructors",
    source="constructors.json",
    reader="json_ddl",
    schema=S.CONSTRUCTORS_DDL,
    prepare=prepare_constructors,
    stored_schema=S.PROCESSED_CONSTRUCTORS,
)

DRIVERS = DatasetSpec(
    table="drivers",
    source="drivers.json",
    reader="json_nested",
    schema=S.DRIVERS,
    prepare=prepare_drivers,
    stored_schema=S.PROCESSED_DRIVERS,
)

RESULTS = DatasetSpec(
    table="results",
    source="results.json",
    reader="json",
    schema=S.RESULTS,
    prepare=prepare_results,
    stored_schema=S.PROCESSED_RESULTS,
    partition_by=("race_id",),
    required=("result_id",),
)

PIT_STOPS = DatasetSpec(
    table="pitstops",
    source="pit_stops.json",
    reader="json_multiline",
    schema=S.PIT_STOPS,
    prepare=prepare_pit_stops,
    stored_schema=S.PROCESSED_PITSTOPS,
    required=("race_id",),
)

LAP_TIMES = DatasetSpec(
    table="lap_time",
    source="lap_times",
    reader="csv_folder",
    schema=S.LAP_TIMES,
    prepare=prepare_lap_times,
    stored_schema=S.PROCESSED_LAP_TIME,
)

QUALIFYING = DatasetSpec(
    table="qualifying",
    source="qualifying",
    reader="json_folder",
    schema=S.QUALIFYING,
    prepare=prepare_qualifying,
    stored_schema=S.PROCESSED_QUALIFYING,
    required=("qualify_id", "race_id"),
)

# Load order of a full ingestion run.
ALL = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)

BY_TABLE = {spec.table: spec for spec in ALL}

# Name of the raw table behind each processed table.
RAW_TABLE = {
    "circuits": "circuits",
    "races": "races",
    "constructors": "constructors",
    "drivers": "drivers",
    "results": "results",
    "pitstops": "pit_stops",
    "lap_time": "lap_times",
    "qualifying": "qualifying",
}

# Snapshot file name of the circuit file under ``<raw>/<file_date>/``.
CIRCUIT_SNAPSHOT_FILE = "circuits_fl.csv"
