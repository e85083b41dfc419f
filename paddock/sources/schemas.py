"""Declared schemas of the raw inputs and of the processed tables.

Raw schemas are fixed and declared rather than inferred, so a file with a
surprising value loads that field as NULL instead of changing a column type.
Identifiers are 64-bit so that id ranges can grow without a schema change.
Columns keep the raw camelCase names until the ingestion jobs rename them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs: tuple[str, object], required: tuple[str, ...] = ()) -> StructType:
    # NOT NULL flags document the required keys; file sources do not enforce
    # them, so the audit job counts the rows that break them.
    return StructType(
        [StructField(name, dtype, nullable=name not in required) for name, dtype in pairs]
    )


CIRCUITS = _fields(
    ("circuitId", LongType()),
    ("circuitRef", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("alt", IntegerType()),
    ("url", StringType()),
    required=("circuitId",),
)

RACES = _fields(
    ("raceId", LongType()),
    ("year", IntegerType()),
    ("round", IntegerType()),
    ("circuitId", LongType()),
    ("name", StringType()),
    ("date", DateType()),
    ("time", StringType()),
    ("url", StringType()),
    required=("raceId",),
)

# The team file's schema is given as DDL text.
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)

DRIVER_NAME = StructType(
    [StructField("forename", StringType()), StructField("surname", StringType())]
)

DRIVERS = _fields(
    ("driverId", LongType()),
    ("driverRef", StringType()),
    ("number", IntegerType()),
    ("code", StringType()),
    ("name", DRIVER_NAME),
    ("dob", DateType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

# The results ``time`` is clock text such as '1:23:01.824' or '+4.037'; it is
# read as STRING so that it survives the load.
RESULTS = _fields(
    ("resultId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("grid", IntegerType()),
    ("position", IntegerType()),
    ("positionText", StringType()),
    ("positionOrder", IntegerType()),
    ("points", FloatType()),
    ("laps", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
    ("fastestLap", IntegerType()),
    ("rank", IntegerType()),
    ("fastestLapTime", StringType()),
    ("fastestLapSpeed", FloatType()),
    ("statusId", StringType()),
    required=("resultId",),
)

PIT_STOPS = _fields(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("stop", StringType()),
    ("lap", IntegerType()),
    ("time", StringType()),
    ("duration", StringType()),
    ("milliseconds", IntegerType()),
    required=("raceId",),
)

LAP_TIMES = _fields(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("lap", IntegerType()),
    ("position", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
)

QUALIFYING = _fields(
    ("qualifyId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("position", IntegerType()),
    ("number", IntegerType()),
    ("q1", StringType()),
    ("q2", StringType()),
    ("q3", StringType()),
    required=("qualifyId", "raceId"),
)

AUDIT_FIELDS = [
    StructField("data_source", StringType()),
    StructField("ingestion_date", TimestampType()),
]


def _processed(pairs: list[tuple[str, object]], tail: list[tuple[str, object]] = ()) -> StructType:
    return StructType(
        [StructField(n, t) for n, t in pairs]
        + AUDIT_FIELDS
        + [StructField(n, t) for n, t in tail]
    )


# Schemas of the processed tables, used to read them back with stable types
# (partition columns are otherwise re-inferred from directory names).
PROCESSED_CIRCUITS = _processed(
    [
        ("circuit_id", LongType()),
        ("circuit_ref", StringType()),
        ("name", StringType()),
        ("location", StringType()),
        ("country", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("altitude", IntegerType()),
    ]
)

PROCESSED_RACES = StructType(
    [
        StructField("race_id", LongType()),
        StructField("round", IntegerType()),
        StructField("circuit_id", LongType()),
        StructField("name", StringType()),
        StructField("ingestion_date", TimestampType()),
        StructField("races_timestamp", TimestampType()),
        StructField("data_source", StringType()),
        StructField("race_year", IntegerType()),
    ]
)

PROCESSED_CONSTRUCTORS = _processed(
    [
        ("constructor_id", LongType()),
        ("constructor_ref", StringType()),
        ("name", StringType()),
        ("nationality", StringType()),
    ]
)

PROCESSED_DRIVERS = _processed(
    [
        ("driver_id", LongType()),
        ("driver_ref", StringType()),
        ("number", IntegerType()),
        ("code", StringType()),
        ("name", StringType()),
        ("dob", DateType()),
        ("nationality", StringType()),
    ]
)

PROCESSED_RESULTS = _processed(
    [
        ("result_id", LongType()),
        ("driver_id", LongType()),
        ("constructor_id", LongType()),
        ("number", IntegerType()),
        ("grid", IntegerType()),
        ("position", IntegerType()),
        ("position_text", StringType()),
        ("position_order", IntegerType()),
        ("points", FloatType()),
        ("laps", IntegerType()),
        ("time", StringType()),
        ("milliseconds", IntegerType()),
        ("fastest_lap", IntegerType()),
        ("rank", IntegerType()),
        ("fastest_lap_time", StringType()),
        ("fastest_lap_speed", FloatType()),
    ],
    [("race_id", LongType())],
)

PROCESSED_PITSTOPS = _processed(
    [
        ("race_id", LongType()),
        ("driver_id", LongType()),
        ("stop", StringType()),
        ("lap", IntegerType()),
        ("time", StringType()),
        ("duration", StringType()),
        ("milliseconds", IntegerType()),
    ]
)

PROCESSED_LAP_TIME = _processed(
    [
        ("race_id", LongType()),
        ("driver_id", LongType()),
        ("lap", IntegerType()),
        ("position", IntegerType()),
        ("time", StringType()),
        ("milliseconds", IntegerType()),
    ]
)

PROCESSED_QUALIFYING = _processed(
    [
        ("qualify_id", LongType()),
        ("race_id", LongType()),
        ("driver_id", LongType()),
        ("constructor_id", LongType()),
        ("position", IntegerType()),
        ("number", IntegerType()),
        ("q1", StringType()),
        ("q2", StringType()),
        ("q3", StringType()),
    ]
)
