"""Ingestion jobs on a small invented raw zone, with dirty rows."""

import datetime as dt
import json
import os

import pytest

from paddock.plans import ingest as I
from paddock.zones import Zones

AT = dt.datetime(2026, 5, 1, 12, 0, tzinfo=dt.timezone.utc)

# Invented raw files in the source formats; names and places are made up for the test.
CIRCUITS_CSV = (
    "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
    '1,alpha,"Alpha Ring, North",Ålby,Norland,59.5,-10.25,12,http://x/1\n'
    "2,beta,Beta Park,Bettown,Southland,-33.1,151.2,,http://x/2\n"
    "4,delta,Delta Oval,Deltaville,Eastland,0.5,0.25,-7,http://x/4\n"
)
RACES_CSV = (
    "raceId,year,round,circuitId,name,date,time,url\n"
    "10,2020,1,1,Alpha Grand Prix,2020-03-01,14:10:00,u\n"
    "11,2020,2,2,Beta Grand Prix,2020-04-01,\\N,u\n"
    "12,2020,3,3,Gamma Grand Prix,2020-05-01,14:10,u\n"
    "13,2021,1,1,Alpha Grand Prix,2021-03-01,TBC,u\n"
    '14,2021,2,2,Beta Grand Prix,2021-04-01,"",u\n'
    "15,2021,3,4,Delta Grand Prix,2021-05-01,15:00:00Z,u\n"
)
CONSTRUCTORS = [
    {"constructorId": 100, "constructorRef": "red", "name": "Red &amp; Co ", "nationality": "N", "url": "u"},
    {"constructorId": 101, "constructorRef": "blue", "name": "Blue", "nationality": "S", "url": "u"},
]
DRIVERS = [
    {"driverId": 0, "driverRef": "unregistered", "code": "\\N", "name": {"surname": "Unregistered"}},
    {"driverId": 1, "driverRef": "ash", "number": 7, "code": "ASH", "name": {"forename": " Ash ", "surname": "Ember"},
     "dob": "1990-01-02", "nationality": "Norland", "url": "u"},
    {"driverId": 2, "driverRef": "bo", "code": "\\N", "name": {"forename": "Bo", "surname": None}, "nationality": "Southland"},
]
RESULTS = [
    {"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 100, "grid": 1, "position": 1, "positionText": "1",
     "positionOrder": 1, "points": 10.0, "laps": 50, "time": "1:30:00.123", "milliseconds": 5400123, "statusId": "1"},
    {"resultId": 2, "raceId": 10, "driverId": 0, "constructorId": 101, "grid": 0, "positionText": "R",
     "positionOrder": 2, "points": 0.0, "laps": 3, "time": "\\N", "statusId": "5"},
    {"resultId": 2, "raceId": 10, "driverId": 0, "constructorId": 101, "grid": 0, "positionText": "R",
     "positionOrder": 2, "points": 0.0, "laps": 3, "time": "\\N", "statusId": "5"},
    {"resultId": 3, "raceId": None, "driverId": 1, "constructorId": 100, "positionText": "D", "positionOrder": 1,
     "points": 0.5, "laps": 1, "statusId": "2"},
    {"resultId": 4, "raceId": 99, "driverId": 2, "constructorId": 100, "position": 1, "positionText": "1",
     "positionOrder": 1, "points": 4.5, "laps": 9, "statusId": "1"},
]
PIT_STOPS = [
    {"raceId": 10, "driverId": 1, "stop": "1", "lap": 10, "time": "14:30:00", "duration": "22.5", "milliseconds": 22500},
    {"raceId": None, "driverId": 1, "stop": "2", "lap": 20, "time": "14:50:00", "duration": "1:02.345", "milliseconds": 62345},
]
LAP_FILES = {
    "lap_times_1.csv": "raceId,driverId,lap,position,time,milliseconds\n10,1,1,1,1:30.000,90000\n10,0,1,2,\\N,\n",
    "lap_times_2.csv": "raceId,driverId,lap,position,time,milliseconds\n10,1,2,1,1:29.500,89500\n10,1,2,1,1:29.500,89500\n",
}
QUALIFYING_FILES = {
    "q_1.json": [
        {"qualifyId": 1, "raceId": 10, "driverId": 1, "constructorId": 100, "position": 1, "number": 7,
         "q1": "1:20.000", "q2": "1:19.000", "q3": "1:18.000"},
        {"qualifyId": 2, "raceId": None, "driverId": 0, "constructorId": 101, "position": 2, "number": 9, "q1": ""},
    ],
    "q_2.json": [
        {"qualifyId": 3, "raceId": 11, "driverId": 2, "constructorId": 101, "position": 1, "number": 3,
         "q1": "\\N", "q2": "\\N"},
    ],
}


def _put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def write_raw_zone(root):
    raw = os.path.join(root, "raw")
    _put(f"{raw}/circuits.csv", CIRCUITS_CSV)
    _put(f"{raw}/races.csv", RACES_CSV)
    _put(f"{raw}/constructors.json", "\n".join(json.dumps(r) for r in CONSTRUCTORS))
    _put(f"{raw}/drivers.json", "\n".join(json.dumps(r) for r in DRIVERS) + "\n")
    _put(f"{raw}/results.json", "\n".join(json.dumps(r) for r in RESULTS) + "\n")
    _put(f"{raw}/pit_stops.json", json.dumps(PIT_STOPS, indent=2))
    for name, text in LAP_FILES.items():
        _put(f"{raw}/lap_times/{name}", text)
    for name, rows in QUALIFYING_FILES.items():
        _put(f"{raw}/qualifying/{name}", json.dumps(rows, indent=2))
    snap_a = CIRCUITS_CSV
    snap_b = CIRCUITS_CSV.replace("Beta Park", "Beta Park II").replace("4,delta,Delta Oval,Deltaville,Eastland,0.5,0.25,-7,http://x/4\n", "")
    _put(f"{raw}/2026-03-21/circuits_fl.csv", snap_a)
    _put(f"{raw}/2026-04-18/circuits_fl.csv", snap_b)
    return Zones.under(root)


@pytest.fixture()
def zones(tmp_path):
    return write_raw_zone(str(tmp_path / "lake"))


def test_circuits(spark, zones):
    df = I.ingest_circuits(spark, zones)
    assert df.dtypes == [
        ("circuit_id", "bigint"), ("circuit_ref", "string"), ("name", "string"), ("location", "string"),
        ("country", "string"), ("latitude", "double"), ("longitude", "double"), ("altitude", "int"),
        ("data_source", "string"), ("ingestion_date", "timestamp"),
    ]
    rows = {r.circuit_id: r for r in df.collect()}
    assert rows[1].name == "Alpha Ring, North" and rows[1].location == "Ålby"
    assert rows[2].altitude is None and rows[4].altitude == -7
    assert {r.data_source for r in rows.values()} == {""}
    assert len({r.ingestion_date for r in rows.values()}) == 1
    assert I.ingest_circuits(spark, zones, "run2").count() == 3  # a rerun replaces


def test_races_start_time_rules(spark, zones):
    df = I.ingest_races(spark, zones, "src", AT)
    assert [c for c, _ in df.dtypes] == [
        "race_id", "round", "circuit_id", "name", "ingestion_date", "races_timestamp", "data_source", "race_year"
    ]
    ts = {r.race_id: r.races_timestamp for r in df.collect()}
    assert ts[10] == dt.datetime(2020, 3, 1, 14, 10)
    assert all(ts[i] is None for i in (11, 12, 13, 14, 15))
    assert {"race_year=2020", "race_year=2021"} <= set(os.listdir(zones.processed_path("races")))
    assert df.where("race_year = 2021").count() == 3


def test_drivers_name_rules(spark, zones):
    rows = {r.driver_id: r for r in I.ingest_drivers(spark, zones).collect()}
    assert rows[1].name == " Ash  Ember"
    assert rows[0].name is None and rows[2].name is None
    assert rows[0].code == "\\N"
    assert rows[1].dob == dt.date(1990, 1, 2)


def test_constructors_keep_text(spark, zones):
    rows = {r.constructor_id: r.name for r in I.ingest_constructors(spark, zones).collect()}
    assert rows == {100: "Red &amp; Co ", 101: "Blue"}


def test_results_partitioned_by_race_keep_repeats(spark, zones):
    df = I.ingest_results(spark, zones)
    assert df.columns[-1] == "race_id" and "status_id" not in df.columns
    assert df.count() == len(RESULTS)
    assert df.where("race_id IS NULL").count() == 1
    assert df.where("result_id = 2").count() == 2
    assert dict(df.dtypes)["time"] == "string"


def test_pit_stops_lap_times_qualifying(spark, zones):
    pits = I.ingest_pit_stops(spark, zones)
    assert pits.count() == 2 and pits.where("race_id IS NULL").first().duration == "1:02.345"
    laps = I.ingest_lap_times(spark, zones)
    assert laps.count() == 4 and "source_file" not in laps.columns
    assert laps.where("time = '\\\\N'").count() == 1
    q = {r.qualify_id: r for r in I.ingest_qualifying(spark, zones).collect()}
    assert len(q) == 3
    assert q[2].q1 == "" and q[2].q2 is None and q[3].q1 == "\\N"


def test_full_load_replaces_with_one_snapshot(spark, zones):
    I.ingest_circuits(spark, zones)
    df = I.full_load_circuits(spark, zones, "2026-04-18")
    rows = {r.circuit_id: r.name for r in df.collect()}
    assert rows == {1: "Alpha Ring, North", 2: "Beta Park II"}


def test_full_load_of_an_undelivered_date_is_empty(spark, zones):
    I.ingest_circuits(spark, zones)
    df = I.full_load_circuits(spark, zones, "2026-01-01")
    assert df.count() == 0 and df.columns[0] == "circuit_id"


def test_full_load_rejects_bad_date_before_writing(spark, zones):
    I.ingest_circuits(spark, zones)
    with pytest.raises(ValueError):
        I.full_load_circuits(spark, zones, "2021-o3-21")
    assert I.read_processed(spark, zones, "circuits").count() == 3


def test_file_splits_do_not_change_the_loaded_rows(spark, tmp_path):
    header = "raceId,driverId,lap,position,time,milliseconds\n"
    # Invented lap rows, delivered once as one file and once as three.
    rows = [f"{r},{d},{lap},{(d + lap) % 5 + 1},1:2{lap}.000,{60000 + lap}\n" for r in (1, 2) for d in (0, 3, 4) for lap in (1, 2, 3)]
    one = write_raw_zone(str(tmp_path / "one"))
    many = write_raw_zone(str(tmp_path / "many"))
    for z in (one, many):
        for name in os.listdir(z.raw_path("lap_times")):
            os.remove(os.path.join(z.raw_path("lap_times"), name))
    _put(f"{one.raw_path('lap_times')}/all.csv", header + "".join(rows))
    for i in range(3):
        _put(f"{many.raw_path('lap_times')}/part{i}.csv", header + "".join(rows[i::3]))
    a = sorted(map(tuple, I.ingest_lap_times(spark, one).drop("ingestion_date").collect()))
    b = sorted(map(tuple, I.ingest_lap_times(spark, many).drop("ingestion_date").collect()))
    assert a == b and len(a) == len(rows)
