"""Duration parsing and first/last running order on small invented rows."""

from paddock.plans import laps as L


def test_duration_text_to_milliseconds(spark):
    texts = ["22.5", "1:02.345", "0.9", "10", "", "abc", "1:2:3", None, "2:00.0001"]
    df = spark.createDataFrame([(t,) for t in texts], "duration STRING")
    got = [r[0] for r in df.select(L.duration_ms("duration")).collect()]
    assert got == [22500, 62345, 900, 10000, None, None, None, None, None]


def test_first_and_last_running_order(spark):
    rows = [
        (1, 5, 1, 8), (1, 5, 2, 6), (1, 5, 3, 3),   # gains five places
        (1, 0, 1, 2), (1, 0, 1, 9), (1, 0, 2, 4),   # two unregistered cars share id 0
        (1, 7, 1, None), (1, 7, 2, 1),              # NULL position rows are skipped
    ]
    df = spark.createDataFrame(
        [r + (90000,) for r in rows], "raceId BIGINT, driverId BIGINT, lap INT, position INT, milliseconds INT"
    )
    got = {(r.race_id, r.driver_id): (r.laps, r.first_lap, r.first_position, r.last_lap, r.last_position, r.places_gained)
           for r in L.lap_position_changes(df).collect()}
    assert got == {
        (1, 5): (3, 1, 8, 3, 3, 5),
        (1, 0): (3, 1, 2, 2, 4, -2),
        (1, 7): (1, 2, 1, 2, 1, 0),
    }
