"""How races unfold: stints, positions around pit stops, lap records, and the drivers of any range of seasons.

Laps and stops are told apart by ``race_id``, ``driver_id`` and lap number. Where
a stop has to find a lap, both go into one ordered window, so no lap is paired
with every stop of its race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.plans.laps import HLL_LG_K

KEYS = ["race_id", "driver_id"]


def _named(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})


def _positions(lap_times: DataFrame) -> DataFrame:
    """The driver's running position after each lap, the smallest if several rows have the lap."""
    return _named(lap_times).groupBy(*KEYS, "lap").agg(F.min("position").alias("position"))


def position_at_pit_stop(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Every distinct pit stop with the driver's position on the nearest recorded laps before and after it.

    ``places_lost`` is negative if places were gained. A stop without such a lap, or
    without a race id, has NULL there.
    """
    laps = _positions(lap_times).withColumn("place", F.struct("lap", "position"))
    stops = _named(pit_stops).distinct().select(*KEYS, "stop", "lap", F.lit(True).alias("stopped"))
    both = stops.unionByName(laps.select("race_id", "driver_id", "lap", "place"), allowMissingColumns=True)
    of_driver = Window.partitionBy("race_id", "driver_id")
    earlier, later = (of_driver.orderBy(order).rangeBetween(Window.unboundedPreceding, -1) for order in (F.asc("lap"), F.desc("lap")))
    known = F.col("race_id").isNotNull()
    found = both.select(
        "race_id", "driver_id", "stop", "lap", "stopped",
        F.when(known, F.max("place").over(earlier)).alias("before"), F.when(known, F.min("place").over(later)).alias("after"),
    )
    return found.where("stopped").select(
        "race_id", "driver_id", "stop", "lap", F.col("before.lap").alias("lap_before"), F.col("before.position").alias("position_before"),
        F.col("after.lap").alias("lap_after"), F.col("after.position").alias("position_after"),
        (F.col("after.position") - F.col("before.position")).alias("places_lost"),
    )


POSITION_AT_PIT_STOP_SQL = """
WITH l AS (SELECT raceId, driverId, lap, min(position) AS p FROM lap_times GROUP BY ALL), s AS (SELECT DISTINCT * FROM pit_stops),
b AS (SELECT s.raceId, s.driverId, s.lap, max(l.lap) AS lb FROM s JOIN l USING (raceId, driverId) WHERE l.lap < s.lap GROUP BY ALL),
a AS (SELECT s.raceId, s.driverId, s.lap, min(l.lap) AS la FROM s JOIN l USING (raceId, driverId) WHERE l.lap > s.lap GROUP BY ALL)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap, lb AS lap_before, x.p AS position_before, la AS lap_after,
       y.p AS position_after, y.p - x.p AS places_lost
FROM s LEFT JOIN b USING (raceId, driverId, lap) LEFT JOIN a USING (raceId, driverId, lap)
LEFT JOIN l x ON x.raceId = s.raceId AND x.driverId = s.driverId AND x.lap = lb
LEFT JOIN l y ON y.raceId = s.raceId AND y.driverId = s.driverId AND y.lap = la
"""


def race_stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Each driver's race in stints between pit stops: first and last lap, number of laps and mean known lap time.

    The lap of a stop still belongs to the stint that it ends. A lap time is known
    if all rows of the lap agree on it.
    """
    known = (F.count("milliseconds") == F.count("*")) & (F.min("milliseconds") == F.max("milliseconds"))
    laps = _named(lap_times).groupBy(*KEYS, "lap").agg(F.when(known, F.min("milliseconds")).alias("milliseconds")).withColumn("stops", F.lit(0))
    stops = _named(pit_stops).where("race_id is not null").select(*KEYS, "lap").distinct().withColumn("stops", F.lit(1))
    earlier = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    numbered = laps.unionByName(stops, allowMissingColumns=True).withColumn("stint", (1 + F.coalesce(F.sum("stops").over(earlier), F.lit(0))).cast("int"))
    return numbered.where("stops = 0").groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"), F.avg("milliseconds").alias("mean_milliseconds")
    )


RACE_STINTS_SQL = """
WITH l AS (SELECT raceId, driverId, lap, CASE WHEN count(*) = count(milliseconds) AND min(milliseconds) = max(milliseconds)
                  THEN min(milliseconds) END AS ms FROM lap_times GROUP BY ALL),
s AS (SELECT DISTINCT raceId, driverId, lap AS stop_lap FROM pit_stops),
n AS (SELECT l.raceId, l.driverId, l.lap, l.ms, 1 + count(stop_lap) AS stint
      FROM l LEFT JOIN s ON s.raceId = l.raceId AND s.driverId = l.driverId AND stop_lap < lap GROUP BY ALL)
SELECT raceId AS race_id, driverId AS driver_id, stint::INT AS stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(ms) AS mean_milliseconds FROM n GROUP BY 1, 2, 3
"""


def lap_record_history(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Every lap record of every circuit with its drivers, and the date on which it was beaten.

    Laps are reduced to each driver's best of a race first. The window over a
    circuit runs over its race days, of which there is one a day at most.
    """
    best = _named(lap_times).where("milliseconds is not null").groupBy(*KEYS).agg(F.min("milliseconds").alias("milliseconds"))
    best = best.withColumn("race_best", F.min("milliseconds").over(Window.partitionBy("race_id"))).where("milliseconds = race_best").drop("race_best")
    calendar = races.select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"), F.col("date").alias("record_date"))
    placed = best.join(calendar, "race_id")
    by_day = Window.partitionBy("circuit_id").orderBy("record_date")
    days = placed.groupBy("circuit_id", "record_date").agg(F.min("milliseconds").alias("day_best"))
    before = F.min("day_best").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    records = days.withColumn("before", before).where("before is null or day_best < before").drop("before")
    records = records.withColumn("beaten_on", F.lead("record_date").over(by_day))
    return placed.join(records, ["circuit_id", "record_date"]).where("milliseconds = day_best").select(
        "circuit_id", "race_id", "driver_id", "record_date", "milliseconds", "beaten_on"
    )


LAP_RECORD_HISTORY_SQL = """
WITH b AS (SELECT raceId, circuitId, date, min(milliseconds) AS best FROM lap_times JOIN races USING (raceId) WHERE milliseconds IS NOT NULL GROUP BY ALL),
r AS (SELECT * FROM b WHERE NOT EXISTS (FROM b o WHERE o.circuitId = b.circuitId
      AND (o.date < b.date AND o.best <= b.best OR o.date = b.date AND o.best < b.best)))
SELECT DISTINCT r.circuitId AS circuit_id, r.raceId AS race_id, l.driverId AS driver_id, r.date AS record_date, l.milliseconds,
       (SELECT min(date) FROM r n WHERE n.circuitId = r.circuitId AND n.date > r.date) AS beaten_on
FROM r JOIN lap_times l ON l.raceId = r.raceId AND l.milliseconds = r.best
"""


def season_driver_sketches(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """One summary per season of the driver ids with lap rows: ``race_year``, ``drivers`` (a mergeable sketch of at most 16 KB)."""
    entered = lap_times.select("raceId", "driverId").distinct()
    seasons = races.select("raceId", F.col("year").alias("race_year"))
    return entered.join(seasons, "raceId").groupBy("race_year").agg(F.hll_sketch_agg("driverId", HLL_LG_K).alias("drivers"))


def drivers_in_any_period(sketches: DataFrame) -> DataFrame:
    """About how many different drivers each range of seasons had, from the stored summaries alone.

    For every first season the summaries of the seasons after it are merged one by
    one. The join pairs seasons only, of which there are less than a hundred.
    """
    start = sketches.select(F.col("race_year").alias("from_year"))
    ranges = start.join(sketches, F.col("from_year") <= F.col("race_year"))
    so_far = Window.partitionBy("from_year").orderBy("race_year")
    merged = F.hll_sketch_estimate(F.hll_union_agg("drivers").over(so_far))
    return ranges.select("from_year", F.col("race_year").alias("to_year"), merged.alias("drivers"))


DRIVERS_IN_ANY_PERIOD_EXACT_SQL = """
WITH d AS (SELECT DISTINCT year, driverId FROM lap_times JOIN races USING (raceId)), y AS (SELECT DISTINCT year FROM d)
SELECT a.year AS from_year, b.year AS to_year, count(DISTINCT driverId) AS drivers
FROM y a JOIN y b ON a.year <= b.year JOIN d ON d.year BETWEEN a.year AND b.year GROUP BY 1, 2
"""
