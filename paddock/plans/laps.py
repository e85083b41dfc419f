"""Lap, pit-stop and qualifying analytics over the raw timing tables.

lap_times is the largest table, so every report here aggregates it by
(race, driver) first - a partial/final hash aggregate that shrinks each map
task's rows to one per key before anything is shuffled - and only then joins
the small result to the race calendar. Nothing sends all rows of a race to
one task: a race with hundreds of laps is still combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import competition_rank

# Relative accuracy of the quantile sketch: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Sketch size (log2 of buckets) of the distinct-count sketch: about 0.8% error.
HLL_LG_K = 14


def _per_race_driver(lap_times: DataFrame) -> DataFrame:
    return lap_times.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position", "milliseconds"
    )


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Per race and driver id: laps completed in first position (repeats count)."""
    return (
        _per_race_driver(lap_times)
        .where(F.col("position") == 1)
        .groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("laps_led"))
    )


def _calendar(races: DataFrame) -> DataFrame:
    return races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))


def laps_led_by_season(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver id: laps led, ranked within the season (ties share a rank)."""
    per_season = (
        laps_led(lap_times)
        .join(_calendar(races), "race_id", "inner")
        .groupBy("race_year", "driver_id")
        .agg(F.sum("laps_led").alias("laps_led"))
    )
    return competition_rank(per_season, ["race_year"], [("laps_led", "desc")]).select(
        "race_year", "driver_id", "laps_led", "rank"
    )


def laps_completed_by_season(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver id: lap rows and distinct races with lap rows."""
    per_race = _per_race_driver(lap_times).groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("_laps"))
    return (
        per_race.join(_calendar(races), "race_id", "inner")
        .groupBy("race_year", "driver_id")
        .agg(F.sum("_laps").alias("laps"), F.count(F.lit(1)).alias("races"))
    )


def lap_time_summary(lap_times: DataFrame) -> DataFrame:
    """Per race and driver id: laps, best, total and mean lap milliseconds."""
    return (
        _per_race_driver(lap_times)
        .groupBy("race_id", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.min("milliseconds").alias("best_ms"),
            F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
            F.avg("milliseconds").alias("mean_ms"),
        )
    )


def _pack(high: str | Column, low: str | Column) -> Column:
    """Two INT columns as one BIGINT that sorts like the pair, with a NULL ``low`` first.

    ``min`` and ``max`` over it run in a hash aggregate; over a struct Spark sorts all rows.
    """
    high, low = (F.col(c) if isinstance(c, str) else c for c in (high, low))
    return F.shiftleft(high.cast("long"), 32) + F.coalesce(low.cast("long"), F.lit(-(1 << 31))) + (1 << 31)


def _high(packed: str) -> Column:
    return F.shiftright(F.col(packed), 32).cast("int")


def _low(packed: str) -> Column:
    return F.nullif(F.col(packed).bitwiseAND(F.lit((1 << 32) - 1)) - (1 << 31), F.lit(-(1 << 31))).cast("int")


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Each race's fastest lap time and every driver id who set it, with the first lap they did.

    Per (race, driver) one aggregate keeps the smallest (milliseconds, lap)
    pair; the per-race minimum is then taken over those few rows per race.
    """
    best = (
        _per_race_driver(lap_times)
        .where(F.col("milliseconds").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min(_pack("milliseconds", "lap")).alias("_b"))
        .select("race_id", "driver_id", _low("_b").alias("lap"), _high("_b").alias("best_ms"))
    )
    race_best = F.min("best_ms").over(Window.partitionBy("race_id"))
    return (
        best.withColumn("_race_best", race_best)
        .where(F.col("best_ms") == F.col("_race_best"))
        .select("race_id", "driver_id", "lap", "best_ms")
    )


def approx_lap_time_quantiles(lap_times: DataFrame) -> DataFrame:
    """Per race: lap count and approximate median and 90th percentile of lap milliseconds."""
    q = F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        lap_times.where(F.col("milliseconds").isNotNull())
        .groupBy(F.col("raceId").alias("race_id"))
        .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
        .select("race_id", "laps", F.col("_q")[0].alias("median_ms"), F.col("_q")[1].alias("p90_ms"))
    )


def approx_distinct_drivers_by_season(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: approximate number of distinct driver ids with lap rows.

    Lap rows are first reduced to one row per (race, driver) on the map side;
    those few are joined to the calendar and go into one HyperLogLog sketch per
    season.
    """
    entered = lap_times.select(F.col("raceId").alias("race_id"), "driverId").distinct()
    return (
        entered.join(_calendar(races), "race_id", "inner")
        .groupBy("race_year")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("driverId", HLL_LG_K)).alias("drivers"))
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver id (NULL race its own group): stops and total pit-lane milliseconds."""
    return pit_stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("stops"), F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms")
    )


def fastest_pit_stops(pit_stops: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` quickest stops of each race, ties at the cut included.

    ``rank() <= k`` over a race window lets Spark keep only the top ranks of
    each race in every map task before the shuffle (a partial group limit).
    """
    w = Window.partitionBy("race_id").orderBy(F.col("milliseconds").asc_nulls_last())
    stops = pit_stops.where(F.col("raceId").isNotNull()).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap", "milliseconds"
    )
    return stops.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def qualifying_vs_finish(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Each qualifying row paired with the results rows of the same race and driver id."""
    q = qualifying.where(F.col("raceId").isNotNull()).select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("position").alias("quali_position"),
    )
    r = results.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("position").alias("finish_position"),
        F.col("positionOrder").alias("position_order"),
    )
    return q.join(r, ["race_id", "driver_id"], "inner").select(
        "qualify_id",
        "race_id",
        "driver_id",
        "quali_position",
        "finish_position",
        "position_order",
        (F.col("quali_position") - F.col("position_order")).alias("places_gained"),
    )


def pole_positions_by_season(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver id: qualifying first places."""
    per_race = (
        qualifying.where(F.col("position") == 1)
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    return (
        per_race.join(_calendar(races), "race_id", "inner")
        .groupBy("race_year", "driver_id")
        .agg(F.sum("_p").alias("poles"))
    )


def qualifying_report(qualifying: DataFrame, race_id: int | DataFrame) -> DataFrame:
    """One race's qualifying sheet by position (NULL last); texts unchanged."""
    rows = qualifying
    if isinstance(race_id, DataFrame):
        rows = rows.join(race_id.select(F.col("raceId").alias("_r")), F.col("raceId") == F.col("_r"), "left_semi")
    else:
        rows = rows.where(F.col("raceId") == F.lit(race_id))
    return rows.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "position",
        "q1",
        "q2",
        "q3",
    ).orderBy(F.col("position").asc_nulls_last())


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Per race and driver id: running order after the first and the last recorded lap.

    One aggregate per (race, driver) keeps the smallest (lap, position) pair
    and the largest (lap, -position) pair, so when several cars share an id
    (driver 0) the best position on that lap counts. ``places_gained`` is the
    first position minus the last (positive when the driver moved forward).
    """
    per = (
        _per_race_driver(lap_times)
        .where(F.col("position").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.min(_pack("lap", "position")).alias("_first"),
            F.max(_pack("lap", -F.col("position"))).alias("_last"),
        )
    )
    return per.select(
        "race_id",
        "driver_id",
        "laps",
        _high("_first").alias("first_lap"),
        _low("_first").alias("first_position"),
        _high("_last").alias("last_lap"),
        (-_low("_last")).alias("last_position"),
        (_low("_first") + _low("_last")).alias("places_gained"),
    )


def duration_ms(text: str = "duration"):
    """Pit-stop duration text ('s.SSS' or 'm:ss.SSS') as whole milliseconds; NULL if malformed."""
    t = F.col(text)
    m = F.regexp_extract(t, r"^(?:(\d+):)?(\d+(?:\.\d{1,3})?)$", 1)
    sec = F.regexp_extract(t, r"^(?:(\d+):)?(\d+(?:\.\d{1,3})?)$", 2)
    minutes = F.when(m == "", F.lit(0)).otherwise(m.try_cast("int"))
    millis = F.round(sec.try_cast("decimal(12,3)") * 1000).cast("int")
    return F.when(sec == "", F.lit(None).cast("int")).otherwise(minutes * 60000 + millis)


def pit_stop_durations(pit_stops: DataFrame) -> DataFrame:
    """Every pit stop with its duration text parsed to milliseconds, and whether that
    agrees with the recorded milliseconds (NULL when either side is unknown)."""
    parsed = pit_stops.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "lap",
        "duration",
        "milliseconds",
        duration_ms("duration").alias("duration_ms"),
    )
    return parsed.withColumn("agrees", F.col("duration_ms") == F.col("milliseconds"))


def busiest_race(qualifying: DataFrame) -> DataFrame:
    """The race id with the most qualifying rows (ties: the smallest id), as a one-row table."""
    counts = qualifying.where(F.col("raceId").isNotNull()).groupBy("raceId").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("raceId").asc()).limit(1).select("raceId")


# Reference SQL (DuckDB over the raw tables).
LAPS_LED_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps_led
FROM lap_times WHERE position = 1 GROUP BY ALL"""

LAPS_LED_BY_SEASON_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY laps_led DESC) AS INT) AS rank
FROM (SELECT ra.year AS race_year, l.driverId AS driver_id, count(*) AS laps_led
      FROM lap_times l JOIN races ra ON ra.raceId = l.raceId
      WHERE l.position = 1 GROUP BY ALL)"""

LAPS_COMPLETED_BY_SEASON_SQL = """
SELECT ra.year AS race_year, l.driverId AS driver_id, count(*) AS laps, count(DISTINCT l.raceId) AS races
FROM lap_times l JOIN races ra ON ra.raceId = l.raceId GROUP BY ALL"""

LAP_TIME_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, avg(milliseconds) AS mean_ms
FROM lap_times GROUP BY ALL"""

FASTEST_LAP_PER_RACE_SQL = """
WITH best AS (SELECT raceId, min(milliseconds) AS best_ms FROM lap_times GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, min(l.lap) AS lap, b.best_ms
FROM lap_times l JOIN best b ON b.raceId = l.raceId AND l.milliseconds = b.best_ms
GROUP BY ALL"""

# Exact ranks ceil(0.5 n) and ceil(0.9 n), which the sketch must come within 1% of
# (of the lap count n) for every race.
EXACT_LAP_TIME_QUANTILES_SQL = """
WITH o AS (
  SELECT raceId, milliseconds,
         row_number() OVER (PARTITION BY raceId ORDER BY milliseconds) AS rn,
         count(*) OVER (PARTITION BY raceId) AS n
  FROM lap_times WHERE milliseconds IS NOT NULL)
SELECT raceId AS race_id, any_value(n) AS laps,
       max(milliseconds) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS median_ms,
       max(milliseconds) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_ms
FROM o GROUP BY raceId"""

PIT_STOP_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM pit_stops GROUP BY ALL"""

FASTEST_PIT_STOPS_SQL = """
SELECT * FROM (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, milliseconds,
         CAST(rank() OVER (PARTITION BY raceId ORDER BY milliseconds ASC NULLS LAST) AS INT) AS rank
  FROM pit_stops WHERE raceId IS NOT NULL)
WHERE rank <= 3"""

QUALIFYING_VS_FINISH_SQL = """
SELECT q.qualifyId AS qualify_id, q.raceId AS race_id, q.driverId AS driver_id,
       q.position AS quali_position, r.position AS finish_position, r.positionOrder AS position_order,
       q.position - r.positionOrder AS places_gained
FROM qualifying q JOIN results r ON r.raceId = q.raceId AND r.driverId = q.driverId"""

POLE_POSITIONS_BY_SEASON_SQL = """
SELECT ra.year AS race_year, q.driverId AS driver_id, count(*) AS poles
FROM qualifying q JOIN races ra ON ra.raceId = q.raceId
WHERE q.position = 1 GROUP BY ALL"""

QUALIFYING_REPORT_SQL = """
SELECT qualifyId AS qualify_id, driverId AS driver_id, constructorId AS constructor_id, position, q1, q2, q3
FROM qualifying
WHERE raceId = (SELECT raceId FROM qualifying WHERE raceId IS NOT NULL
                GROUP BY raceId ORDER BY count(*) DESC, raceId LIMIT 1)"""

LAP_POSITION_CHANGES_SQL = """
WITH l AS (SELECT raceId, driverId, lap, position FROM lap_times WHERE position IS NOT NULL),
b AS (SELECT raceId, driverId, count(*) AS laps, min(lap) AS first_lap, max(lap) AS last_lap FROM l GROUP BY ALL),
f AS (SELECT l.raceId, l.driverId, min(l.position) AS p FROM l JOIN b USING (raceId, driverId)
      WHERE l.lap = b.first_lap GROUP BY ALL),
t AS (SELECT l.raceId, l.driverId, min(l.position) AS p FROM l JOIN b USING (raceId, driverId)
      WHERE l.lap = b.last_lap GROUP BY ALL)
SELECT b.raceId AS race_id, b.driverId AS driver_id, b.laps, b.first_lap, f.p AS first_position,
       b.last_lap, t.p AS last_position, f.p - t.p AS places_gained
FROM b JOIN f USING (raceId, driverId) JOIN t USING (raceId, driverId)"""

PIT_STOP_DURATIONS_SQL = """
WITH p AS (
  SELECT raceId, driverId, stop, lap, duration, milliseconds,
         regexp_extract(duration, '^(?:(\\d+):)?(\\d+(?:\\.\\d{1,3})?)$', 1) AS m,
         regexp_extract(duration, '^(?:(\\d+):)?(\\d+(?:\\.\\d{1,3})?)$', 2) AS s
  FROM pit_stops)
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, duration, milliseconds,
       CASE WHEN s = '' THEN NULL
            ELSE CAST(CASE WHEN m = '' THEN 0 ELSE CAST(m AS INTEGER) END * 60000
                      + round(CAST(s AS DECIMAL(12,3)) * 1000) AS INTEGER) END AS duration_ms,
       (CASE WHEN s = '' THEN NULL
             ELSE CAST(CASE WHEN m = '' THEN 0 ELSE CAST(m AS INTEGER) END * 60000
                       + round(CAST(s AS DECIMAL(12,3)) * 1000) AS INTEGER) END) = milliseconds AS agrees
FROM p"""
