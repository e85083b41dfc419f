"""Reports over the wide race_results table and over raw results.

Row-level reports (one race, one driver, one team-season) filter first so
the predicates reach the scans and only matching races are joined; grouped
reports aggregate with one partial/final hash aggregate and rank through
``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import competition_rank
from paddock.operators.relational import filter_all, sort_desc
from paddock.operators.relational import top_rows as _top_rows
from paddock.plans.race_results import RACE_RESULTS_COLUMNS, RACE_RESULTS_SQL

_NO_CREATED = RACE_RESULTS_COLUMNS  # race_results columns without created_date


def race_report(rr: DataFrame, year: int, race_name: str) -> DataFrame:
    """All rows of one named race in one season, highest points first (NULL last)."""
    rows = filter_all(rr, [F.col("race_year") == F.lit(year), F.col("race_name") == F.lit(race_name)])
    return sort_desc(rows, "points")


def top_rows(rr: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by points (NULL last), then every column ascending (NULL first)."""
    rows = rr.select(*_NO_CREATED)
    order = [F.col("points").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in _NO_CREATED if c != "points"
    ]
    return _top_rows(rows, order, n)


def driver_race_history(rr: DataFrame, driver: str | DataFrame) -> DataFrame:
    """Every row of one driver name (namesakes together), by race date, NULL dates last.

    ``driver`` is the exact name, or a one-column DataFrame of names to match.
    """
    rows = _match(rr.select(*_NO_CREATED), "driver_name", driver)
    return rows.orderBy(F.col("race_date").asc_nulls_last())


def team_season_report(rr: DataFrame, year: int, team: str | DataFrame) -> DataFrame:
    """One team's rows in one season, by race date (NULL last) then points descending (NULL last)."""
    rows = _match(rr.where(F.col("race_year") == F.lit(year)).select(*_NO_CREATED), "team", team)
    return rows.orderBy(F.col("race_date").asc_nulls_last(), F.col("points").desc_nulls_last())


def _match(df: DataFrame, column: str, value: str | DataFrame) -> DataFrame:
    if isinstance(value, DataFrame):
        # One (or a few) names picked by a query: a semi-join keeps the plan lazy.
        return df.join(value.select(F.col(column).alias("_v")), F.col(column) == F.col("_v"), "left_semi")
    return df.where(F.col(column) == F.lit(value))


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """The non-NULL value of ``column`` with the most rows (ties: the smallest), as a one-row table."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(column).asc()).limit(1).select(column)


def pole_to_win(rr: DataFrame) -> DataFrame:
    """Per season: wins, and wins from the first grid slot."""
    return rr.groupBy("race_year").agg(
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if((F.col("position") == 1) & (F.col("grid") == 1)).alias("wins_from_pole"),
    )


def entries_per_team_season(rr: DataFrame) -> DataFrame:
    """Per season and team: entries and distinct non-NULL driver names."""
    return rr.groupBy("race_year", "team").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("driver_name").alias("drivers")
    )


def driver_team_changes(rr: DataFrame) -> DataFrame:
    """Drivers (name, nationality) who drove for two or more teams in a season (NULL team counts)."""
    pairs = rr.select("race_year", "driver_name", "driver_nationality", "team").distinct()
    return (
        pairs.groupBy("race_year", "driver_name", "driver_nationality")
        .agg(F.count(F.lit(1)).alias("teams"))
        .where(F.col("teams") >= 2)
    )


def grid_position_points(rr: DataFrame) -> DataFrame:
    """Per season and grid slot (0 and NULL included): entries, points and wins."""
    return rr.groupBy("race_year", "grid").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("win"),
    )


def circuit_winners(rr: DataFrame) -> DataFrame:
    """All-time wins per circuit location and driver name, ranked within each location."""
    wins = rr.where(F.col("position") == 1).groupBy("circuit_location", "driver_name").agg(
        F.count(F.lit(1)).alias("wins")
    )
    return competition_rank(wins, ["circuit_location"], [("wins", "desc")]).select(
        "circuit_location", "driver_name", "wins", "rank"
    )


def race_winners(rr: DataFrame) -> DataFrame:
    """Every row in first position (repeats stay repeated)."""
    return rr.where(F.col("position") == 1).select(
        "race_year", "race_name", "race_date", "circuit_location", "driver_name", "team", "points"
    )


def podium_counts(rr: DataFrame) -> DataFrame:
    """Per season, driver name, nationality and team: podium finishes and entries."""
    return rr.groupBy("race_year", "driver_name", "driver_nationality", "team").agg(
        F.count_if(F.col("position").isin(1, 2, 3)).alias("podiums"),
        F.count(F.lit(1)).alias("entries"),
    )


def retirements_by_team(rr: DataFrame) -> DataFrame:
    """Per season and team: entries and non-finishes (NULL position)."""
    return rr.groupBy("race_year", "team").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position").isNull()).alias("retirements")
    )


# --- Reports over raw results joined to the race calendar (ids, not names) ---


def results_with_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Raw results of races on the calendar, with the race's season as ``race_year``."""
    cal = races.select(F.col("raceId").alias("_race"), F.col("year").alias("race_year"))
    return results.join(cal, results["raceId"] == cal["_race"], "inner").drop("_race")


def race_points_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per race on the calendar: entries, finishers and points awarded.

    Aggregates the results by race id first (partial aggregation collapses
    each race on the map side), then joins the much smaller per-race totals
    to the calendar.
    """
    per_race = results.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("position").alias("finishers"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
    )
    cal = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("name").alias("race_name"))
    return per_race.join(cal, "race_id", "inner").select(
        "race_id", "race_year", "race_name", "entries", "finishers", "total_points"
    )


def fastest_lap_leaders(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver id: results rows with the fastest lap (rank 1)."""
    rows = results_with_season(results.where(F.col("rank") == 1), races)
    return rows.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("fastest_laps")
    )


def results_by_status(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and status code (text as stored): entries."""
    rows = results_with_season(results, races)
    return rows.groupBy("race_year", F.col("statusId").alias("status_id")).agg(F.count(F.lit(1)).alias("entries"))


def driver_standings_by_id(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season standings per driver id: namesakes stay apart and team changes merge."""
    totals = season_points_by_id(results, races)
    return competition_rank(totals, ["race_year"], [("total_points", "desc"), ("win", "desc")], stored=True).select(
        "race_year", "driver_id", "total_points", "win", "rank"
    )


def season_points_by_id(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points and wins per season and driver id over results of races on the calendar."""
    rows = results_with_season(results, races)
    return rows.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("win"),
    )


def winner_ages(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each race win with the winner's age in days on race day, ranked youngest first per season.

    Only results rows in first position are joined, so the joins see about one
    row per race; drivers without a date of birth are left out.
    """
    wins = results.where(F.col("position") == 1).select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
    cal = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").alias("_day"))
    born = drivers.where(F.col("dob").isNotNull()).select(F.col("driverId").alias("driver_id"), F.col("dob").alias("_dob"))
    aged = wins.join(cal, "race_id", "inner").join(born, "driver_id", "inner").select(
        "race_year", "race_id", "driver_id", F.datediff("_day", "_dob").alias("age_days")
    )
    return competition_rank(aged, ["race_year"], [("age_days", "asc")], name="youngest_rank")


# Reference SQL (DuckDB over the raw tables).
_RR = f"WITH race_results AS ({RACE_RESULTS_SQL})\n"


def race_report_sql(year: int, race_name: str) -> str:
    name = race_name.replace("'", "''")
    return _RR + f"SELECT * FROM race_results WHERE race_year = {int(year)} AND race_name = '{name}'"


def top_rows_sql(n: int) -> str:
    cols = ", ".join(f"{c} ASC NULLS FIRST" for c in _NO_CREATED if c != "points")
    return _RR + f"SELECT * FROM race_results ORDER BY points DESC NULLS LAST, {cols} LIMIT {int(n)}"


POLE_TO_WIN_SQL = (
    _RR
    + """SELECT race_year,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position = 1 AND grid = 1) AS wins_from_pole
FROM race_results GROUP BY race_year"""
)

ENTRIES_PER_TEAM_SEASON_SQL = (
    _RR + "SELECT race_year, team, count(*) AS entries, count(DISTINCT driver_name) AS drivers FROM race_results GROUP BY ALL"
)

DRIVER_TEAM_CHANGES_SQL = (
    _RR
    + """SELECT race_year, driver_name, driver_nationality, count(*) AS teams
FROM (SELECT DISTINCT race_year, driver_name, driver_nationality, team FROM race_results)
GROUP BY ALL HAVING count(*) >= 2"""
)

GRID_POSITION_POINTS_SQL = (
    _RR
    + """SELECT race_year, grid, count(*) AS entries, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS win
FROM race_results GROUP BY ALL"""
)

CIRCUIT_WINNERS_SQL = (
    _RR
    + """SELECT circuit_location, driver_name, wins,
       CAST(rank() OVER (PARTITION BY circuit_location ORDER BY wins DESC) AS INT) AS rank
FROM (SELECT circuit_location, driver_name, count(*) AS wins
      FROM race_results WHERE position = 1 GROUP BY ALL)"""
)

RACE_WINNERS_SQL = (
    _RR
    + """SELECT race_year, race_name, race_date, circuit_location, driver_name, team, points
FROM race_results WHERE position = 1"""
)

PODIUM_COUNTS_SQL = (
    _RR
    + """SELECT race_year, driver_name, driver_nationality, team,
       count(*) FILTER (WHERE position IN (1, 2, 3)) AS podiums, count(*) AS entries
FROM race_results GROUP BY ALL"""
)

RETIREMENTS_BY_TEAM_SQL = (
    _RR
    + """SELECT race_year, team, count(*) AS entries,
       count(*) FILTER (WHERE position IS NULL) AS retirements
FROM race_results GROUP BY ALL"""
)

MOST_FREQUENT_DRIVER_SQL = (
    "(SELECT driver_name FROM race_results WHERE driver_name IS NOT NULL "
    "GROUP BY driver_name ORDER BY count(*) DESC, driver_name LIMIT 1)"
)

DRIVER_RACE_HISTORY_SQL = (
    _RR
    + f"SELECT {', '.join(_NO_CREATED)} FROM race_results WHERE driver_name = {MOST_FREQUENT_DRIVER_SQL}"
)


def team_season_report_sql(year: int) -> str:
    pick = (
        f"(SELECT team FROM race_results WHERE race_year = {int(year)} AND team IS NOT NULL "
        "GROUP BY team ORDER BY count(*) DESC, team LIMIT 1)"
    )
    return _RR + f"SELECT {', '.join(_NO_CREATED)} FROM race_results WHERE race_year = {int(year)} AND team = {pick}"


RACE_POINTS_SUMMARY_SQL = """
SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
       count(*) AS entries, count(r.position) AS finishers, sum(r.points) AS total_points
FROM results r JOIN races ra ON ra.raceId = r.raceId
GROUP BY ALL"""

FASTEST_LAP_LEADERS_SQL = """
SELECT ra.year AS race_year, r.driverId AS driver_id, count(*) AS fastest_laps
FROM results r JOIN races ra ON ra.raceId = r.raceId
WHERE r.rank = 1 GROUP BY ALL"""

RESULTS_BY_STATUS_SQL = """
SELECT ra.year AS race_year, r.statusId AS status_id, count(*) AS entries
FROM results r JOIN races ra ON ra.raceId = r.raceId
GROUP BY ALL"""

DRIVER_STANDINGS_BY_ID_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, win DESC) AS INT) AS rank
FROM (SELECT ra.year AS race_year, r.driverId AS driver_id, sum(r.points) AS total_points,
             count(*) FILTER (WHERE r.position = 1) AS win
      FROM results r JOIN races ra ON ra.raceId = r.raceId GROUP BY ALL)"""

SEASON_POINTS_BY_ID_SQL = """
SELECT ra.year AS race_year, r.driverId AS driver_id, sum(r.points) AS total_points,
       count(*) FILTER (WHERE r.position = 1) AS win
FROM results r JOIN races ra ON ra.raceId = r.raceId GROUP BY ALL"""

WINNER_AGES_SQL = """
WITH w AS (
  SELECT ra.year AS race_year, r.raceId AS race_id, r.driverId AS driver_id,
         CAST(date_diff('day', d.dob, ra.date) AS INTEGER) AS age_days
  FROM results r JOIN races ra ON ra.raceId = r.raceId JOIN drivers d ON d.driverId = r.driverId
  WHERE r.position = 1 AND d.dob IS NOT NULL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY age_days) AS INT) AS youngest_rank FROM w"""
