"""Season standings and totals over the wide race_results table.

Groups compare exactly (NULL is a key of its own). ``total_points`` is the
DOUBLE sum of points (NULL when every value is NULL), ``win`` counts rows in
first position, and ``rank`` is the competition rank within a season by
points then wins, both descending with NULL last (see
``operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import competition_rank
from paddock.operators.relational import filter_equals, points_and_wins
from paddock.plans.race_results import RACE_RESULTS_SQL, RaceTables, race_results
from paddock.sources.sinks import refuse_existing, write_table
from paddock.zones import Zones

DRIVER_KEYS = ["race_year", "driver_name", "driver_nationality", "team"]
TEAM_KEYS = ["race_year", "team"]
POINTS_THEN_WINS = [("total_points", "desc"), ("win", "desc")]


def season_totals(rr: DataFrame, keys: list[str], year: int | None = None) -> DataFrame:
    """Points and wins per group, optionally for one season (the filter reaches the scan)."""
    src = rr if year is None else filter_equals(rr, F.col("race_year") == F.lit(year))
    return points_and_wins(src, keys)


def ranked_standings(rr: DataFrame, keys: list[str]) -> DataFrame:
    """Totals per group ranked within each season; the totals are stored first, so the sums are made once."""
    return competition_rank(season_totals(rr, keys), ["race_year"], POINTS_THEN_WINS, stored=True).select(
        *keys, "total_points", "win", "rank"
    )


def driver_standings(rr: DataFrame) -> DataFrame:
    """Per season, driver name, nationality and team: points, wins and rank."""
    return ranked_standings(rr, DRIVER_KEYS)


def constructor_standings(rr: DataFrame) -> DataFrame:
    """Per season and team: points, wins and rank."""
    return ranked_standings(rr, TEAM_KEYS)


def driver_season_totals(rr: DataFrame, year: int) -> DataFrame:
    """One season's driver totals, without rank."""
    return season_totals(rr, DRIVER_KEYS, year)


def constructor_season_totals(rr: DataFrame, year: int) -> DataFrame:
    """One season's team totals, without rank."""
    return season_totals(rr, TEAM_KEYS, year)


def nationality_standings(rr: DataFrame) -> DataFrame:
    """Per season and driver nationality: points, wins and rank."""
    return ranked_standings(rr, ["race_year", "driver_nationality"])


def season_top_drivers(rr: DataFrame, k: int = 3) -> DataFrame:
    """Driver standings rows ranked ``k`` or better; ties at the cut are all kept."""
    return driver_standings(rr).where(F.col("rank") <= k)


def driver_champions(rr: DataFrame) -> DataFrame:
    """Driver standings rows ranked first (several when fully tied)."""
    return driver_standings(rr).where(F.col("rank") == 1)


def constructor_champions(rr: DataFrame) -> DataFrame:
    """Constructor standings rows ranked first."""
    return constructor_standings(rr).where(F.col("rank") == 1)


def constructor_points_share(rr: DataFrame) -> DataFrame:
    """Per season and team: points, the season's points over all teams, and the team's share.

    Season totals are one row per season, joined back null-safely; the share
    is NULL when the season scored no points (or only NULL points).
    """
    teams = season_totals(rr, TEAM_KEYS)
    seasons = teams.groupBy(F.col("race_year").alias("_season")).agg(F.sum("total_points").alias("season_points"))
    joined = teams.join(seasons, F.col("race_year").eqNullSafe(F.col("_season")), "inner")
    share = F.when(F.col("season_points") != 0, F.col("total_points") / F.col("season_points"))
    return joined.select("race_year", "team", "total_points", "season_points", share.alias("points_share"))


def standings_after_round(t: RaceTables, year: int, round_: int) -> DataFrame:
    """Driver standings of one season counting only races up to ``round_``.

    The season and round filters apply to the races before the join, so only
    those races' results are joined and aggregated.
    """
    races = t.races.where((F.col("race_year") == F.lit(year)) & (F.col("round") <= F.lit(round_)))
    rr = race_results(RaceTables(t.results, races, t.circuits, t.drivers, t.constructors))
    return driver_standings(rr)


def career_totals(rr: DataFrame, keys: list[str]) -> DataFrame:
    """All-time points, wins, entries and seasons per group, ranked over all time."""
    totals = rr.groupBy(*keys).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("win"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("race_year").alias("seasons"),
    )
    return competition_rank(totals, [], POINTS_THEN_WINS, stored=True).select(
        *keys, "total_points", "win", "entries", "seasons", "rank"
    )


def driver_career_totals(rr: DataFrame) -> DataFrame:
    """All-time points, wins, entries and seasons per driver name and nationality, ranked."""
    return career_totals(rr, ["driver_name", "driver_nationality"])


def constructor_career_totals(rr: DataFrame) -> DataFrame:
    """All-time points, wins, entries and seasons per team name, ranked."""
    return career_totals(rr, ["team"])


def write_ranked_standings(
    spark: SparkSession, rr: DataFrame, keys: list[str], target: str, create_only: bool = False
) -> int:
    """Store season standings for ``keys`` at ``target``; return the rows written.

    With ``create_only`` an existing target is refused before anything is read.
    """
    if create_only:
        refuse_existing(spark, target)
    return write_table(ranked_standings(rr, keys), target, create_only=create_only)


def refresh_standings(
    spark: SparkSession, zones: Zones, race_results_df: DataFrame | None = None, create_only: bool = False
) -> dict[str, DataFrame]:
    """Write both standings tables from the stored race_results and return them as stored."""
    rr = race_results_df if race_results_df is not None else spark.read.parquet(
        zones.presentation_path("race_results")
    )
    out = {}
    for name, keys in (("driver_standings", DRIVER_KEYS), ("constructor_standings", TEAM_KEYS)):
        path = zones.presentation_path(name)
        write_ranked_standings(spark, rr, keys, path, create_only=create_only)
        out[name] = spark.read.parquet(path)
    return out


def write_standings_new(spark: SparkSession, rr: DataFrame, target: str) -> DataFrame:
    """Write driver standings to ``target`` only if nothing exists there; return them as stored."""
    write_ranked_standings(spark, rr, DRIVER_KEYS, target, create_only=True)
    return spark.read.parquet(target)


# Reference SQL (DuckDB over the raw tables) for the standings.
_RR = f"WITH race_results AS ({RACE_RESULTS_SQL})\n"

DRIVER_TOTALS_SQL = (
    _RR
    + """, totals AS (
  SELECT race_year, driver_name, driver_nationality, team,
         sum(points) AS total_points,
         count(*) FILTER (WHERE position = 1) AS win
  FROM race_results GROUP BY ALL)
"""
)

DRIVER_STANDINGS_SQL = (
    DRIVER_TOTALS_SQL
    + """SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, win DESC) AS INT) AS rank
FROM totals"""
)

TEAM_TOTALS_SQL = (
    _RR
    + """, totals AS (
  SELECT race_year, team, sum(points) AS total_points,
         count(*) FILTER (WHERE position = 1) AS win
  FROM race_results GROUP BY ALL)
"""
)

CONSTRUCTOR_STANDINGS_SQL = (
    TEAM_TOTALS_SQL
    + """SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, win DESC) AS INT) AS rank
FROM totals"""
)

NATIONALITY_STANDINGS_SQL = (
    _RR
    + """, totals AS (
  SELECT race_year, driver_nationality, sum(points) AS total_points,
         count(*) FILTER (WHERE position = 1) AS win
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, win DESC) AS INT) AS rank
FROM totals"""
)


def driver_season_totals_sql(year: int) -> str:
    return DRIVER_TOTALS_SQL + f"SELECT * FROM totals WHERE race_year = {int(year)}"


def constructor_season_totals_sql(year: int) -> str:
    return TEAM_TOTALS_SQL + f"SELECT * FROM totals WHERE race_year = {int(year)}"


def season_top_drivers_sql(k: int) -> str:
    return f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE rank <= {int(k)}"


DRIVER_CHAMPIONS_SQL = f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE rank = 1"
CONSTRUCTOR_CHAMPIONS_SQL = f"SELECT * FROM ({CONSTRUCTOR_STANDINGS_SQL}) WHERE rank = 1"


def standings_after_round_sql(year: int, round_: int) -> str:
    rr = RACE_RESULTS_SQL.replace(
        "JOIN races ra ON ra.raceId = r.raceId",
        f"JOIN races ra ON ra.raceId = r.raceId AND ra.year = {int(year)} AND ra.round <= {int(round_)}",
    )
    return (
        f"WITH race_results AS ({rr})"
        + """, totals AS (
  SELECT race_year, driver_name, driver_nationality, team,
         sum(points) AS total_points,
         count(*) FILTER (WHERE position = 1) AS win
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, win DESC) AS INT) AS rank
FROM totals"""
    )


def _career_sql(keys: str) -> str:
    return (
        _RR
        + f""", totals AS (
  SELECT {keys}, sum(points) AS total_points,
         count(*) FILTER (WHERE position = 1) AS win,
         count(*) AS entries, count(DISTINCT race_year) AS seasons
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY total_points DESC NULLS LAST, win DESC) AS INT) AS rank
FROM totals"""
    )


DRIVER_CAREER_TOTALS_SQL = _career_sql("driver_name, driver_nationality")
CONSTRUCTOR_CAREER_TOTALS_SQL = _career_sql("team")

CONSTRUCTOR_POINTS_SHARE_SQL = (
    TEAM_TOTALS_SQL
    + """, seasons AS (SELECT race_year, sum(total_points) AS season_points FROM totals GROUP BY race_year)
SELECT t.race_year, t.team, t.total_points, s.season_points,
       CASE WHEN s.season_points <> 0 THEN t.total_points / s.season_points END AS points_share
FROM totals t JOIN seasons s ON t.race_year IS NOT DISTINCT FROM s.race_year"""
)
