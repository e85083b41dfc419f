"""Runnable jobs over a folder of raw tables stored as Parquet.

Each function takes ``(spark, folder)``, where ``folder`` holds one
``<name>.parquet`` per raw table (circuits, races, drivers, constructors,
results, lap_times, pit_stops, qualifying, circuit_snapshots), and returns
the job's result as a lazy DataFrame. Reports shape the raw tables with the
same step the ingestion jobs use, so their input equals the processed zone
without a separate load. Jobs that must store a table write it under a fresh
folder of the session's shared work root (``spark.checkpoint.dir``) and
return it as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import laps as L
from paddock.plans import quality as Q
from paddock.plans import race_flow as FL
from paddock.plans import records as RC
from paddock.plans import refresh as RF
from paddock.plans import reports as RP
from paddock.plans import standings as ST
from paddock.plans import strengths as SG
from paddock.plans import titles as TI
from paddock.plans.race_results import RACE_RESULTS_SQL, RaceTables
from paddock.plans.race_results import build_race_results as _build
from paddock.plans.race_results import race_results as _race_results
from paddock.plans.race_results import races_with_circuits as _races_with_circuits
from paddock.sources.readers import scan_table
from paddock.sources.sinks import store_scratch, write_overwrite
from paddock.zones import Zones, new_run_root

# Default parameters of the parameterised reports: the 2020 season, and the
# 2020 Abu Dhabi Grand Prix for the single-race report.
REPORT_YEAR = 2020
REPORT_RACE_NAME = "Abu Dhabi Grand Prix"
REPORT_ROUND = 3
TOP_N = 20
TOP_K = 3


def _tables(spark: SparkSession, folder: str) -> RaceTables:
    return RaceTables.from_raw_tables(spark, folder)


def _rr(spark: SparkSession, folder: str) -> DataFrame:
    return _race_results(_tables(spark, folder))


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_table(spark, folder, name)


def _zones(spark: SparkSession, label: str) -> Zones:
    return Zones.under(new_run_root(spark, label))


# --- wide table and standings -------------------------------------------------


def build_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write race_results to a presentation zone and return it as stored."""
    return _build(spark, _zones(spark, "race-results"), _tables(spark, folder))


def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Write driver standings (every season) to a presentation zone and return them."""
    path = _zones(spark, "standings").presentation_path("driver_standings")
    ST.write_ranked_standings(spark, _rr(spark, folder), ST.DRIVER_KEYS, path)
    return spark.read.parquet(path)


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Write constructor standings (every season) to a presentation zone and return them."""
    path = _zones(spark, "standings").presentation_path("constructor_standings")
    ST.write_ranked_standings(spark, _rr(spark, folder), ST.TEAM_KEYS, path)
    return spark.read.parquet(path)


def create_only_standings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write driver standings to a new location, failing if anything exists there."""
    target = target or _zones(spark, "standings-new").presentation_path("driver_standings")
    return ST.write_standings_new(spark, _rr(spark, folder), target)


def race_report(spark: SparkSession, folder: str, year: int = REPORT_YEAR, race_name: str = REPORT_RACE_NAME) -> DataFrame:
    """All rows of one named race in one season, highest points first (NULL last)."""
    return RP.race_report(_rr(spark, folder), year, race_name)


def driver_season_totals(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """One season's driver totals, without rank."""
    return ST.driver_season_totals(_rr(spark, folder), year)


def constructor_season_totals(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """One season's team totals, without rank."""
    return ST.constructor_season_totals(_rr(spark, folder), year)


def races_with_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Races whose circuit is in the current circuit file, with the circuit's location."""
    t = _tables(spark, folder)
    return _races_with_circuits(t.races, t.circuits)


def top_rows(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The first ``n`` rows by points (NULL last), then every column ascending (NULL first)."""
    return RP.top_rows(_rr(spark, folder), n)


def standings_after_round(spark: SparkSession, folder: str, year: int = REPORT_YEAR, round_: int = REPORT_ROUND) -> DataFrame:
    """Driver standings of one season counting only races up to ``round_``."""
    return ST.standings_after_round(_tables(spark, folder), year, round_)


def driver_race_history(spark: SparkSession, folder: str, driver_name: str | None = None) -> DataFrame:
    """One driver's rows by date; with no name, the driver name with the most entries."""
    rr = _rr(spark, folder)
    return RP.driver_race_history(rr, driver_name if driver_name is not None else RP.most_frequent(rr, "driver_name"))


def team_season_report(spark: SparkSession, folder: str, year: int = REPORT_YEAR, team: str | None = None) -> DataFrame:
    """One team's season; with no team, the team with the most entries that season."""
    rr = _rr(spark, folder)
    pick = team if team is not None else RP.most_frequent(rr.where(rr.race_year == year), "team")
    return RP.team_season_report(rr, year, pick)


def pole_to_win(spark, folder):
    """Per season: wins, and wins from the first grid slot."""
    return RP.pole_to_win(_rr(spark, folder))


def entries_per_team_season(spark, folder):
    """Per season and team: entries and distinct non-NULL driver names."""
    return RP.entries_per_team_season(_rr(spark, folder))


def driver_team_changes(spark, folder):
    """Drivers (name, nationality) who drove for two or more teams in a season (NULL team counts)."""
    return RP.driver_team_changes(_rr(spark, folder))


def grid_position_points(spark, folder):
    """Per season and grid slot (0 and NULL included): entries, points and wins."""
    return RP.grid_position_points(_rr(spark, folder))


def circuit_winners(spark, folder):
    """All-time wins per circuit location and driver name, ranked within each location."""
    return RP.circuit_winners(_rr(spark, folder))


def season_top_drivers(spark, folder, k: int = TOP_K):
    """Driver standings rows ranked ``k`` or better; ties at the cut are all kept."""
    return ST.season_top_drivers(_rr(spark, folder), k)


def driver_champions(spark, folder):
    """Driver standings rows ranked first (several when fully tied)."""
    return ST.driver_champions(_rr(spark, folder))


def constructor_champions(spark, folder):
    """Constructor standings rows ranked first."""
    return ST.constructor_champions(_rr(spark, folder))


def constructor_points_share(spark, folder):
    """Per season and team: points, the season's points over all teams, and the team's share."""
    return ST.constructor_points_share(_rr(spark, folder))


def nationality_standings(spark, folder):
    """Per season and driver nationality: points, wins and rank."""
    return ST.nationality_standings(_rr(spark, folder))


def driver_career_totals(spark, folder):
    """All-time points, wins, entries and seasons per driver name and nationality, ranked."""
    return ST.driver_career_totals(_rr(spark, folder))


def constructor_career_totals(spark, folder):
    """All-time points, wins, entries and seasons per team name, ranked."""
    return ST.constructor_career_totals(_rr(spark, folder))


def race_winners(spark, folder):
    """Every row in first position (repeats stay repeated)."""
    return RP.race_winners(_rr(spark, folder))


def podium_counts(spark, folder):
    """Per season, driver name, nationality and team: podium finishes and entries."""
    return RP.podium_counts(_rr(spark, folder))


def retirements_by_team(spark, folder):
    """Per season and team: entries and non-finishes (NULL position)."""
    return RP.retirements_by_team(_rr(spark, folder))


# --- raw results against the calendar -----------------------------------------


def race_points_summary(spark, folder):
    """Per race on the calendar: entries, finishers and points awarded."""
    return RP.race_points_summary(_raw(spark, folder, "results"), _raw(spark, folder, "races"))


def fastest_lap_leaders(spark, folder):
    """Per season and driver id: results rows with the fastest lap (rank 1)."""
    return RP.fastest_lap_leaders(_raw(spark, folder, "results"), _raw(spark, folder, "races"))


def results_by_status(spark, folder):
    """Per season and status code (text as stored): entries."""
    return RP.results_by_status(_raw(spark, folder, "results"), _raw(spark, folder, "races"))


def driver_standings_by_id(spark, folder):
    """Season standings per driver id: namesakes stay apart and team changes merge."""
    return RP.driver_standings_by_id(_raw(spark, folder, "results"), _raw(spark, folder, "races"))


def winner_ages(spark, folder):
    """Each race win with the winner's age in days on race day, ranked youngest first per season."""
    return RP.winner_ages(_raw(spark, folder, "results"), _raw(spark, folder, "races"), _raw(spark, folder, "drivers"))


# --- data quality -------------------------------------------------------------


def orphan_results(spark, folder):
    """Results rows the wide join drops, with the first failing reference."""
    return Q.orphan_results(_tables(spark, folder))


def duplicate_results(spark, folder):
    """Result ids occurring more than once: number of copies and of distinct versions."""
    return Q.duplicate_results(_raw(spark, folder, "results"))


def required_key_nulls(spark, folder):
    """Rows whose declared required key is NULL, per raw table and key column."""
    names = dict.fromkeys(t for t, _ in Q.REQUIRED_KEYS)
    return Q.required_key_nulls({n: _raw(spark, folder, n) for n in names})


def snapshot_changes(spark, folder):
    """Circuits each dated snapshot adds, removes or changes against the one before it."""
    return Q.snapshot_changes(_raw(spark, folder, "circuit_snapshots"))


# --- laps, pit stops, qualifying ----------------------------------------------


def approx_lap_time_quantiles(spark, folder):
    """Per race: lap count and approximate median and 90th percentile of lap milliseconds."""
    return L.approx_lap_time_quantiles(_raw(spark, folder, "lap_times"))


def approx_distinct_drivers_by_season(spark, folder):
    """Per season: approximate number of distinct driver ids with lap rows."""
    return L.approx_distinct_drivers_by_season(_raw(spark, folder, "lap_times"), _raw(spark, folder, "races"))


def fastest_lap_per_race(spark, folder):
    """Each race's fastest lap time and every driver id who set it, with the first lap they did."""
    return L.fastest_lap_per_race(_raw(spark, folder, "lap_times"))


def laps_led(spark, folder):
    """Per race and driver id: laps completed in first position (repeats count)."""
    return L.laps_led(_raw(spark, folder, "lap_times"))


def laps_led_by_season(spark, folder):
    """Per season and driver id: laps led, ranked within the season (ties share a rank)."""
    return L.laps_led_by_season(_raw(spark, folder, "lap_times"), _raw(spark, folder, "races"))


def laps_completed_by_season(spark, folder):
    """Per season and driver id: lap rows and distinct races with lap rows."""
    return L.laps_completed_by_season(_raw(spark, folder, "lap_times"), _raw(spark, folder, "races"))


def lap_time_summary(spark, folder):
    """Per race and driver id: laps, best, total and mean lap milliseconds."""
    return L.lap_time_summary(_raw(spark, folder, "lap_times"))


def pit_stop_summary(spark, folder):
    """Per race and driver id (NULL race its own group): stops and total pit-lane milliseconds."""
    return L.pit_stop_summary(_raw(spark, folder, "pit_stops"))


def fastest_pit_stops(spark, folder):
    """The ``k`` quickest stops of each race, ties at the cut included."""
    return L.fastest_pit_stops(_raw(spark, folder, "pit_stops"))


def qualifying_vs_finish(spark, folder):
    """Each qualifying row paired with the results rows of the same race and driver id."""
    return L.qualifying_vs_finish(_raw(spark, folder, "qualifying"), _raw(spark, folder, "results"))


def pole_positions_by_season(spark, folder):
    """Per season and driver id: qualifying first places."""
    return L.pole_positions_by_season(_raw(spark, folder, "qualifying"), _raw(spark, folder, "races"))


def lap_position_changes(spark, folder):
    """Per race and driver id: running order after the first and the last recorded lap."""
    return L.lap_position_changes(_raw(spark, folder, "lap_times"))


def pit_stop_durations(spark, folder):
    """Every pit stop with its duration text parsed to milliseconds, and whether that"""
    return L.pit_stop_durations(_raw(spark, folder, "pit_stops"))


def qualifying_report(spark: SparkSession, folder: str, race_id: int | None = None) -> DataFrame:
    """One race's qualifying sheet; with no race id, the race with the most qualifying rows."""
    q = _raw(spark, folder, "qualifying")
    return L.qualifying_report(q, race_id if race_id is not None else L.busiest_race(q))


# Reference SQL (DuckDB over the raw tables) of the jobs above at their default parameters.
RACE_REPORT_ROWS_SQL = RP.race_report_sql(REPORT_YEAR, REPORT_RACE_NAME)
DRIVER_SEASON_TOTALS_SQL = ST.driver_season_totals_sql(REPORT_YEAR)
CONSTRUCTOR_SEASON_TOTALS_SQL = ST.constructor_season_totals_sql(REPORT_YEAR)
TOP_ROWS_SQL = RP.top_rows_sql(TOP_N)
STANDINGS_AFTER_ROUND_SQL = ST.standings_after_round_sql(REPORT_YEAR, REPORT_ROUND)
SEASON_TOP_DRIVERS_SQL = ST.season_top_drivers_sql(TOP_K)
TEAM_SEASON_REPORT_SQL = RP.team_season_report_sql(REPORT_YEAR)


# --- clean records and cross-checks -------------------------------------------


def official_results(spark: SparkSession, folder: str, zones: Zones | None = None) -> DataFrame:
    """Write the official results and, beside them, the versions in quarantine; return the official ones as stored.

    Both tables replace their earlier copies in the processed zone of ``zones``; without it they go to a fresh work folder.
    """
    zones = zones or _zones(spark, "official-results")
    classified = store_scratch(RC.classify_results(_raw(spark, folder, "results")), "result-versions")
    write_overwrite(RC.contradictory_results(classified), zones.processed_path("results_quarantine"))
    write_overwrite(RC.official_results(classified), path := zones.processed_path("official_results"))
    return spark.read.parquet(path)


def circuit_history(spark: SparkSession, folder: str, zones: Zones | None = None) -> DataFrame:
    """Write every version of every circuit with the dates between which it held, and return it as stored.

    The table replaces its earlier copy in the processed zone of ``zones``; without it, it goes to a fresh work folder.
    """
    path = (zones or _zones(spark, "circuit-history")).processed_path("circuit_history")
    write_overwrite(RC.circuit_history(_raw(spark, folder, "circuit_snapshots")), path)
    return spark.read.parquet(path)


def _official(spark: SparkSession, folder: str) -> DataFrame:
    return RC.official_results(RC.classify_results(_raw(spark, folder, "results")))


def race_feed_reconciliation(spark, folder):
    """Calendar, results, laps, pit stops and qualifying held against each other, race by race."""
    return RC.race_feed_reconciliation(*[_raw(spark, folder, t) for t in ("races", "results", "lap_times", "pit_stops", "qualifying")])


def race_gaps_by_lap(spark, folder):
    """Race time and gap to the quickest driver after every lap."""
    return RC.race_gaps_by_lap(RC.lap_milliseconds(_raw(spark, folder, "lap_times")))


def teammate_head_to_head(spark, folder):
    """How often each driver finished ahead of each teammate, per season and team, over the official results."""
    return RC.teammate_head_to_head(_official(spark, folder), _raw(spark, folder, "races"))


def driver_age_at_race(spark, folder):
    """Every race entry with the driver's age on race day."""
    return RC.driver_age_at_race(*[_raw(spark, folder, t) for t in ("results", "races", "drivers")])


def merge_circuit_snapshot(spark: SparkSession, folder: str, zones: Zones | None = None) -> DataFrame:
    """Apply the dated circuit snapshots to a stored history one by one, as they would be delivered, and return the newest history."""
    zones, snapshots = zones or _zones(spark, "circuit-deliveries"), _raw(spark, folder, "circuit_snapshots")
    history = spark.createDataFrame([], RC.circuit_history(snapshots).schema)
    for row in snapshots.select("file_date").distinct().orderBy("file_date").collect():
        history = RF.apply_circuit_snapshot(spark, zones, snapshots.where(F.col("file_date") == F.lit(row.file_date)), row.file_date)
    return history


# --- how races and seasons unfold ----------------------------------------------


def position_at_pit_stop(spark, folder):
    """Running order before and after every pit stop, and the places that it cost."""
    return FL.position_at_pit_stop(_raw(spark, folder, "pit_stops"), _raw(spark, folder, "lap_times"))


def race_stints(spark, folder):
    """Each driver's race in stints between pit stops."""
    return FL.race_stints(_raw(spark, folder, "lap_times"), _raw(spark, folder, "pit_stops"))


def lap_record_history(spark, folder):
    """Every lap record ever set at each circuit, who set it and when it was beaten."""
    return FL.lap_record_history(_raw(spark, folder, "lap_times"), _raw(spark, folder, "races"))


def drivers_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary of the drivers per season, then answer every range of seasons from the summaries."""
    sketches = FL.season_driver_sketches(_raw(spark, folder, "lap_times"), _raw(spark, folder, "races"))
    return FL.drivers_in_any_period(store_scratch(sketches, "season-drivers"))


def title_decided_round(spark, folder):
    """The round after which each season's champion could no longer be caught."""
    return TI.title_decided_round(_official(spark, folder), _raw(spark, folder, "races"))


def points_rollup(spark, folder):
    """Points of every team and season, every season and all time, in one pass."""
    return TI.points_rollup(_rr(spark, folder))


def podium_forecast(spark, folder):
    """How likely each qualified driver is to reach the podium, learned from earlier seasons."""
    return TI.podium_forecast(_raw(spark, folder, "qualifying"), _official(spark, folder), _raw(spark, folder, "races"))


def driver_strength(spark, folder):
    """One strength for every driver, from who finished ahead of whom in the official results."""
    return SG.driver_strength(_official(spark, folder))


POINTS_ROLLUP_SQL = TI.points_rollup_sql(RACE_RESULTS_SQL)
