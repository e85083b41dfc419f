"""Plan shape: filters reach the scans, columns are pruned, partitions are pruned,
aggregates combine map-side, and no plan has a Python UDF or a cartesian product."""

import os

import pytest

import paddock.jobs as J
from paddock.plans import ingest as I
from paddock.plans import reports as RP
from paddock.plans.race_results import RaceTables, race_results
from paddock.zones import Zones

from test_ingest import write_raw_zone


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


JOBS = [
    "driver_standings", "constructor_standings", "race_report", "top_rows", "orphan_results",
    "driver_career_totals", "laps_led_by_season", "fastest_lap_per_race", "qualifying_vs_finish",
    "snapshot_changes", "duplicate_results", "approx_distinct_drivers_by_season", "fastest_pit_stops",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, folder, name):
    text = plan_text(getattr(J, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_report_filters_reach_the_race_scan(spark, folder):
    rr = race_results(RaceTables.from_raw_tables(spark, folder))
    text = plan_text(RP.race_report(rr, 2020, "Some Grand Prix"))
    assert "EqualTo(year,2020)" in text
    assert "EqualTo(name,Some Grand Prix)" in text


def test_wide_table_reads_only_needed_columns(spark, folder):
    rr = race_results(RaceTables.from_raw_tables(spark, folder))
    text = plan_text(rr)
    results_scan = [line for line in text.split("\n") if "results.parquet" in line][0]
    assert "statusId" not in results_scan and "fastestLapSpeed" not in results_scan


def test_lap_aggregates_combine_before_the_shuffle(spark, folder):
    text = plan_text(J.laps_led(spark, folder))
    assert "partial_count" in text


def test_top_rows_is_a_top_n_not_a_full_sort(spark, folder):
    text = plan_text(J.top_rows(spark, folder))
    assert "TakeOrderedAndProject" in text


def test_season_filter_prunes_processed_partitions(spark, tmp_path):
    zones = write_raw_zone(str(tmp_path / "lake"))
    I.ingest_races(spark, zones)
    df = I.read_processed(spark, zones, "races").where("race_year = 2020")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(race_year" in text and "(race_year#" in text
    assert df.count() == 3


def test_top_three_stops_are_trimmed_before_the_shuffle(spark, folder):
    text = plan_text(J.fastest_pit_stops(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_loaded_results_take_the_race_from_the_file_path(spark, tmp_path):
    """Discovering a partition for each race takes a time that grows with the square of their number."""
    zones = Zones.under(str(tmp_path))
    # Made-up results.
    spark.range(6).selectExpr("id AS resultId", "id % 3 AS raceId").write.json(zones.raw_path("results.json"))
    loaded = I.ingest_results(spark, zones)
    scan = next(line for line in plan_text(loaded).splitlines() if "FileScan parquet" in line)
    assert "result_id#" in scan and "race_id#" not in scan
    assert sorted((r.result_id, r.race_id) for r in loaded.collect()) == [(n, n % 3) for n in range(6)]


def test_race_filter_prunes_result_partitions_at_run_time(spark, tmp_path):
    from paddock.plans import datasets as D

    zones = write_raw_zone(str(tmp_path / "lake"))
    for spec in (D.CIRCUITS, D.RACES, D.DRIVERS, D.CONSTRUCTORS, D.RESULTS):
        I.load(spark, spec, zones)
    rr = race_results(RaceTables.from_processed(spark, zones))
    df = RP.race_report(rr, 2020, "Alpha Grand Prix")
    assert df.count() == 3
    assert "dynamicpruning" in plan_text(df)


def _count(text, needle):
    return sum(1 for line in text.split("\n") if needle in line)


def test_load_plans_scan_once_and_shuffle_at_most_once(spark, tmp_path):
    from paddock.plans import datasets as D
    from paddock.sources.sinks import partition_layout

    zones = write_raw_zone(str(tmp_path / "lake"))
    laps = D.LAP_TIMES.prepare(I.read_raw(spark, D.LAP_TIMES, zones.raw_path("lap_times")))
    text = plan_text(laps)
    assert _count(text, "FileScan csv") == 1 and "Exchange" not in text
    results = D.RESULTS.prepare(I.read_raw(spark, D.RESULTS, zones.raw_path("results.json")))
    text = plan_text(partition_layout(results, ["race_id"]))
    assert _count(text, "FileScan json") == 1 and _count(text, "Exchange") == 1


def test_wide_table_does_not_shuffle_the_fact_when_dimensions_broadcast(spark, folder):
    text = plan_text(race_results(RaceTables.from_raw_tables(spark, folder)))
    assert _count(text, "BroadcastHashJoin") == 4
    assert "hashpartitioning" not in text


def test_lap_aggregates_run_in_whole_stage_codegen(spark, folder):
    df = J.lap_time_summary(spark, folder)
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    agg_lines = [line for line in final.split("\n") if "HashAggregate" in line]
    assert agg_lines and all("*(" in line for line in agg_lines)
