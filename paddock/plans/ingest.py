"""Ingestion jobs: raw files to processed Parquet tables.

``ingest(spark, spec, zones)`` reads one raw input with its declared schema,
shapes it with the spec's ``prepare`` step, writes it to the processed zone
(replacing any earlier copy) and returns the table read back. Each load is
one scan and a narrow projection; the only shuffle is the rebalance on the
partition key of a partitioned table, which sizes its write tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paddock.plans import datasets as D
from paddock.sources import readers as R
from paddock.sources.sinks import write_table
from paddock.zones import Zones


def now_utc() -> _dt.datetime:
    """One load time for a run, shared by every table it writes."""
    return _dt.datetime.now(_dt.timezone.utc)


def read_raw(spark: SparkSession, spec: D.DatasetSpec, path: str) -> DataFrame:
    """Read a raw input the way its spec declares."""
    if spec.reader == "csv":
        return R.scan_csv(spark, path, spec.schema, header=spec.header)
    if spec.reader == "csv_folder":
        return R.scan_csv_folder(spark, path, spec.schema, header=spec.header)
    if spec.reader == "json":
        return R.scan_json(spark, path, spec.schema)
    if spec.reader == "json_ddl":
        return R.scan_json_ddl(spark, path, spec.schema)
    if spec.reader == "json_nested":
        return R.scan_json_nested(spark, path, spec.schema)
    if spec.reader == "json_multiline":
        return R.scan_json_multiline(spark, path, spec.schema)
    if spec.reader == "json_folder":
        return R.scan_json_folder(spark, path, spec.schema)
    raise ValueError(f"unknown reader {spec.reader!r}")


def read_processed(spark: SparkSession, zones: Zones, table: str, every_row: bool = False) -> DataFrame:
    """A processed table read back with its declared schema (partition key last).

    Jobs that take ``every_row`` open a table of very many partitions much faster;
    without it, joins on the partition key read only the partitions that they need.
    """
    spec = D.BY_TABLE[table]
    if every_row and spec.partition_by:
        return R.scan_all_partitions(spark, zones.processed_path(spec.table), spec.stored_schema, spec.partition_by)
    return R.scan_parquet(spark, zones.processed_path(spec.table), spec.stored_schema)


def load(
    spark: SparkSession,
    spec: D.DatasetSpec,
    zones: Zones,
    data_source: str = "",
    at: _dt.datetime | None = None,
    source_path: str | None = None,
    missing_ok: bool = False,
) -> int:
    """Load one raw input into its processed table; return the number of rows written.

    With ``missing_ok`` an absent input loads as an empty table instead of failing.
    """
    try:
        raw = read_raw(spark, spec, source_path or zones.raw_path(spec.source))
    except AnalysisException as exc:
        if not (missing_ok and exc.getCondition() == "PATH_NOT_FOUND"):
            raise
        raw = spark.createDataFrame([], spec.schema)
    shaped = spec.prepare(raw, data_source, at)
    return write_table(shaped, zones.processed_path(spec.table), spec.partition_by)


def ingest(
    spark: SparkSession,
    spec: D.DatasetSpec,
    zones: Zones,
    data_source: str = "",
    at: _dt.datetime | None = None,
    source_path: str | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Load one raw input into its processed table and return the table as stored."""
    load(spark, spec, zones, data_source, at, source_path, missing_ok)
    return read_processed(spark, zones, spec.table, every_row=True)


def ingest_circuits(spark, zones, data_source="", at=None):
    """Current circuit file (CSV) to processed circuits."""
    return ingest(spark, D.CIRCUITS, zones, data_source, at)


def ingest_races(spark, zones, data_source="", at=None):
    """Race calendar (CSV) to processed races, partitioned by season."""
    return ingest(spark, D.RACES, zones, data_source, at)


def ingest_constructors(spark, zones, data_source="", at=None):
    """Team file (JSON Lines, DDL schema) to processed constructors."""
    return ingest(spark, D.CONSTRUCTORS, zones, data_source, at)


def ingest_drivers(spark, zones, data_source="", at=None):
    """Driver file (nested JSON Lines) to processed drivers."""
    return ingest(spark, D.DRIVERS, zones, data_source, at)


def ingest_results(spark, zones, data_source="", at=None):
    """Results (JSON Lines) to processed results, partitioned by race."""
    return ingest(spark, D.RESULTS, zones, data_source, at)


def ingest_pit_stops(spark, zones, data_source="", at=None):
    """Pit-stop document (multi-line JSON array) to processed pitstops."""
    return ingest(spark, D.PIT_STOPS, zones, data_source, at)


def ingest_lap_times(spark, zones, data_source="", at=None):
    """Folder of lap-time CSV files to processed lap_time."""
    return ingest(spark, D.LAP_TIMES, zones, data_source, at)


def ingest_qualifying(spark, zones, data_source="", at=None):
    """Folder of multi-line qualifying JSON files to processed qualifying."""
    return ingest(spark, D.QUALIFYING, zones, data_source, at)


def full_load_circuits(
    spark: SparkSession,
    zones: Zones,
    file_date: str,
    data_source: str = "",
    at: _dt.datetime | None = None,
) -> DataFrame:
    """Replace processed circuits with the snapshot ``<raw>/<file_date>/circuits_fl.csv``.

    The date is validated before anything is read, so a bad date writes
    nothing. A valid date with no delivered snapshot gives an empty table.
    The table keeps no history and does not store the date.
    """
    path = R.snapshot_path(zones.raw, file_date, D.CIRCUIT_SNAPSHOT_FILE)
    return ingest(spark, D.CIRCUITS, zones, data_source, at, source_path=path, missing_ok=True)
