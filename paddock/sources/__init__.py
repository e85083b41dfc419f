"""File sources and sinks, and the declared schemas of the raw inputs."""

from paddock.sources import schemas
from paddock.sources.readers import (
    scan_csv,
    scan_csv_folder,
    scan_csv_inferred,
    scan_csv_untyped,
    scan_json,
    scan_json_ddl,
    scan_json_folder,
    scan_json_multiline,
    scan_json_nested,
    scan_all_partitions,
    scan_parquet,
    scan_partitioned,
    scan_snapshot,
    scan_table,
    snapshot_path,
    validate_file_date,
)
from paddock.sources.sinks import write_new, write_overwrite, write_partitioned, write_table

__all__ = [
    "schemas",
    "scan_csv",
    "scan_csv_folder",
    "scan_csv_inferred",
    "scan_csv_untyped",
    "scan_json",
    "scan_json_ddl",
    "scan_json_folder",
    "scan_json_multiline",
    "scan_json_nested",
    "scan_all_partitions",
    "scan_parquet",
    "scan_partitioned",
    "scan_snapshot",
    "scan_table",
    "snapshot_path",
    "validate_file_date",
    "write_new",
    "write_overwrite",
    "write_partitioned",
    "write_table",
]
