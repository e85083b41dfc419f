"""Command line: run the lake jobs against a set of zone folders.

    python -m paddock all --root s3a://lake --source nightly-feed
    python -m paddock ingest --raw ... --processed ... --presentation ...
    python -m paddock refresh --root s3a://lake
    python -m paddock full-load-circuits --root s3a://lake --file-date 2026-04-18

Each command prints one line per written table with its row count. The
session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, memory) are given the usual way,
e.g. through ``spark-submit --conf``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from paddock.plans import ingest, pipeline
from paddock.zones import Zones


def _zones(args: argparse.Namespace) -> Zones:
    if args.root:
        return Zones.under(args.root)
    if not (args.raw and args.processed and args.presentation):
        raise SystemExit("give --root, or all of --raw, --processed and --presentation")
    return Zones(args.raw, args.processed, args.presentation)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["all", "ingest", "refresh", "full-load-circuits"])
    parser.add_argument("--root", help="folder holding raw/, processed/ and presentation/")
    parser.add_argument("--raw")
    parser.add_argument("--processed")
    parser.add_argument("--presentation")
    parser.add_argument("--source", default="", help="source label stored in data_source")
    parser.add_argument("--file-date", help="snapshot date for full-load-circuits (yyyy-MM-dd)")
    args = parser.parse_args(argv)

    zones = _zones(args)
    spark = SparkSession.builder.appName(f"paddock-{args.command}").getOrCreate()
    if args.command == "all":
        counts = pipeline.end_to_end_refresh(spark, zones, args.source)
    elif args.command == "ingest":
        counts = pipeline.ingest_all(spark, zones, args.source)
    elif args.command == "refresh":
        counts = pipeline.refresh_presentation(spark, zones)
    else:
        table = ingest.full_load_circuits(spark, zones, args.file_date, args.source)
        counts = pipeline.counts_table(spark, [("circuits", table.count())])
    for row in counts.collect():
        print(f"{row.table_name}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
