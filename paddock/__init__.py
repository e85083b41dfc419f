"""paddock: batch ETL and season reports for motor-racing data on Spark.

Raw CSV and JSON files are loaded against declared schemas into a processed
zone of Parquet tables that record their source and load time; the results
fact table is joined to its dimensions into one wide table in the
presentation zone, and per-season totals and rankings are computed from it.
Every step is a DataFrame plan, so the same code runs on a laptop or on a
cluster.

Subpackages:

* ``sources``   - file readers, writers and the declared raw schemas
* ``functions`` - column expressions (names, timestamps, audit columns)
* ``operators`` - generic relational steps (filters, joins, aggregates, ranks)
* ``plans``     - the ingestion jobs, the wide table and every report
* ``streaming`` - continuous ingestion and running totals
* ``jobs``      - ready-to-run reports over a folder of raw Parquet tables

``python -m paddock`` runs the load and refresh jobs from the command line.
"""

from paddock.zones import Zones

__all__ = ["Zones"]
