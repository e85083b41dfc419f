"""Deliveries applied to stored tables. All results and circuits are made up for the tests."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

import paddock.jobs as J
from paddock.plans.ingest import ingest_results, read_processed
from paddock.zones import Zones


def _row(result_id, race_id, points=1.0, **more):
    return {"resultId": result_id, "raceId": race_id, "driverId": 7, "constructorId": 1, "positionText": "1", "positionOrder": 1, "points": points, "laps": 50, **more}


def _deliver(spark, path, rows):
    spark.createDataFrame([(json.dumps(r),) for r in rows], "value STRING").write.text(path)


def _files(spark, zones):
    stored = spark.read.parquet(zones.processed_path("results"))
    return {r.file_path: r.file_modification_time for r in stored.select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}


def test_official_results_and_history_replace_their_tables(spark, scratch, data_dir):
    zones, folder = Zones.under(scratch), os.path.join(data_dir, "odd")
    for _ in range(2):
        official, history = J.official_results(spark, folder, zones), J.circuit_history(spark, folder, zones)
        quarantine = spark.read.parquet(zones.processed_path("results_quarantine"))
        assert official.groupBy("result_id").count().where("count > 1").isEmpty()
        assert history.groupBy("circuit_id", "valid_from").count().where("count > 1").isEmpty()
    versions = spark.read.parquet(f"{folder}/results.parquet").distinct()
    several = versions.groupBy("resultId").agg(F.count("*").alias("n"), F.count_if(F.col("positionText") == "D").alias("d")).where("n > 1 and d != 1")
    plain = lambda rows: sorted(str(tuple(r)) for r in rows.collect())
    assert plain(quarantine) == plain(versions.join(several, "resultId", "left_semi").select(versions.columns))
