"""Where the raw, processed and presentation zones live, and scratch space."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Zones:
    """Root folders of the three zones of the lake.

    ``raw`` holds the files as they arrive (CSV, JSON), ``processed`` one
    cleaned Parquet table per entity and ``presentation`` the joined and
    aggregated reports.
    """

    raw: str
    processed: str
    presentation: str

    @classmethod
    def under(cls, root: str) -> "Zones":
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/processed", f"{root}/presentation")

    def raw_path(self, name: str) -> str:
        return f"{self.raw}/{name}"

    def processed_path(self, name: str) -> str:
        return f"{self.processed}/{name}"

    def presentation_path(self, name: str) -> str:
        return f"{self.presentation}/{name}"


def work_root(spark: SparkSession) -> str:
    """The shared folder this cluster names for checkpoints and scratch tables.

    It is read from the session (``spark.checkpoint.dir`` or a directory set
    with ``SparkContext.setCheckpointDir``); a job never falls back to a
    machine-local folder, because executors on other hosts could not see it.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
            "spark.checkpoint.dir", None
        )
    if not found:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir for this session"
        )
    return found.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/paddock-runs/{label}-{uuid.uuid4().hex[:12]}"
