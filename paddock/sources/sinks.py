"""Writers for the processed and presentation zones.

All writes go through Spark's file committer: task output is staged under a
hidden ``_temporary`` folder and moved into place when the job commits, so
readers never see the files of failed or retried tasks. An overwrite first
removes the old dataset and then writes the whole new one, so a rerun adds
no rows and leaves no stale partition; a run stopped part-way leaves the
table incomplete until the next run replaces it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.zones import new_run_root


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace a Parquet dataset."""
    df.write.parquet(path, mode="overwrite")


# Rows per output file; a partition folder with more rows gets several files.
MAX_RECORDS_PER_FILE = 5_000_000


def partition_layout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows arranged for a write partitioned by ``keys``: one shuffle, sized at run time.

    ``rebalance`` hash-partitions on the keys, so an ordinary folder is
    written by one task as one file; adaptive execution then sizes the
    partitions from the measured shuffle (merging small ones up to
    ``spark.sql.adaptive.coalescePartitions.minPartitionSize`` and splitting
    any partition, such as one hot key value, that is larger than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` over several tasks).
    Sorting by key lets each task stream its folders one after the other.
    """
    keys = list(keys)
    return df.hint("rebalance", *keys).sortWithinPartitions(*keys)


def _write_partitioned_layout(df: DataFrame, path: str, keys: Sequence[str], mode: str) -> None:
    df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path, mode=mode, partitionBy=list(keys))


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace a partitioned dataset, one folder per key value.

    The overwrite is static: partitions absent from ``df`` are deleted too.
    See ``partition_layout`` for how rows are spread over the write tasks.
    """
    _write_partitioned_layout(partition_layout(df, keys), path, keys, "overwrite")


def replace_partitions(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace only those partitions of a stored dataset that ``df`` has rows for; the files of all others stay as they are."""
    out = partition_layout(df, keys).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("partitionOverwriteMode", "dynamic")
    out.parquet(path, mode="overwrite", partitionBy=list(keys))


def write_new(df: DataFrame, path: str) -> None:
    """Create a dataset; fail with an 'already exists' error if anything is at ``path``."""
    df.write.parquet(path, mode="errorifexists")


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail with an 'already exists' error if anything is at ``path``, before any work is done."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        raise AnalysisException(f"[PATH_ALREADY_EXISTS] {path} already exists")


def store_scratch(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the stored copy, which is computed once and has a known size."""
    path = f"{new_run_root(df.sparkSession, label)}/rows"
    write_overwrite(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), create_only: bool = False) -> int:
    """Write with the mode a job asks for (create-only, partitioned or plain overwrite).

    Returns the number of rows written, counted by the write itself through
    an ``Observation`` - no second pass over the stored files.
    """
    if partition_by:
        df = partition_layout(df, partition_by)
    # Observed in the final (write) stage, whose task results Spark applies once
    # per partition even when tasks are retried.
    seen = Observation()
    df = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    mode = "errorifexists" if create_only else "overwrite"
    if partition_by:
        _write_partitioned_layout(df, path, partition_by, mode)
    else:
        df.write.parquet(path, mode=mode)
    return int(seen.get["rows"])
