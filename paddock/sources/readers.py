"""Readers for the raw and stored zones.

Every reader is one ``DataFrameReader`` call: Spark binds CSV columns by
position and JSON fields by case-sensitive name, turns a value of the wrong
type into NULL for that field only, and lists every file of a folder (nested
folders included) as one table. Parquet keeps its stored schema; when a
declared schema is given, partition columns read back with that type instead
of one re-inferred from the directory names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """One CSV file (or folder) with a header line and a declared schema."""
    return spark.read.csv(path, schema=schema, header=header)


def scan_csv_folder(
    spark: SparkSession, folder: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """All CSV files under a folder (nested folders included) as one table.

    ``header`` drops the first line of every file. Files are found by a
    recursive listing, so no partition columns are inferred from folder names.
    """
    return spark.read.csv(folder, schema=schema, header=header, recursiveFileLookup=True)


def validate_file_date(file_date: str | None) -> str:
    """Return ``file_date`` if it is an ISO ``yyyy-MM-dd`` calendar date, else raise."""
    import datetime

    if file_date is None or not _ISO_DATE.match(file_date):
        raise ValueError(f"file_date must be an ISO yyyy-MM-dd date, got {file_date!r}")
    datetime.date.fromisoformat(file_date)
    return file_date


def snapshot_path(root: str, file_date: str, name: str) -> str:
    """Path of the dated copy ``<root>/<file_date>/<name>`` of an input."""
    return f"{root.rstrip('/')}/{validate_file_date(file_date)}/{name}"


def scan_snapshot(
    spark: SparkSession, root: str, file_date: str, name: str, schema: StructType | str
) -> DataFrame:
    """The one dated snapshot of a CSV input that ``file_date`` selects."""
    return scan_csv(spark, snapshot_path(root, file_date, name), schema)


def scan_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON Lines with a declared flat schema; a field of the wrong type is NULL."""
    return spark.read.json(path, schema=schema)


def scan_json_ddl(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """JSON Lines with the schema given as DDL text."""
    return spark.read.schema(ddl).json(path)


def scan_json_nested(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON Lines whose records hold a nested object, read into a struct column."""
    return spark.read.json(path, schema=schema)


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A JSON document spanning many lines; a top-level array gives one row per element.

    An array of objects with a line each is read by many tasks. A document laid out
    in another way cannot be split, so one task reads it.
    """
    return _scan_documents(spark, path, schema)


def scan_json_folder(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Every multi-line JSON file under a folder (nested folders included), read as ``scan_json_multiline`` does."""
    return _scan_documents(spark, folder, schema, recursiveFileLookup=True)


def _scan_documents(spark: SparkSession, path: str, schema: StructType | str, **options: bool) -> DataFrame:
    text = spark.read.options(**options).text(path)
    element = F.btrim("value", F.lit(" \t[],"))
    if text.columns == ["value"] and _one_object_per_line(text, element):
        return text.where(element != "").select(F.from_json(element, schema).alias("row")).select("row.*")
    return spark.read.json(path, schema=schema, multiLine=True, **options)


# A JSON text with its quotes; possessive, so that long texts need no backtracking.
_JSON_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Longer lines are left to the document reader, which takes them in as a stream.
_LONGEST_LINE = 1_000_000


def _one_object_per_line(text: DataFrame, element: Column) -> bool:
    """Whether each document is one array whose elements are all objects with a line each.

    JSON texts hold no line breaks, so every line starts outside of them. If all lines
    but the brackets are whole objects, none of them can be a part of another one.
    """
    bare = lambda c: F.translate(c, " \t", "")
    # The line with its object written as 'e': '[', ',e', 'e,', ']' and so on.
    marks = F.when(element == "", bare("value")).otherwise(
        F.concat(bare(F.substring_index("value", "{", 1)), F.lit("e"), bare(F.substring_index("value", "}", -1)))
    )
    no_brackets = lambda c: ~F.contains(c, F.lit("[")) & ~F.contains(c, F.lit("]"))
    no_arrays = no_brackets(element) | no_brackets(F.regexp_replace(element, _JSON_TEXT, ""))
    one = F.size(F.from_json(F.concat(F.lit("["), element, F.lit("]")), "array<string>")) == 1
    is_object = element.startswith("{") & element.endswith("}") & no_arrays & F.coalesce(one, F.lit(False))
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        F.when(F.length("value") > _LONGEST_LINE, "too long").when((element == "") | is_object, marks).otherwise("other").alias("marks"),
    )
    documents = lines.where("marks != ''").groupBy("file").agg(
        F.expr(r"every(marks RLIKE '^\\[?,?e?,?\\]?$')").alias("fit"),
        F.expr("count_if(marks LIKE '[%') = 1 AND min_by(marks, place) LIKE '[%'").alias("opened"),
        F.expr("count_if(marks LIKE '%]') = 1 AND max_by(marks, place) LIKE '%]'").alias("closed"),
        F.expr("sum(length(marks) - length(replace(marks, ','))) = greatest(count_if(marks LIKE '%e%') - 1, 0)").alias("parted"),
    )
    return bool(documents.agg(F.expr("every(fit AND opened AND closed AND parted)")).first()[0])


# Spark's name for the partition folder of rows whose key is NULL.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List the folders of a partitioned dataset with a few tasks for each core.

    By default Spark starts one task for each folder, up to 10,000, and starting
    them takes far longer than the listing itself.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet dataset with its stored schema (or a declared one)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    with _few_listing_tasks(spark):
        return reader.parquet(path)


def scan_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Partitioned Parquet; the key comes back from the directory names as the last column."""
    return scan_parquet(spark, path, schema)


def scan_all_partitions(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Partitioned Parquet for jobs that take every row; the keys, whole numbers, are read off the file paths.

    Spark resolves the values of discovered partitions in a time that grows with the
    square of their number, half a minute for 100,000 folders. Here nothing is
    discovered: a filter on a key still skips files, but a join on it does not.
    """
    stored = StructType([f for f in schema if f.name not in keys])
    with _few_listing_tasks(spark):
        rows = spark.read.schema(stored).parquet(path, recursiveFileLookup=True)
    value = lambda key: F.nullif(F.regexp_extract("_metadata.file_path", f".*/{key}=([^/]+)/", 1), F.lit(_NULL_FOLDER))
    return rows.select(*[value(f.name).cast(f.dataType).alias(f.name) if f.name in keys else f.name for f in schema])


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV taking names from the header and types from a pass over the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_csv_untyped(spark: SparkSession, uri: str) -> DataFrame:
    """CSV by full URI with no schema and no header handling: text columns ``_c0``, ``_c1``, ..."""
    return spark.read.csv(uri)


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
