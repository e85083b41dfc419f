"""From raw documents to encoded training text, stage by stage.

Every stage takes the documents that its predecessor kept and returns those that
go on, with the columns of ``documents``; the last returns encoded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.mixing import CLEAN_FIRST, label_domains, mix
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.piece_encoding import encode_documents
from paddock.llm.quality_rules import judge, measure
from paddock.llm.queries import table, vocabulary
from paddock.llm.repeated_passages import remove_repeated_passages
from paddock.llm.tables import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge(measure(docs), taught=measure(docs, keep=["doc_id"])).where("kept").select("row.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every class of near duplicates: that with the smallest id. Rows that share an id are told apart."""
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "rows")
    classes = near_duplicates(rows, id_col="row_key").select(F.col("doc_id").alias("row_key"), "class_id")
    named = stored(classes.join(rows.select("row_key", "doc_id"), "row_key"), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("first")
    dropped = named.join(named.groupBy("class_id").agg(first), "class_id").where("row_key != first").select("row_key")
    return rows.join(stored(dropped, "dropped"), "row_key", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    cut = remove_repeated_passages(docs).select("row.*", "text").withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out poor and toxic text to its target weight; every clean document stays, none is repeated."""
    mixed = mix(docs, label_domains(table(spark, sf_dir, "labels")), CLEAN_FIRST, most=1.0, never_drop="clean")
    return mixed.where("copies > 0").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document into vocabulary pieces."""
    others = [c for c in docs.columns if c != "text"]
    return encode_documents(docs, vocabulary(), keep=others).select("row.*", "n_pieces", "exact", "pieces")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared work folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
