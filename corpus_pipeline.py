"""Turns a table of documents into packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables that holds labels; it returns documents with the same
columns, but for the last one, which returns pieces of sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.config import output_root
from trailvec.llm import jobs
from trailvec.llm.mixing import mix_sources
from trailvec.llm.quality import score_quality
from trailvec.llm.simhash import near_duplicates


def classify_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model scores at least 0.3, learnt from those among them that have labels."""
    packed = documents.select(F.struct("*").alias("row"), F.col("text"))
    scored = score_quality(packed, jobs.quality_model(spark, documents, data_dir))
    return scored.where(F.col("quality_score") >= jobs.LEAST_QUALITY).select("row.*")


def apply_quality_rules(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the word and token fertility rules.

    Verdicts are found again by language and text, on which alone they rest, so
    missing and repeated ids do not matter.
    """
    judged = F.md5(F.to_json(F.struct("lang", "text")).cast("binary"))
    rejected = jobs.fertility(documents.select("lang", "text", judged.alias("judged")), "judged").where("not kept").select("judged").distinct()
    packed = documents.select(F.struct("*").alias("row"), judged.alias("judged"))
    return packed.join(rejected, "judged", "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies: that with the smallest id, and of these the smallest hash of the text.

    Id and text together tell rows apart, so different texts that share an id, or have none, are judged each.
    """
    own = F.struct("doc_id", F.md5(F.col("text").cast("binary")).alias("text_md5"))
    groups = near_duplicates(documents.select(own.alias("own"), "text"), id_column="own")
    copies = groups.where("own <> component_id").select("own").distinct()
    kept = documents.select(F.struct("*").alias("row"), own.alias("own")).join(copies, "own", "left_anti")
    if not groups.groupBy("own").count().where("count > 1").isEmpty():  # whole rows repeat
        kept = kept.dropDuplicates(["own"])
    return kept.select("row.*")


def mix_by_source(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that holds every source near its target share."""
    mixed = mix_sources(documents.select(F.struct("*").alias("row"), "doc_id", "source"))
    return mixed.orderBy("mix_slot", "mix_place").select("row.*")


def in_written_order(documents: DataFrame) -> DataFrame:
    """The rows of a Parquet table in the order of its files' numbers; Spark reads large files first."""
    name = F.col("_metadata.file_name")  # numbers of more than five digits make it longer
    placed = documents.select(F.struct("*").alias("row"), F.struct(F.length(name), name, "_metadata.row_index").alias("place"))
    return placed.orderBy("place").select("row.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, in the order in which the documents were written."""
    return jobs.packed_pieces(in_written_order(documents.select("doc_id", "text")))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet in a new folder and read back for the next."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        result = stage(spark, documents, data_dir)
        result.write.parquet(path)
        documents = spark.read.schema(result.schema).parquet(path)
    return documents
