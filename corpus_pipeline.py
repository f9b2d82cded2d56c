"""From a table of documents to training sequences, in four stages.

Each stage takes the documents that the stage before it kept, works on all of
them and is written before the next one starts. A lost executor costs no more
than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinscope.llm.decontaminate import find_leaks
from twinscope.llm.jaccard import link_documents
from twinscope.llm.language import identify_language, learn_languages
from twinscope.llm.packing import pack_documents
from twinscope.session import fresh_folder

#: A document's columns as one, so that none of them clashes with what a stage adds.
WHOLE = "struct(*) AS document"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language the labelled ones have, or have no letters at all."""
    judged = identify_language(docs.selectExpr(WHOLE), learn_languages(docs), "document.text")
    return judged.where("not rejected").select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each group of near duplicates; repeated rows stay once.

    Documents that share a key, or have none, are told apart by their texts.
    """
    row = "xxhash64(doc_id, text) AS row"
    keyed = docs.selectExpr("doc_id", "text", row).selectExpr("struct(doc_id IS NULL AS unnamed, doc_id, row) AS key", "text")
    surplus = link_documents(keyed, "key").where("doc_id <> component_id").select("doc_id.row").distinct()
    return docs.selectExpr(WHOLE, row).join(surplus, "row", "left_anti").dropDuplicates(["row"]).select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_leaks(docs.selectExpr(WHOLE), benchmark, "document.text").where("size(leaks) = 0").select("document.*")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of the permitted lengths."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; one row comes back for each sequence."""
    folder = fresh_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
