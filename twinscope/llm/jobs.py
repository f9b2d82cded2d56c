"""Corpus jobs over a folder of Parquet tables: ``documents``, ``embeddings``, ``pages``, ``benchmark``.

Each job reads whole tables and returns one row per row of its table unless it
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscope.llm.decontaminate import find_leaks
from twinscope.llm.jaccard import link_documents
from twinscope.llm.language import identify_language, learn_languages
from twinscope.llm.licenses import scan_licenses
from twinscope.llm.packing import pack_documents
from twinscope.llm.ranking import search_documents
from twinscope.llm.sharding import shuffle_into_shards
from twinscope.llm.url_filter import filter_urls
from twinscope.llm.vectors import link_vectors
from twinscope.llm.warc import read_archives, resolve_revisits, write_archives
from twinscope.session import fresh_folder

#: The date in the headers of archives written here, so that equal pages give equal archives.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL, and name the rule that decided."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, to keep texts out that may not be used.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the plain
    license phrases, ``labels`` those and all detections that no stronger one
    suppressed; ``score`` is the confidence of the strongest.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan_licenses(documents).withColumn("_base", F.filter("detections", lambda d: d.form == "phrase"))
    kept = F.filter("detections", lambda d: d.kept | (d.form == "phrase"))
    base_words = F.transform("_base", lambda d: d.first_word)

    def joined(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d.label))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min(base_words).alias("first_word"),
        F.array_max(base_words).alias("last_word"),
        joined(F.col("_base")).alias("base_labels"),
        joined(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda d: d.confidence)), F.lit(0.0)).alias("score"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 16 shards whose row counts differ by one at most.

    ``size`` and ``text_crc32`` are those of the texts as they arrive in the shards.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents, 16).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; one row for each sequence."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from its text.

    The model learns from the labelled documents outside a fifth that is held
    out by a hash of its key, so the predictions there measure its accuracy.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_languages(documents.where(~held_out))
    found = identify_language(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into deduplicated archives, and report every record as read back from them."""
    archives = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives, ARCHIVE_DATE)
    return resolve_revisits(read_archives(spark, archives)).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose five-word shingles agree in 75 % or more, directly or through others."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with that item and how sure the find is."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group all vectors whose cosine is 0.9 or more, directly or through others, to keep one of each group."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words, to look for what the corpus knows of it."""
    documents, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_documents(documents, items)
