"""Jobs over stored tables: each takes a session and the folder of the tables.

They apply the operators of this package with their production parameters and
derive digests from the results, so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bpe, decontamination, exact_duplicates, extraction, filter_audit, near_duplicates, quality_classifier, quality_rules, sharding, toxicity
from reviewlens.session import read_table


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    tokenizer = bpe.default_tokenizer()
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    decoded = bpe.decode_texts(bpe.encode_texts(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id", "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document: three-word runs, two bits apart at most."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables, "documents"), size=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold ten-word passages of which benchmark items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_items(docs, read_table(spark, tables, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
        F.size(F.filter("matches", lambda m: ~m["exact"])).alias("n_near_matches"))


def apply_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of all documents and whether the quality rules keep them."""
    return quality_rules.apply_quality_rules(read_table(spark, tables, "documents"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly the same bytes."""
    shards = sharding.shard_by_bytes(read_table(spark, tables, "documents"), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extraction.extract_main_text(pages).drop("html")


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity scores of all documents; a quarter of the labels is held out to test them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score_toxicity(read_table(spark, tables, "documents").select("doc_id", "text"),
                                     read_table(spark, tables, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", *toxicity.HITS)


def classify_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document and whether the classifier keeps it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    return quality_classifier.classify_quality(docs, read_table(spark, tables, "labels")).select("doc_id", "quality", "kept")


def mark_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies of another one, apart from capitals A-Z, and which of them stays."""
    return exact_duplicates.find_copies(read_table(spark, tables, "documents").select("doc_id", "text"))


def audit_filters(spark: SparkSession, tables: str) -> DataFrame:
    """What five document filters remove from each source, in every order of the filters."""
    return filter_audit.audit_text_filters(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
