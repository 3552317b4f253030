"""From raw documents to token ids for training, in stages.

Each stage takes the documents that the one before it kept; ``run`` stores them
in between, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bpe, decontamination, near_duplicates, quality_classifier, quality_rules
from reviewlens.session import read_table, storage_path


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rejected = quality_rules.apply_quality_rules(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = quality_classifier.classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return judged.where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are at most two bits apart."""
    return near_duplicates.keep_first_of_groups(docs, size=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    found = decontamination.find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"), size=10, slop=0)
    return found.where("not contaminated").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids; ``lossless`` tells whether they decode to it."""
    tokenizer = bpe.default_tokenizer()
    decoded = bpe.decode_texts(bpe.encode_texts(docs, tokenizer), tokenizer)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.withColumn("lossless", same).drop("text", "decoded")


STAGES = [
    ("quality rules", drop_outliers),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = storage_path(spark, "corpus", unique=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
