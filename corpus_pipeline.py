"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the source directory. All stages except the last
preserve their input columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from daymark.llm import exact_dedup, pii, quality, simhash
from daymark.llm.reports import pack_with_checksums
from daymark.llm.tables import read_corpus
from daymark.session import scratch_scope, new_temporary_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or atypical for its language.

    Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and treating null as empty.

    Keeps the longest text, breaking ties by smallest ID.
    """
    return exact_dedup.build_index(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in ``text`` and recompute ``n_chars``. Both are null when the input text is null."""
    return pii.sanitise(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's tokens into training sequence segments. Null text yields only the end token."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence segments.

    Each stage's output is written to shared storage and read back, and its scratch tables are cleaned up.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_temporary_folder(spark, name)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_dir)
        docs = spark.read.schema(result_df.schema).parquet(stage_dir)
    return docs
