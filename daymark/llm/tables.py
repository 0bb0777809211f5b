"""Schemas and reader for the corpus tables. Each is stored in a source folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from daymark.sources import filesystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table with its declared schema.

    Text costs far more to process than to shuffle, so documents and pages are repartitioned if too small to use every core.
    """
    df = spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")
    cores = spark.sparkContext.defaultParallelism
    is_small = filesystem.estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
    return df.repartition(cores) if is_small and table in ("documents", "pages") else df
