"""Load and filter fetched source documents (the ``source_files`` table)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    make_valid_utf8,
    substring_index,
    when,
)

from daymark.functions.columns import first_failed_check
from daymark.sources.tables import conform_to_schema, spread

NATIONAL_CSV = "national_csv"
STATE_CSV = "state_csv"
HOLIDAY_JSON = "holiday_json"
ZONE_JSON = "zone_json"

HTTP_OK = 200
HTTP_NOT_FOUND = 404


def filter_by_kind(files: DataFrame, *kinds: str) -> DataFrame:
    """Return the sources of the given kinds, regardless of fetch status."""
    return files.filter(col("file_kind").isin(*kinds))


def fetch_failure_reason() -> Column:
    """Return the reason a fetch failed, or null if it succeeded."""
    return first_failed_check(
        {
            "no_answer": col("http_status").isNotNull(),
            "http_error": col("http_status") == HTTP_OK,
            "no_body": col("body").isNotNull(),
        }
    )


def filter_successful_fetches(files: DataFrame, *kinds: str) -> DataFrame:
    """Return the sources of the given kinds with HTTP status 200, repartitioned for parallel parsing."""
    return spread(
        filter_by_kind(files, *kinds).filter(col("http_status") == HTTP_OK), "file_id"
    )


def read_documents(sources_df: DataFrame, folder: str) -> DataFrame:
    """Build ``source_files`` rows from the documents stored under ``folder``.

    ``sources_df`` is the source configuration, with ``file_id``, ``calendar_id``, ``file_kind``, ``source_label``,
    ``url`` and the ``file_name`` that each document was saved under. A missing file is treated as a
    failed fetch, so downstream loads skip and report it like any other fetch failure.
    """
    raw_df = sources_df.sparkSession.read.format("binaryFile").load(folder)
    documents_df = raw_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("fetched_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
    fetch_columns = {
        "http_status": when(col("body").isNull(), HTTP_NOT_FOUND).otherwise(HTTP_OK),
        "fetched_at": coalesce("fetched_at", current_timestamp()),
    }
    return conform_to_schema(
        sources_df.join(documents_df, "file_name", "left").withColumns(fetch_columns),
        "source_files",
    )
