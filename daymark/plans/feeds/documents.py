"""Land, validate and catalog fetched JSON documents."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.functions.text import join_with_commas
from daymark.operators import validation
from daymark.operators.keyed import upsert
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.session import run_in_parallel
from daymark.sources import json_feeds
from daymark.sources.documents import HOLIDAY_JSON, ZONE_JSON, filter_by_kind
from daymark.sources.tables import read_table

LAST_CATALOGUED = datetime(2025, 5, 1, tzinfo=UTC)


def holiday_json_landing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Land the holiday documents and stage the records of calendars whose dates are all valid.

    Documents are written unchanged to ``raw_documents`` and promoted records to ``staged_records``, both in
    a directory named after the run and its run time. Rejected input is logged in ``unreadable_files`` and
    ``invalid_dates``. Returns every record with its lineage.
    """
    run = Run.start(
        spark, "holiday_json_landing", source, output, run_time, reads=["source_files"]
    )
    files = run.read("source_files")
    elements, _ = run_in_parallel(
        lambda: run.write("holiday_elements", json_feeds.read_holiday_records(files)),
        lambda: run.write("raw_documents", filter_by_kind(files, HOLIDAY_JSON)),
    )
    records = json_feeds.filter_json_objects(elements)
    flagged_records = validation.flag_valid_batches(records)
    run_in_parallel(
        lambda: run.write(
            "staged_records", flagged_records.filter("staged").drop("staged")
        ),
        lambda: run.record("unreadable_files", json_feeds.unreadable_files(elements)),
        lambda: run.record("invalid_dates", validation.invalid_dates(records)),
    )
    return flagged_records.withColumn("regions", join_with_commas("regions"))


def zone_json_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Ingest zone documents in either layout into the typed ``zone_records`` table, and log unreadable files."""
    run = Run.start(
        spark, "zone_json_ingest", source, output, run_time, reads=["source_files"]
    )
    elements = run.write(
        "zone_elements", json_feeds.read_zone_records(run.read("source_files"))
    )
    records, _ = run_in_parallel(
        lambda: run.write("zone_records", json_feeds.filter_json_objects(elements)),
        lambda: run.record("unreadable_files", json_feeds.unreadable_files(elements)),
    )
    return records


def holiday_file_validation(spark: SparkSession, source: str) -> DataFrame:
    """Report each holiday document's percentage of valid records and its first ten errors."""
    records = json_feeds.read_holiday_records(read_table(spark, source, "source_files"))
    return validation.validate_files(
        records, validation.holiday_checks(col("date_text"))
    )


def zone_file_validation(spark: SparkSession, source: str) -> DataFrame:
    """Report each zone document's percentage of valid records and its first ten errors."""
    records = json_feeds.read_zone_records(read_table(spark, source, "source_files"))
    return validation.validate_files(
        records, validation.zone_checks(col("offset_seconds"))
    )


def raw_schema_drift(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    new_since: datetime = LAST_CATALOGUED,
) -> DataFrame:
    """Detect schema drift between recently fetched documents and older ones.

    New fields and type changes are upserted into ``schema_catalog``. Missing fields stay in the catalog and are
    logged in ``missing_fields``, since readers of older documents still need them.
    """
    tables = ["source_files", "schema_catalog"]
    run = Run.start(
        spark, "raw_schema_drift", source, output, run_time, new_since, reads=tables
    )
    elements = json_feeds.read_elements(
        run.read("source_files"), HOLIDAY_JSON, ZONE_JSON
    )
    drift = run.record("schema_drift", validation.schema_drift(elements, new_since))
    field_key = ["calendar_id", "file_kind", "field_name"]
    catalog = upsert(
        run.current("schema_catalog"),
        drift.select(*field_key, "catalog_type"),
        field_key,
    )
    run_in_parallel(
        lambda: run.write("schema_catalog", catalog),
        lambda: run.record(
            "missing_fields",
            drift.filter(col("drift") == "missing").select(*field_key, "old_type"),
        ),
    )
    return drift
