"""Input tables and their declared schemas. Each is stored in a source folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from daymark.sources import filesystem
from daymark.sources.outputs import OutputTable, Write
from daymark.sources.versions import Version, VersionedTable

RUN_COUNTERS = (
    "extracted",
    "transformed",
    "duplicates_found",
    "duplicates_prevented",
    "new_records",
    "updated_records",
    "errors",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "usage_events": {
        "event_id": "bigint",
        "user_id": "bigint",
        "ts": "timestamp",
        "received_at": "timestamp",
        "endpoint": "string",
        "http_method": "string",
        "status_code": "int",
        "response_ms": "int",
        "bytes_sent": "bigint",
        "tier": "string",
        "api_key": "string",
        "source_ip": "string",
        "from_cache": "boolean",
    },
    "api_keys": {
        "key_id": "bigint",
        "user_id": "bigint",
        "api_key": "string",
        "key_name": "string",
        "created_at": "timestamp",
        "last_used_at": "timestamp",
        "expires_at": "timestamp",
        "is_active": "boolean",
        "tier": "string",
        "usage_limit": "bigint",
        "usage_count": "bigint",
        # The last run included in usage_count; reads as null from older tables.
        "metered_through": "string",
    },
    "api_requests": {
        "request_id": "bigint",
        "request_kind": "string",
        "ts": "timestamp",
        "user_id": "bigint",
        "calendar_id": "bigint",
        "country": "string",
        "region_code": "string",
        "year_text": "string",
        "month_text": "string",
        "holiday_type": "string",
        "start_text": "string",
        "end_text": "string",
        "days_text": "string",
        "lat": "string",
        "lng": "string",
        "timezone": "string",
        "city": "string",
        "include_weekends": "boolean",
        "key_id": "bigint",
    },
    "holiday_store": {
        "calendar_id": "bigint",
        "pk": "string",
        "sk": "string",
        "holiday_date": "date",
        "holiday_name": "string",
        "holiday_type": "string",
        "country": "string",
        "holiday_year": "int",
        "is_fixed": "boolean",
        "regions": "array<string>",
        "data_source": "string",
        "last_updated": "timestamp",
        "item_version": "int",
        "etl_run_id": "string",
        # Columns added by this library's jobs; they read as null from older tables.
        "country_name": "string",
        "month_no": "int",
        "day_no": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
        "index_pk": "string",
        "index_sk": "string",
        "original_regions": "array<string>",
        "updated_by": "string",
        "previous_etl_run_id": "string",
    },
    "holiday_feed": {
        "record_id": "bigint",
        "calendar_id": "bigint",
        "published_at": "timestamp",
        "publisher": "string",
        "date_text": "string",
        "holiday_name": "string",
        "country": "string",
        "holiday_type": "string",
        "regions": "array<string>",
        "is_fixed": "boolean",
        "note": "string",
    },
    "holiday_rules": {
        "rule_id": "bigint",
        "calendar_id": "bigint",
        "country": "string",
        "holiday_name": "string",
        "holiday_type": "string",
        "regions": "array<string>",
        "rule_kind": "string",
        "month_no": "int",
        "day_no": "int",
        "weekday_no": "int",
        "nth": "int",
        "easter_offset": "int",
    },
    "source_files": {
        "file_id": "bigint",
        "calendar_id": "bigint",
        "file_kind": "string",
        "source_label": "string",
        "url": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "zone_feed": {
        "record_id": "bigint",
        "calendar_id": "bigint",
        "timezone": "string",
        "country": "string",
        "city": "string",
        "state_code": "string",
        "stated_offset": "int",
    },
    "zone_boxes": {
        "box_id": "bigint",
        "min_lat": "double",
        "max_lat": "double",
        "min_lng": "double",
        "max_lng": "double",
        "timezone": "string",
        "offset_text": "string",
        "dst": "boolean",
    },
    "log_lines": {
        "log_id": "bigint",
        "ts": "timestamp",
        "service": "string",
        "message": "string",
        "duration_ms": "double",
    },
    "metric_points": {
        "resource_id": "bigint",
        "metric_name": "string",
        "ts": "timestamp",
        "metric_value": "double",
        "unit": "string",
    },
    "etl_runs": {
        "run_id": "string",
        "calendar_id": "bigint",
        "run_type": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "run_status": "string",
        "counters": f"struct<{', '.join(f'{name}: bigint' for name in RUN_COUNTERS)}>",
        "data_sources": "string",
    },
    "orders": {"o_orderkey": "bigint", "o_orderdate": "timestamp_ntz"},
    "lineitem": {"l_orderkey": "bigint", "l_shipdate": "timestamp_ntz"},
}

# This library's loads append their own runs and metrics to these logs, which extend the input tables.
OUTPUT_LOG_TABLES = {"etl_runs": "run_log", "metric_points": "metrics"}


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def input_path(source: str, table: str) -> str:
    """Return the path of an input table in the source folder."""
    return f"{source}/{table}.parquet"


def list_revisions(
    spark: SparkSession, folder: str, table: str
) -> list[Version] | list[Write]:
    """List a table's partition-level versions or full-table writes, oldest first."""
    path = f"{folder}/{table}"
    if not filesystem.exists(spark, path):
        return []
    return (
        VersionedTable(spark, path, "").versions() or OutputTable(spark, path).writes()
    )


def read_table(
    spark: SparkSession, source: str, table: str, before: str | None = None
) -> DataFrame:
    """Read a source table with its declared schema, skipping schema inference.

    If jobs have also written the table to this folder, read their latest version, or
    the latest one ``before`` a given run.
    """
    schema, output_df = get_schema_ddl(table), None
    if filesystem.exists(spark, path := f"{source}/{table}"):
        versioned_table = VersionedTable(spark, path, schema)
        version = versioned_table.last(before)
        output_df = (
            versioned_table.read(version)
            if version
            else OutputTable(spark, path).latest(schema, before)
        )
    return (
        spark.read.schema(schema).parquet(input_path(source, table))
        if output_df is None
        else output_df
    )


def read_history(
    spark: SparkSession, source: str, table: str, output: str | None = None
) -> DataFrame:
    """Read ``etl_runs`` or ``metric_points``, unioned with the records that loads logged in ``source`` or ``output``.

    ``source`` may itself be an output folder, with logs but no input table.
    """
    folders = {
        filesystem.qualify_path(spark, str(folder))
        for folder in (source, output or source)
    }
    logs = (
        OutputTable(spark, f"{folder}/{OUTPUT_LOG_TABLES[table]}")
        for folder in sorted(folders)
    )
    log_paths = [write.folder for log in logs for write in log.writes()]
    if not log_paths:
        return read_table(spark, source, table)
    log_df = spark.read.schema(get_schema_ddl(table)).parquet(*log_paths)
    has_input = filesystem.find(spark, input_path(source, table))
    return log_df.unionByName(read_table(spark, source, table)) if has_input else log_df


def spread(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition an input with few files to parallelize processing that costs far more than the scan.

    An input with at least one file per core is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, id_column)
        if filesystem.count_input_files(df) < n_cores
        else df
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select exactly the table's declared columns, filling missing ones with nulls."""
    input_columns = set(df.columns)
    fields = SCHEMAS[table].items()
    return df.selectExpr(
        *(
            name if name in input_columns else f"cast(null as {dtype}) as {name}"
            for name, dtype in fields
        )
    )
