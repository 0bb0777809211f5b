"""Lossless CSV export of the holiday table."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part

from daymark.functions.text import join_with_commas, is_full_match
from daymark.operators.holidays.items import STORE, with_derived_attributes
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.sources.outputs import OutputTable
from daymark.sources.tables import SCHEMAS

EXPORT_COLUMNS = (
    "calendar_id pk sk holiday_date holiday_name holiday_type country country_name holiday_year month_no day_no "
    "day_of_week is_weekend is_fixed regions"
).split()

# The export's partition columns and their 1-based positions in the "#"-delimited partition key.
_PARTITION_KEY_POSITIONS = {"key_country": 2, "key_year": 3}

# RFC 4180 with a header. Nulls are written as empty fields, and empty strings as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest export in ``output``. Filters on ``key_country`` and ``key_year`` prune partitions."""
    column_types = {
        name: SCHEMAS[STORE][name] for name in EXPORT_COLUMNS
    } | dict.fromkeys(("regions", *_PARTITION_KEY_POSITIONS), "string")
    # Spark reads empty strings as null unless nullValue is set to a sentinel that never occurs in the data.
    export = OutputTable(
        spark,
        f"{output}/holiday_export",
        "csv",
        {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex},
    )
    return export.latest(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    )


def holiday_bulk_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Export full records for every country and year to ``holiday_export``, then read them back and return them.

    Items with legacy keys and audit items are excluded.
    """
    run = Run.start(
        spark,
        "holiday_bulk_export",
        source,
        output,
        run_time,
        reads=[STORE, "holiday_export"],
    )
    items = with_derived_attributes(
        run.current(STORE).filter(is_full_match("pk", "COUNTRY#[A-Z]{2}#[0-9]{4}"))
    )
    partition_columns = (
        split_part("pk", lit("#"), lit(position)).alias(name)
        for name, position in _PARTITION_KEY_POSITIONS.items()
    )
    records = items.withColumn("regions", join_with_commas("regions")).select(
        *EXPORT_COLUMNS, *partition_columns
    )
    export = OutputTable(spark, f"{run.output}/holiday_export", "csv", _CSV_OPTIONS)
    export.store(
        records.hint("rebalance", *_PARTITION_KEY_POSITIONS),
        run.id,
        list(_PARTITION_KEY_POSITIONS),
    )
    return read_export(spark, run.output).select(EXPORT_COLUMNS)
