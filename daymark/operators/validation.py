"""Data quality checks: field-level rules, batch validation and schema drift detection."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode_outer,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from daymark.functions.columns import (
    first_match,
    null_to_false,
    null_to_zero,
    divide_half_up,
)
from daymark.functions.dates import parse_date
from daymark.functions.json_text import json_type
from daymark.functions.text import is_non_empty
from daymark.operators.joins import lookup_join
from daymark.vocabulary import CURATED_COUNTRIES, HOLIDAY_TYPES

MAX_REPORTED_ERRORS = 10


def holiday_checks(date_text: Column) -> dict[str, Column]:
    """Return the validation checks for a holiday record, keyed by JSON field name."""
    return {
        "date": parse_date(date_text).isNotNull(),
        "name": is_non_empty("holiday_name"),
        "country": col("country").isin(*CURATED_COUNTRIES),
        "type": col("holiday_type").isin(*HOLIDAY_TYPES),
    }


def zone_checks(offset: Column) -> dict[str, Column]:
    """Return the validation checks for a zone record, keyed by JSON field name."""
    return {
        "timezone": is_non_empty("timezone"),
        "country": is_non_empty("country"),
        "utcOffset": offset.isNotNull(),
    }


def passes(checks: Mapping[str, Column]) -> Column:
    """Return whether a record passes all checks, treating null as a failure."""
    return null_to_false(reduce(and_, checks.values()))


def validate_files(
    records: DataFrame,
    checks: Mapping[str, Column],
    max_errors: int = MAX_REPORTED_ERRORS,
) -> DataFrame:
    """Score each JSON document by its percentage of valid records, and list its first errors.

    Each document is read as a single row, so its records are aggregated in the task that parsed it.
    """
    is_record = col("record_no").isNotNull()
    failed_checks = col("_failed")
    failures = array_compact(
        array(*(when(~null_to_false(check), name) for name, check in checks.items()))
    )
    invalid_records = sort_array(
        collect_list(
            when(array_size(failed_checks) > 0, struct("record_no", failed_checks))
        )
    )

    def format_errors(record: Column) -> Column:
        return transform(
            record["_failed"], lambda name: concat_ws(":", record["record_no"], name)
        )

    errors = flatten(transform(F.slice(invalid_records, 1, max_errors), format_errors))
    score_basis_points = divide_half_up(
        col("valid_count") * 10_000, col("record_count")
    )
    return (
        records.withColumn("_failed", when(is_record, failures))
        .groupBy("file_id", "readable")
        .agg(
            count("record_no").alias("record_count"),
            count_if(array_size(failed_checks) == 0).alias("valid_count"),
            null_to_zero(F.sum(array_size(failed_checks))).alias("error_count"),
            array_join(F.slice(errors, 1, max_errors), ",").alias("_errors"),
        )
        .withColumns(
            {
                "score": null_to_zero(score_basis_points) / 100,
                "is_valid": col("readable") & (col("error_count") == 0),
                "first_errors": when(col("readable"), col("_errors")).otherwise(
                    "unreadable"
                ),
            }
        )
        .drop("readable", "_errors")
    )


def flag_valid_batches(records: DataFrame) -> DataFrame:
    """Flag records as ``staged`` only if every record in their calendar has a valid date."""
    invalid_calendars = (
        invalid_dates(records)
        .select("calendar_id", lit(False).alias("staged"))
        .distinct()
    )
    return (
        lookup_join(records, invalid_calendars, ["calendar_id"])
        .fillna({"staged": True})
        .select(*records.columns, "staged")
    )


def invalid_dates(records: DataFrame) -> DataFrame:
    """Return the records with unparseable dates, which prevent their batch from being staged."""
    return records.filter(parse_date("date_text").isNull()).select(
        "calendar_id", "file_id", "record_no", "date_text"
    )


def schema_drift(elements: DataFrame, new_since: datetime) -> DataFrame:
    """Compare each field's JSON type between documents fetched before and since ``new_since``.

    The catalog picks up new fields and type changes, but never drops a field.
    """
    is_new = col("fetched_at") >= lit(new_since)

    def infer_type(condition: Column) -> Column:
        observed_type = when(condition, col("_type"))
        return when(F.min(observed_type) != F.max(observed_type), "mixed").otherwise(
            F.min(observed_type)
        )

    old_type = col("old_type")
    new_type = col("new_type")
    drift = first_match(
        [
            (old_type.isNull(), "added"),
            (new_type.isNull(), "missing"),
            (old_type != new_type, "retyped"),
        ],
        "same",
    )
    field_key = ["calendar_id", "file_kind", "field_name"]
    return (
        elements.select("*", explode_outer("members").alias("field_name", "_value"))
        .select(
            *field_key, is_new.alias("_is_new"), json_type(col("_value")).alias("_type")
        )
        .distinct()
        .groupBy(field_key)
        .agg(
            infer_type(~col("_is_new")).alias("old_type"),
            infer_type(col("_is_new")).alias("new_type"),
        )
        .withColumns({"drift": drift, "catalog_type": coalesce(new_type, old_type)})
        .filter(col("catalog_type").isNotNull())
    )
