"""Parse records from holiday and zone documents, each expected to be a JSON array of objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    posexplode_outer,
    struct,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from daymark.functions import json_text
from daymark.functions.columns import alias_columns
from daymark.functions.instants import HOUR
from daymark.sources.documents import HOLIDAY_JSON, ZONE_JSON, filter_successful_fetches

HOLIDAY_RECORD_SCHEMA = (
    StructType()
    .add("date", StringType())
    .add("name", StringType())
    .add("country", StringType())
    .add("type", StringType())
    .add("regions", ArrayType(StringType()))
    .add("note", StringType())
)
ZONE_RECORD_SCHEMA = (
    StructType()
    .add("timezone", StringType())
    .add("country", StringType())
    .add("city", StringType())
    .add("lat", DoubleType())
    .add("lng", DoubleType())
    .add("utcOffset", DoubleType())
)


def read_elements(files: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per array element, with its ``record_no`` and, if it is an object, its ``members``.

    A document with no elements produces a single row with a null record number. ``readable``
    distinguishes an empty array from a document that is not a valid JSON array.
    """
    return (
        json_text.with_parsed_json(
            filter_successful_fetches(files, *kinds), "body", "elements"
        )
        .withColumn("elements", json_text.elements(col("elements")))
        .withColumn("readable", col("elements").isNotNull())
        .select("*", posexplode_outer("elements").alias("record_no", "element"))
        .withColumn("members", try_variant_get("element", "$", "map<string, variant>"))
        .drop("body", "elements", "element")
    )


def read_records(files: DataFrame, kind: str, schema: StructType) -> DataFrame:
    """Parse each element into a ``record`` struct matching ``schema``. Fields with a type mismatch become null."""
    fields = {
        field.name: json_text.strict_cast(
            try_element_at("members", lit(field.name)), field.dataType
        )
        for field in schema
    }
    record_columns = {
        "record": struct(*alias_columns(fields)),
        "is_object": col("members").isNotNull(),
    }
    return read_elements(files, kind).withColumns(record_columns).drop("members")


def _select_with_metadata(
    records_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    return records_df.select(
        "file_id",
        "record_no",
        "calendar_id",
        *alias_columns(columns),
        "readable",
        "is_object"
    )


def read_holiday_records(files: DataFrame) -> DataFrame:
    """Parse the elements of holiday documents, adding the source URL and fetch timestamp."""
    record = col("record")
    return _select_with_metadata(
        read_records(files, HOLIDAY_JSON, HOLIDAY_RECORD_SCHEMA),
        {
            "date_text": record["date"],
            "holiday_name": record["name"],
            "country": record["country"],
            "holiday_type": record["type"],
            "regions": record["regions"],
            "note": record["note"],
            "source": col("url"),
            "extracted_at": col("fetched_at"),
        },
    )


def read_zone_records(files: DataFrame) -> DataFrame:
    """Parse zone documents. Source UTC offsets are in hours for ``point`` records and seconds for ``place`` records."""
    record = col("record")
    is_point = record["lat"].isNotNull() & record["lng"].isNotNull()
    return _select_with_metadata(
        read_records(files, ZONE_JSON, ZONE_RECORD_SCHEMA),
        {
            **{
                name: record[name]
                for name in ("timezone", "country", "city", "lat", "lng")
            },
            "layout": when(is_point, "point").otherwise("place"),
            "offset_seconds": record["utcOffset"] * when(is_point, HOUR).otherwise(1),
        },
    )


def filter_json_objects(records_df: DataFrame) -> DataFrame:
    """Keep only the elements that are JSON objects, since only those are records."""
    return records_df.filter("is_object").drop("readable", "is_object")


def unreadable_files(records_df: DataFrame) -> DataFrame:
    """Return the documents that are not valid JSON arrays."""
    return records_df.filter(~col("readable")).select("calendar_id", "file_id")
