"""The versioned holiday table that jobs maintain in an output folder."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, substr, when

from daymark.functions.text import is_full_match
from daymark.operators.holidays.items import ITEM_KEY, STORE
from daymark.sources.keyed_table import KeyedTable
from daymark.sources.tables import get_schema_ddl

_PK_PREFIX = "COUNTRY#"


def country_year_partition() -> Column:
    """Return an item's partition value, e.g. AU-2025, or AU for legacy keys. All remaining keys map to ``other``."""
    partition = replace(substr("pk", lit(len(_PK_PREFIX) + 1)), lit("#"), lit("-"))
    return when(
        is_full_match("pk", _PK_PREFIX + "[A-Z]{2}(#[0-9]{4})?"), partition
    ).otherwise("other")


def get_holiday_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the versioned ``holiday_store`` table under ``output_path``."""
    return KeyedTable(
        spark,
        f"{output_path}/{STORE}",
        get_schema_ddl(STORE),
        ITEM_KEY,
        country_year_partition(),
    )
