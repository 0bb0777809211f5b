"""Parse holiday rows from national portal and state CSV documents.

The header-based readers return every record, with a ``problem`` column that is null for valid records.
A file that fails file-level validation produces a single row with a null record number.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    posexplode_outer,
    split,
    transform,
    trim,
    try_element_at,
    upper,
    when,
    year,
)

from daymark.functions import dates
from daymark.functions.columns import (
    pushdown_barrier,
    first_failed_check,
    alias_columns,
    translate,
)
from daymark.functions.csv_text import split_csv_record, csv_records, unquoted
from daymark.functions.text import is_non_empty, is_full_match, strip
from daymark.sources.documents import NATIONAL_CSV, STATE_CSV, filter_successful_fetches
from daymark.vocabulary import NATIONWIDE

# Accepted headers for each field. National headers must match exactly; state headers are case-insensitive.
NATIONAL_HEADERS = {
    "date": ("Date",),
    "name": ("Holiday Name",),
    "jurisdiction": ("Jurisdiction",),
}
STATE_HEADERS = {
    "date": ("date", "day", "holiday_date"),
    "name": ("name", "holiday", "significance", "holiday_name"),
}
STATE_DATE_LAYOUTS = (
    dates.DAY_FIRST_SLASHES,
    dates.LOOSE_ISO,
    dates.DAY_FIRST_DASHES,
    dates.COMPACT,
)
FIRST_STATE_YEAR = 2024

ROW_COLUMNS = (
    "file_id",
    "record_no",
    "calendar_id",
    "holiday_date",
    "holiday_name",
    "region_code",
    "holiday_year",
    "data_source",
)


def _find_header_position(headers: Column, aliases: tuple[str, ...]) -> Column:
    """Return the 1-based position of the first header in ``aliases``, or null if none matches."""
    position = array_position(
        transform(headers, lambda header: header.isin(*aliases)), True
    )
    return nullif(position.cast("int"), lit(0))


def _parse_records_by_header(
    documents_df: DataFrame,
    header_aliases: Mapping[str, tuple[str, ...]],
    is_valid_label: Column,
    normalize_header: Callable[[Column], Column] = lambda header: header,
) -> DataFrame:
    """Return one row per record, with a column for each requested field and the file-level ``file_problem``."""
    headers = transform(
        split_csv_record(get("records", 0)),
        lambda field: normalize_header(unquoted(field)),
    )
    checks = {
        f"no_{field}_column": col(f"{field}_place").isNotNull()
        for field in header_aliases
    }
    data_records = when(
        col("file_problem").isNull(), F.slice("records", 2, array_size("records"))
    )
    return (
        documents_df.filter(col("body").isNotNull())
        .withColumn("records", csv_records("body"))
        .withColumn("headers", headers)
        .withColumns(
            {
                f"{field}_place": _find_header_position(col("headers"), names)
                for field, names in header_aliases.items()
            }
        )
        .withColumn(
            "file_problem", first_failed_check({"bad_label": is_valid_label, **checks})
        )
        .select("*", posexplode_outer(data_records).alias("offset", "record"))
        .filter(col("record").isNotNull() | col("file_problem").isNotNull())
        .withColumns(
            {"record_no": col("offset") + 1, "fields": split_csv_record("record")}
        )
        .withColumns(
            {
                field: unquoted(try_element_at("fields", f"{field}_place"))
                for field in header_aliases
            }
        )
    )


def _validate_records(records_df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    return records_df.select(
        *ROW_COLUMNS,
        "file_kind",
        coalesce("file_problem", first_failed_check(checks)).alias("problem"),
    )


def read_national_records(files: DataFrame) -> DataFrame:
    """Parse national files by header name. The holiday year comes from the source label."""
    has_year_label = is_full_match("source_label", "[0-9]{4}")
    jurisdiction = upper(trim("jurisdiction"))
    records_df = _parse_records_by_header(
        filter_successful_fetches(files, NATIONAL_CSV), NATIONAL_HEADERS, has_year_label
    ).withColumns(
        {
            "holiday_date": dates.parse_date("date", (dates.COMPACT,)),
            "holiday_name": trim("name"),
            "region_code": translate(jurisdiction, {"NAT": NATIONWIDE}, jurisdiction),
            "holiday_year": col("source_label").try_cast("int"),
            "data_source": lit("national_portal"),
        }
    )
    is_complete = (
        col("date").isNotNull()
        & col("name").isNotNull()
        & col("jurisdiction").isNotNull()
    )
    return _validate_records(
        records_df,
        {"short_record": is_complete, "bad_date": col("holiday_date").isNotNull()},
    )


def read_state_records(
    files: DataFrame, first_year: int = FIRST_STATE_YEAR
) -> DataFrame:
    """Parse state files, whose headers and date formats vary. The state comes from the source label."""
    has_label = col("source_label").isNotNull()
    records_df = (
        _parse_records_by_header(
            filter_successful_fetches(files, STATE_CSV), STATE_HEADERS, has_label, lower
        )
        .withColumn("holiday_date", dates.parse_date(trim("date"), STATE_DATE_LAYOUTS))
        .withColumns(
            {
                "holiday_name": trim("name"),
                "region_code": upper("source_label"),
                "holiday_year": year("holiday_date"),
                "data_source": concat(lower("source_label"), lit("_government")),
            }
        )
    )
    checks = {
        "no_name": is_non_empty("holiday_name"),
        "bad_date": col("holiday_date").isNotNull(),
        "too_old": col("holiday_year") >= first_year,
    }
    return _validate_records(records_df, checks)


def filter_valid_holidays(records_df: DataFrame) -> DataFrame:
    """Return the holiday records that passed validation."""
    return records_df.filter(col("problem").isNull()).drop("problem")


def skipped(records_df: DataFrame) -> DataFrame:
    """Return the rejected records and files, each with its rejection reason."""
    return records_df.filter(col("problem").isNotNull()).select(
        "calendar_id", "file_id", "record_no", "problem"
    )


def read_positional_lines(files: DataFrame) -> DataFrame:
    """Parse national files by position, reading the first three fields as date, name and jurisdiction.

    The unified feed is defined on this format: headers are ignored and every comma is a delimiter,
    even inside quotes. Lines with fewer than three fields or an invalid date are dropped.
    """
    date, name, jurisdiction = (strip(get("fields", position)) for position in range(3))
    columns = {
        "holiday_date": pushdown_barrier(
            dates.parse_date("date", (dates.COMPACT, dates.ISO))
        ),
        "holiday_name": strip(name, '"'),
        "jurisdiction": jurisdiction,
    }
    return (
        filter_successful_fetches(files, NATIONAL_CSV)
        .select(
            "file_id",
            "calendar_id",
            "url",
            posexplode(split("body", "\n")).alias("line_no", "line"),
        )
        .withColumn("fields", pushdown_barrier(split("line", ",", 4)))
        .filter((col("line_no") > 0) & (array_size("fields") >= 3))
        .withColumn("date", date)
        .select("file_id", "line_no", "calendar_id", "url", *alias_columns(columns))
        .filter(col("holiday_date").isNotNull())
    )
