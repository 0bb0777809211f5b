"""Validate raw API requests. An invalid request records its first error in ``error_code`` instead of raising."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, upper, when

from daymark.functions.columns import (
    pushdown_barrier,
    first_failed_check,
    first_match,
    null_to_false,
    translate,
)
from daymark.functions.dates import parse_date
from daymark.functions.places import country_code
from daymark.functions.text import (
    empty_to_null,
    is_non_empty,
    parse_integer,
    parse_double,
)
from daymark.vocabulary import (
    COUNTRY_NAMES,
    FEDERAL_COUNTRY,
    HOLIDAY_TYPES,
    LOOKUP_YEARS,
    STATES,
)

MAX_BUSINESS_DAYS = 365
TYPED_PARAMETERS = ("country", "year_text", "month_text", "days_text", "lat", "lng")


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Filter requests by ``request_kind``."""
    return requests.filter(col("request_kind") == kind)


def location_parameters() -> dict[str, Column]:
    """Normalize a request's country and region for comparison with stored values. Empty strings become null."""
    return {
        "country": country_code(empty_to_null("country")),
        "region_code": upper(empty_to_null("region_code")),
    }


def _is_known_country() -> Column:
    return col("country").isin(*COUNTRY_NAMES)


def _is_provided(col_name: str) -> Column:
    return col(col_name).isNotNull()


def _parse_and_validate(
    requests: DataFrame,
    fields: Mapping[str, Column],
    checks: Mapping[str, Column],
    *passthrough_cols: str
) -> DataFrame:
    """Parse ``fields``, apply ``checks`` in order, and set the fields of invalid requests to null."""
    validated_cols = (
        when(isnull("error_code"), col(name)).alias(name) for name in fields
    )
    return (
        requests.withColumns(dict(fields))
        .withColumn("error_code", pushdown_barrier(first_failed_check(checks)))
        .select(
            "request_id",
            *passthrough_cols,
            "calendar_id",
            "error_code",
            *validated_cols
        )
    )


def validate_holiday_requests(requests: DataFrame, current_year: int) -> DataFrame:
    """Validate holiday lookups by country and year, with optional month, type and region filters."""
    location = location_parameters()
    fields = {
        "country": location["country"],
        "year_no": parse_integer("year_text"),
        "month_no": parse_integer("month_text"),
        "holiday_type": empty_to_null("holiday_type"),
        "region_code": location["region_code"],
    }
    has_states = col("country") == FEDERAL_COUNTRY
    checks = {
        "missing_field": _is_provided("country") & is_non_empty("year_text"),
        "bad_country": _is_known_country(),
        "bad_year": col("year_no").between(
            current_year - LOOKUP_YEARS, current_year + LOOKUP_YEARS
        ),
        "bad_month": ~is_non_empty("month_text") | col("month_no").between(1, 12),
        "bad_type": ~_is_provided("holiday_type")
        | col("holiday_type").isin(*HOLIDAY_TYPES),
        "bad_region": ~_is_provided("region_code")
        | ~has_states
        | col("region_code").isin(*STATES),
    }
    return _parse_and_validate(filter_by_kind(requests, "holidays"), fields, checks)


def _calendar_parameters() -> dict[str, Column]:
    return {
        **location_parameters(),
        "include_weekends": null_to_false(col("include_weekends")),
    }


def validate_add_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Validate requests to add business days to a date, keeping ``passthrough_cols``. Zero days counts as missing."""
    fields = {
        "start_date": parse_date("start_text"),
        "days": parse_integer("days_text"),
        **_calendar_parameters(),
    }
    has_days = is_non_empty("days_text") & ~null_to_false(col("days") == 0)
    checks = {
        "missing_field": is_non_empty("start_text")
        & has_days
        & _is_provided("country"),
        "bad_date": _is_provided("start_date"),
        "bad_days": col("days").between(-MAX_BUSINESS_DAYS, MAX_BUSINESS_DAYS),
        "bad_country": _is_known_country(),
    }
    return _parse_and_validate(
        filter_by_kind(requests, "add_days"), fields, checks, *passthrough_cols
    )


def validate_span_requests(requests: DataFrame) -> DataFrame:
    """Validate requests to count the business days in an inclusive date range."""
    fields = {
        "start_date": parse_date("start_text"),
        "end_date": parse_date("end_text"),
        **_calendar_parameters(),
    }
    checks = {
        "missing_field": is_non_empty("start_text")
        & is_non_empty("end_text")
        & _is_provided("country"),
        "bad_date": _is_provided("start_date") & _is_provided("end_date"),
        "end_before_start": col("end_date") >= col("start_date"),
        "bad_country": _is_known_country(),
    }
    return _parse_and_validate(filter_by_kind(requests, "days_between"), fields, checks)


def validate_point_requests(requests: DataFrame) -> DataFrame:
    """Validate time zone lookups by coordinate. The timestamp, country and region are kept but not validated."""
    checks = {
        "missing_field": is_non_empty("lat") & is_non_empty("lng"),
        "bad_latitude": col("latitude").between(-90, 90),
        "bad_longitude": col("longitude").between(-180, 180),
    }
    coordinates = [
        when(col("error_code").isNull(), col(axis)).alias(axis)
        for axis in ("latitude", "longitude")
    ]
    return (
        filter_by_kind(requests, "zone_point")
        .withColumns(
            {
                "latitude": parse_double("lat"),
                "longitude": parse_double("lng"),
                **location_parameters(),
            }
        )
        .withColumn("error_code", pushdown_barrier(first_failed_check(checks)))
        .select(
            "request_id",
            "calendar_id",
            "ts",
            "country",
            "region_code",
            "error_code",
            *coordinates
        )
    )


def infer_parameter_types(
    requests: DataFrame, parameters: Sequence[str] = TYPED_PARAMETERS
) -> DataFrame:
    """Return one row per non-null parameter, parsed as a boolean or number where possible, otherwise as a string."""
    value_type = first_match(
        [
            (_is_provided("bool_value"), "boolean"),
            (_is_provided("number_value"), "number"),
        ],
        "string",
    )
    return (
        requests.unpivot("request_id", list(parameters), "parameter_name", "text")
        .filter(_is_provided("text"))
        .withColumn("bool_value", translate("text", {"true": True, "false": False}))
        .withColumn("number_value", parse_double("text"))
        .withColumn("value_kind", value_type)
        .withColumn("string_value", when(col("value_kind") == "string", col("text")))
        .select(
            "request_id",
            "parameter_name",
            "value_kind",
            "bool_value",
            "number_value",
            "string_value",
        )
    )
