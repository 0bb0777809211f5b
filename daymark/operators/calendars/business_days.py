"""Batch business-day calculations based on each calendar's stored holidays.

Requests are matched to holidays in a single join. Each requested *scope* (calendar, country, region
and working week) is aggregated into one sorted array of distinct holiday dates. The array has at
most one entry per day of the stored years, regardless of the number of holiday records or requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    flatten,
    get,
    last_day,
    least,
    lit,
    make_date,
    posexplode,
    reverse,
    sort_array,
    transform,
    when,
    year,
)

from daymark.functions import workdays
from daymark.functions.columns import bit_mask, pushdown_barrier, alias_columns
from daymark.functions.dates import is_weekend
from daymark.functions.keys import country_from_key, year_key
from daymark.functions.places import applies_everywhere, nationwide_regions
from daymark.functions.text import join_with_commas
from daymark.operators.joins import lookup_join
from daymark.vocabulary import FEDERAL_COUNTRY, NATIONWIDE, STATES

ALL_REGIONS_SCOPE = "*"

# Sentinel for "no region specified". It cannot collide with a requested region, as empty strings count as missing.
_ANY_REGION = ""
_SCOPE_KEYS = ["calendar_id", "country", "_region", "_week"]


def _holiday_dates_by_region(holidays: DataFrame) -> DataFrame:
    """Group distinct holiday dates by calendar, country and region, adding an ``_ANY_REGION`` group with all dates."""
    regions = when(applies_everywhere("regions"), nationwide_regions()).otherwise(
        col("regions")
    )
    return (
        holidays.withColumn(
            "country", pushdown_barrier(country_from_key("pk", "holiday_date"))
        )
        .withColumn("_filed_under", explode(array_append(regions, _ANY_REGION)))
        .groupBy("calendar_id", "country", "_filed_under")
        .agg(collect_set("holiday_date").alias("_dates"))
    )


def _with_scope_keys(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "_region": coalesce("region_code", lit(_ANY_REGION)),
            "_week": workdays.week_length("include_weekends"),
        }
    )


def _holiday_positions_by_scope(
    scoped_requests: DataFrame, holidays: DataFrame, output_col: str = "_closed"
) -> DataFrame:
    """Return the holiday positions for each requested scope that has at least one holiday."""
    region = col("_region")
    lookup_regions = when(region == _ANY_REGION, array(region)).otherwise(
        array(region, lit(NATIONWIDE))
    )
    return (
        scoped_requests.select(_SCOPE_KEYS)
        .distinct()
        .withColumn("_filed_under", explode(lookup_regions))
        .join(
            _holiday_dates_by_region(holidays),
            ["calendar_id", "country", "_filed_under"],
        )
        .groupBy(_SCOPE_KEYS)
        .agg(flatten(collect_list("_dates")).alias("_dates"))
        .select(
            *_SCOPE_KEYS,
            workdays.holiday_positions("_dates", col("_week")).alias(output_col),
        )
    )


def _with_holiday_positions(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add each request's working-week length (``_week``) and the holiday positions for its scope (``_closed``)."""
    scoped_requests = _with_scope_keys(requests)
    return lookup_join(
        scoped_requests,
        _holiday_positions_by_scope(scoped_requests, holidays),
        _SCOPE_KEYS,
    )


def _position(date_col: Column | str) -> Column:
    return workdays.date_to_position(date_col, col("_week"))


def _start_position_and_offset() -> tuple[Column, Column]:
    """Return a request's start position and the business-day offset from there to its end date."""
    days = col("days")
    is_forward = col("days") > 0
    # When counting backwards, the last business day before the start date already counts as the first step.
    start_position = _position(
        when(is_forward, col("start_date")).otherwise(date_sub("start_date", 1))
    )
    return start_position, when(is_forward, days).otherwise(days + 1)


def add_business_days(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``days`` business days to each validated request's ``start_date``, reporting skipped weekends and holidays.

    The start date is never counted. A holiday on a skipped weekend counts as a weekend day.
    """
    days = col("days")
    is_forward = col("days") > 0
    start_position, offset = _start_position_and_offset()
    target_number = col("_origin") - col("_passed_at_origin") + offset
    count_at_start = col("_passed_at_origin")
    count_at_end = col("_passed_at_end")
    holiday_count = F.abs(count_at_end - count_at_start)
    skipped_holidays = F.slice(
        coalesce("_closed", array()),
        least(count_at_start, count_at_end) + 1,
        holiday_count,
    )
    ordered_holidays = when(is_forward, skipped_holidays).when(
        ~is_forward, reverse(skipped_holidays)
    )
    total_days = F.abs(datediff("end_date", "start_date"))
    output_cols = {
        "total_days": total_days,
        "weekend_days": total_days - F.abs(days) - holiday_count,
        "holidays": join_with_commas(
            transform(
                ordered_holidays,
                lambda pos: workdays.position_to_date(pos, col("_week")),
            )
        ),
    }
    return (
        _with_holiday_positions(requests, holidays)
        .withColumn("_origin", start_position)
        .withColumn(
            "_passed_at_origin", workdays.count_holidays_through("_closed", "_origin")
        )
        .withColumn("_target", target_number)
        .withColumn(
            "_passed_at_end",
            workdays.count_holidays_before_business_day("_closed", "_target"),
        )
        .withColumn(
            "end_date",
            workdays.position_to_date(col("_target") + count_at_end, col("_week")),
        )
        .select("request_id", "error_code", "end_date", *alias_columns(output_cols))
    )


def changed_answers(
    requests: DataFrame, old_holidays: DataFrame, new_holidays: DataFrame
) -> DataFrame:
    """Return the accepted add-days requests whose end date differs between two snapshots of the holiday table.

    Each row has both end dates and a ``cause_date``: the first date, in the counting direction, that is a holiday in
    only one snapshot. The snapshots are first compared by scope, so only requests in changed scopes are evaluated.
    """
    scoped_requests = _with_scope_keys(requests)
    old, new = (coalesce(snapshot, array()) for snapshot in ("_old", "_new"))
    changed_scopes = (
        _holiday_positions_by_scope(scoped_requests, old_holidays, "_old")
        .join(
            _holiday_positions_by_scope(scoped_requests, new_holidays, "_new"),
            _SCOPE_KEYS,
            "full",
        )
        .filter(old != new)
        .withColumn(
            "_disputed",
            sort_array(concat(array_except(old, new), array_except(new, old))),
        )
    )
    start_position, offset = _start_position_and_offset()
    results = lookup_join(
        scoped_requests, changed_scopes, _SCOPE_KEYS, "inner"
    ).withColumn("_origin", start_position)
    for snapshot in ("old", "new"):
        results = (
            results.withColumn(
                "_target",
                workdays.position_to_business_number(f"_{snapshot}", "_origin")
                + offset,
            )
            .withColumn(
                "_end",
                pushdown_barrier(
                    workdays.business_number_to_position(f"_{snapshot}", "_target")
                ),
            )
            .withColumn(
                f"{snapshot}_end_date",
                workdays.position_to_date(col("_end"), col("_week")),
            )
        )
    first_change_index = workdays.count_holidays_through("_disputed", "_origin") - (
        col("days") < 0
    ).cast("int")
    output_cols = {
        "shift_days": datediff("new_end_date", "old_end_date"),
        "cause_date": workdays.position_to_date(col("_cause"), col("_week")),
    }
    return (
        results.filter("old_end_date != new_end_date")
        .withColumn("_cause", get("_disputed", first_change_index))
        .select(
            "request_id",
            "user_id",
            "calendar_id",
            "old_end_date",
            "new_end_date",
            *alias_columns(output_cols),
        )
    )


def count_business_days(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count the weekend days, holidays and business days in each validated date range, including both endpoints."""
    working_week_days = col("_last") - col("_before")
    total_days = datediff("end_date", "start_date") + 1
    day_counts = {
        "total_days": total_days,
        "weekend_days": total_days - working_week_days,
        "holiday_days": workdays.count_holidays_through("_closed", "_last")
        - workdays.count_holidays_through("_closed", "_before"),
    }
    return (
        _with_holiday_positions(requests, holidays)
        .withColumns(
            {
                "_before": _position(date_sub("start_date", 1)),
                "_last": _position("end_date"),
            }
        )
        .select("request_id", "error_code", *alias_columns(day_counts))
        .withColumn(
            "business_days",
            col("total_days") - col("weekend_days") - col("holiday_days"),
        )
    )


def next_business_day(df: DataFrame, holidays: DataFrame, date_col: str) -> DataFrame:
    """Add ``is_business_day`` and ``next_business_day`` for ``date_col`` in each row's calendar, country and region."""
    previous_number = workdays.position_to_business_number("_closed", "_before")
    output_cols = {
        "is_business_day": col("_number") > previous_number,
        "next_business_day": workdays.position_to_date(col("_next")),
    }
    return (
        _with_holiday_positions(df.withColumn("include_weekends", lit(False)), holidays)
        .withColumns(
            {"_before": _position(date_sub(date_col, 1)), "_at": _position(date_col)}
        )
        .withColumn("_number", workdays.position_to_business_number("_closed", "_at"))
        .withColumn(
            "_next", workdays.business_number_to_position("_closed", col("_number") + 1)
        )
        .select(*df.columns, *alias_columns(output_cols))
    )


def working_days_by_month(holidays: DataFrame) -> DataFrame:
    """Count weekend days, holidays and working days per month, for every year in which a calendar has holidays.

    Each country has one scope covering all its holidays; ``FEDERAL_COUNTRY`` also has one scope per state.
    Each month's holidays are aggregated into a bitmask, which deduplicates dates at no extra cost.
    """
    holiday_date = col("holiday_date")
    scope = col("region_scope")
    months = range(1, 13)
    scopes = when(col("country") == FEDERAL_COUNTRY, lit([ALL_REGIONS_SCOPE, *STATES]))
    in_scope = (
        (scope == ALL_REGIONS_SCOPE)
        | col("_everywhere")
        | array_contains("regions", scope)
    )
    derived_cols = {
        "_year": year(holiday_date),
        "_month": F.month(holiday_date),
        "_bit": when(~is_weekend(holiday_date), bit_mask(dayofmonth(holiday_date) - 1)),
        "_everywhere": applies_everywhere("regions"),
    }
    monthly_masks = (
        bit_or(when(in_scope & (col("_month") == month), col("_bit")))
        for month in months
    )
    month_start = col("month_start")
    month_end = last_day("month_start")
    weekday_count = workdays.date_to_position(month_end) - workdays.date_to_position(
        date_sub(month_start, 1)
    )
    holiday_count = bit_count(coalesce("_bits", lit(0)))
    day_counts = {
        "weekend_days": dayofmonth(month_end) - weekday_count,
        "holiday_days": holiday_count,
        "working_days": weekday_count - holiday_count,
    }
    return (
        holidays.filter(col("pk") == year_key("country", year(holiday_date)))
        .withColumns(derived_cols)
        .withColumn("region_scope", explode(scopes.otherwise(lit([ALL_REGIONS_SCOPE]))))
        .groupBy("calendar_id", "country", "region_scope", "_year")
        .agg(array(*monthly_masks).alias("_months"))
        .select("*", posexplode("_months").alias("_index", "_bits"))
        .withColumn("month_start", make_date("_year", col("_index") + 1, lit(1)))
        .select(
            "calendar_id",
            "country",
            "region_scope",
            "month_start",
            *alias_columns(day_counts),
        )
    )
