"""Generate holidays from calendar-specific or built-in statutory recurrence rules."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from daymark.functions import recurrence
from daymark.functions.columns import pushdown_barrier, literal_struct_array, translate
from daymark.functions.dates import day_name, explode_years, is_weekend
from daymark.functions.keys import holiday_key, year_key
from daymark.operators.holidays.items import with_derived_attributes
from daymark.operators.joins import broadcast_if_small
from daymark.sources.tables import spread
from daymark.vocabulary import NATIONWIDE

Rule = dict[str, Any]

MONDAY, TUESDAY = 1, 2
STATUTORY_SOURCE = "direct_load"

_PARAMETERS = ("month_no", "day_no", "weekday_no", "nth", "easter_offset")
_RULE_FIELDS = ", ".join(
    [
        *(
            f"{name}: string"
            for name in ("country", "holiday_name", "holiday_type", "rule_kind")
        ),
        "regions: array<string>",
        "is_fixed: boolean",
        *(f"{name}: int" for name in _PARAMETERS),
    ]
)


def on(month: int, day: int) -> Rule:
    """Build a rule for the same month and day every year."""
    return {"rule_kind": "fixed", "month_no": month, "day_no": day}


def easter(offset_days: int) -> Rule:
    """Build a rule for the date ``offset_days`` from Easter Sunday."""
    return {"rule_kind": "easter", "easter_offset": offset_days}


def nth(occurrence: int, weekday: int, month: int) -> Rule:
    """Build a rule for the n-th occurrence of a weekday in a month."""
    return {
        "rule_kind": "nth_weekday",
        "nth": occurrence,
        "weekday_no": weekday,
        "month_no": month,
    }


def last(weekday: int, month: int) -> Rule:
    """Build a rule for the last occurrence of a weekday in a month."""
    return {"rule_kind": "last_weekday", "weekday_no": weekday, "month_no": month}


def holiday(
    name: str,
    date_rule: Rule,
    regions: str = NATIONWIDE,
    kind: str = "public",
    is_fixed: bool = True,
) -> Rule:
    """Define a holiday for the space-separated ``regions``. ``is_fixed`` is passed through to the generated items."""
    region_codes = sorted(regions.split())
    return {
        "holiday_name": name,
        "holiday_type": kind,
        "regions": region_codes,
        "is_fixed": is_fixed,
        **date_rule,
    }


# The statutory holidays of each curated country.
STATUTORY_RULES: dict[str, Sequence[Rule]] = {
    "AU": (
        holiday("New Year's Day", on(1, 1)),
        holiday("Australia Day", on(1, 26)),
        holiday("Canberra Day", nth(2, MONDAY, 3), "ACT"),
        holiday("Adelaide Cup Day", nth(2, MONDAY, 3), "SA"),
        holiday("Eight Hours Day", nth(2, MONDAY, 3), "TAS"),
        holiday("Good Friday", easter(-2), is_fixed=False),
        holiday("Easter Saturday", easter(-1), is_fixed=False),
        holiday("Easter Monday", easter(1), is_fixed=False),
        holiday("Anzac Day", on(4, 25)),
        holiday("May Day", nth(1, MONDAY, 5), "NT"),
        holiday("Western Australia Day", nth(1, MONDAY, 6), "WA"),
        holiday(
            "Queen's Birthday",
            nth(2, MONDAY, 6),
            "ACT NSW NT SA TAS VIC",
            is_fixed=False,
        ),
        holiday("Bank Holiday", nth(1, MONDAY, 8), "NSW", kind="bank"),
        holiday("Picnic Day", nth(1, MONDAY, 8), "NT"),
        holiday("Queen's Birthday", last(MONDAY, 9), "WA", is_fixed=False),
        holiday("Queen's Birthday", nth(1, MONDAY, 10), "QLD", is_fixed=False),
        holiday("Melbourne Cup Day", nth(1, TUESDAY, 11), "VIC"),
        holiday("Christmas Day", on(12, 25)),
        holiday("Boxing Day", on(12, 26)),
    ),
    "UK": (
        holiday("New Year's Day", on(1, 1)),
        holiday("Good Friday", easter(-2), is_fixed=False),
        holiday("Easter Monday", easter(1), is_fixed=False),
        holiday(
            "Early May Bank Holiday", nth(1, MONDAY, 5), kind="bank", is_fixed=False
        ),
        holiday("Spring Bank Holiday", last(MONDAY, 5), kind="bank", is_fixed=False),
        holiday("Summer Bank Holiday", last(MONDAY, 8), kind="bank", is_fixed=False),
        holiday("Christmas Day", on(12, 25)),
        holiday("Boxing Day", on(12, 26)),
    ),
    "DE": (
        holiday("Neujahr", on(1, 1)),
        holiday("Karfreitag", easter(-2), is_fixed=False),
        holiday("Ostermontag", easter(1), is_fixed=False),
        holiday("Tag der Arbeit", on(5, 1)),
        holiday("Christi Himmelfahrt", easter(39), is_fixed=False),
        holiday("Pfingstmontag", easter(50), is_fixed=False),
        holiday("Tag der Deutschen Einheit", on(10, 3)),
        holiday("1. Weihnachtstag", on(12, 25)),
        holiday("2. Weihnachtstag", on(12, 26)),
    ),
}


def _resolve_rule_dates(rules: DataFrame, year_column: str) -> DataFrame:
    """Replace each rule's parameters with its ``holiday_date`` for ``year_column``, dropping rows that yield no date."""
    month_start = col("_first_of_month")
    date_by_kind = {
        "fixed": recurrence.fixed_day(month_start, "day_no"),
        "easter": recurrence.easter_relative(col(year_column), "easter_offset"),
        "nth_weekday": recurrence.nth_weekday(month_start, "weekday_no", "nth"),
        "last_weekday": recurrence.last_weekday(month_start, "weekday_no"),
    }
    return (
        rules.withColumn(
            "_first_of_month", recurrence.first_of_month(year_column, "month_no")
        )
        .withColumn(
            "holiday_date", pushdown_barrier(translate("rule_kind", date_by_kind))
        )
        .filter(col("holiday_date").isNotNull())
        .drop("_first_of_month", "rule_kind", *_PARAMETERS)
    )


def expand_rules(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return one holiday per rule and year in which the rule yields a date. Invalid rules produce no rows."""
    holidays = _resolve_rule_dates(
        spread(rules, "rule_id").withColumn(
            "rule_year", explode_years(first_year, last_year)
        ),
        "rule_year",
    )
    return holidays.withColumns(
        {
            "day_of_week": day_name("holiday_date"),
            "is_weekend": is_weekend("holiday_date"),
        }
    )


def build_statutory_holidays(
    spark: SparkSession, countries: Sequence[str], first_year: int, last_year: int
) -> DataFrame:
    """Return one row per statutory holiday and year for the given countries."""
    rules = (
        {**rule, "country": country}
        for country in countries
        for rule in STATUTORY_RULES[country]
    )
    years = spark.range(first_year, last_year + 1, numPartitions=1).selectExpr(
        "int(id) as holiday_year"
    )
    return _resolve_rule_dates(
        years.select("*", inline(literal_struct_array(rules, _RULE_FIELDS))),
        "holiday_year",
    )


def count_statutory_holidays(
    country: str, first_year: int, last_year: int
) -> tuple[int, int]:
    """Return the country's (nationwide, regional) statutory holiday counts over the year range."""
    rules = STATUTORY_RULES[country]
    year_count = last_year - first_year + 1
    national_count = sum(NATIONWIDE in rule["regions"] for rule in rules)
    return national_count * year_count, (len(rules) - national_count) * year_count


def statutory_items(
    calendars: DataFrame,
    countries: Sequence[str],
    first_year: int,
    last_year: int,
    run_time: datetime,
) -> DataFrame:
    """Build statutory holiday items, at version 1, for every ``calendar_id`` in ``calendars``.

    The holidays are the same for all calendars, so they are computed once and replicated by a join.
    """
    attributes = {
        "pk": year_key("country", "holiday_year"),
        "sk": holiday_key("holiday_date", "holiday_name", "regions"),
        "data_source": lit(STATUTORY_SOURCE),
        "item_version": lit(1),
        "last_updated": lit(run_time),
    }
    spark = calendars.sparkSession
    items = with_derived_attributes(
        build_statutory_holidays(spark, countries, first_year, last_year).withColumns(
            attributes
        )
    )
    item_count = sum(
        sum(count_statutory_holidays(country, first_year, last_year))
        for country in countries
    )
    return (
        calendars.select("calendar_id")
        .distinct()
        # Repartition before the fan-out: the IDs are small enough that Spark would put them all in one task.
        .repartition(spark.sparkContext.defaultParallelism, "calendar_id")
        .withColumn("holiday_year", explode_years(first_year, last_year))
        .join(broadcast_if_small(items, item_count), "holiday_year")
    )
