"""Infer each holiday's recurrence rule from its stored dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    lit,
    max_by,
    month,
    posexplode,
    struct,
    when,
)

from daymark.functions import recurrence

SERIES_KEYS = ["calendar_id", "country", "holiday_name"]
MIN_TRAINING_YEARS = 2


def _with_candidate_rules(days: DataFrame, year: int) -> DataFrame:
    """Explode each ``_day`` into one row per matching rule, with its date in ``year``. A lower ``_kind`` is more likely."""
    day = col("_day")
    month_start = col("_first_of_month")
    weekday = F.weekday("_day") + 1
    in_last_week = month(date_add(day, 7)) != month(day)
    candidate_dates = array(
        add_months(day, (year - F.year(day)) * 12),
        recurrence.nth_weekday(
            month_start, weekday, ceil(dayofmonth(day) / 7).cast("int")
        ),
        recurrence.easter_relative(lit(year), "_from_easter"),
        when(in_last_week, recurrence.last_weekday(month_start, weekday)),
    )
    return (
        days.withColumn(
            "_first_of_month", recurrence.first_of_month(lit(year), month(day))
        )
        .withColumn(
            "_from_easter", datediff(day, recurrence.easter_sunday(F.year(day)))
        )
        .select("*", posexplode(candidate_dates).alias("_kind", "_candidate"))
        .filter(F.year("_candidate") == year)
    )


def predict_holiday_dates(store: DataFrame, year: int) -> DataFrame:
    """Predict each holiday's date in ``year`` from earlier years only, and include the stored date if there is one.

    Every earlier date votes for each rule that would have produced it: fixed date, n-th weekday,
    Easter offset, last weekday. The rule with the most votes is used, which tolerates a few wrong dates.
    If no two years agree, the prediction falls back to the latest year's month and day.
    """
    day = col("_day")
    series_window = Window.partitionBy(SERIES_KEYS)
    is_training = F.year(day) < year
    group_keys = [*SERIES_KEYS, "training_years", "actual_date"]
    return (
        store.dropna(subset=[*SERIES_KEYS, "holiday_date"])
        .groupBy(*SERIES_KEYS, F.year("holiday_date"))
        .agg(F.min("holiday_date").alias("_day"))
        .withColumns(
            {
                "training_years": count_if(is_training).over(series_window).cast("int"),
                "actual_date": F.min(when(F.year(day) == year, day)).over(
                    series_window
                ),
            }
        )
        .filter(is_training & (col("training_years") >= MIN_TRAINING_YEARS))
        .transform(_with_candidate_rules, year)
        .groupBy(*group_keys, "_kind", "_candidate")
        .agg(count("*").alias("_votes"), F.max(day).alias("_latest"))
        .groupBy(group_keys)
        .agg(
            max_by("_candidate", struct("_votes", -col("_kind"), "_latest")).alias(
                "predicted_date"
            )
        )
    )
