"""Data quality reports for calendar editors: likely name aliases, and dates that conflict with other sources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daymark.operators.holidays import aliases, confidence
from daymark.operators.holidays.feed import check_records
from daymark.operators.holidays.items import STORE
from daymark.plans.calendars.derived import rule_calendar_expand
from daymark.plans.runs import REPORTING_TIME
from daymark.sources import csv_feeds, json_feeds
from daymark.sources.tables import read_table
from daymark.vocabulary import FEDERAL_COUNTRY


def holiday_alias_discovery(
    spark: SparkSession, source: str, threshold: float = aliases.ALIAS_SIMILARITY
) -> DataFrame:
    """Find spelling variants in stored and feed holiday names, and propose each as an alias of the more common one."""
    name_counts = aliases.count_name_usage(
        read_table(spark, source, STORE), read_table(spark, source, "holiday_feed")
    )
    return aliases.propose_aliases(name_counts, threshold)


def holiday_confidence_scoring(
    spark: SparkSession, source: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Score the confidence in each stored holiday's date, and suggest a correction where most sources disagree.

    The five reference sources are the holiday feed, the JSON documents, the national and state CSV files, and the
    calendar's own rules.
    """
    files = read_table(spark, source, "source_files")
    feed_dfs = (
        read_table(spark, source, "holiday_feed"),
        json_feeds.filter_json_objects(json_feeds.read_holiday_records(files)),
    )
    official_dfs = (
        csv_feeds.read_national_records(files),
        csv_feeds.read_state_records(files),
    )
    reference_dfs = [
        *map(check_records, feed_dfs),
        *(
            csv_feeds.filter_valid_holidays(df).withColumn(
                "country", lit(FEDERAL_COUNTRY)
            )
            for df in official_dfs
        ),
        rule_calendar_expand(spark, source, as_of),
    ]
    return confidence.score_confidence(read_table(spark, source, STORE), reference_dfs)
