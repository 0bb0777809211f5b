"""Notify users whose business-day results are invalidated by a change to the holiday table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from daymark.operators.calendars.business_days import changed_answers
from daymark.operators.holidays.items import STORE
from daymark.operators.requests import validate_add_requests
from daymark.plans.feeds.weekly import upsert_feed
from daymark.plans.runs import REPORTING_TIME, Run, YearRange
from daymark.sources import filesystem


def _notify(
    run: Run, requests: DataFrame, old_holidays: DataFrame, new_holidays: DataFrame
) -> DataFrame:
    valid_requests = validate_add_requests(requests, "user_id").filter(
        isnull("error_code")
    )
    changed_results = run.record(
        "changed_answers", changed_answers(valid_requests, old_holidays, new_holidays)
    )
    run.record(
        "answer_notices",
        changed_results.groupBy("user_id").agg(count("*").alias("changed_answers")),
    )
    return changed_results


def notify_changed_answers(
    spark: SparkSession,
    output: str,
    requests: DataFrame,
    old_holidays: DataFrame,
    new_holidays: DataFrame,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Find the add-business-days requests whose end date differs between two snapshots of the holiday table.

    The results are appended to ``changed_answers`` and returned. Each affected user gets one row in ``answer_notices``.
    The call is idempotent for the same input rows and run time.
    """
    input_digests = [
        filesystem.content_digest(df) for df in (requests, old_holidays, new_holidays)
    ]
    run = Run.start(
        spark, "change_impact", output, output, run_time, input_digests, reads=[]
    )
    return _notify(run, requests, old_holidays, new_holidays)


def holiday_change_impact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    years: YearRange | None = None,
) -> DataFrame:
    """Upsert the holiday feed into ``holiday_store``, and notify users whose business-day results change.

    Returns the ``changed_answers`` rows, each with the first date that caused the difference. Notifications are
    written to ``answer_notices``.
    """
    tables = ["api_requests", "holiday_feed", STORE]
    run = Run.start(
        spark, "holiday_change_impact", source, output, run_time, years, reads=tables
    )
    _, new_holidays = upsert_feed(run, years)
    return _notify(run, run.read("api_requests"), run.current(STORE), new_holidays)
