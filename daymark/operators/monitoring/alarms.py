"""Alarm evaluation over metric series. Empty periods are handled arithmetically, without gap filling."""

from collections.abc import Callable, Mapping, Sequence
from operator import ge, lt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from daymark.functions.columns import (
    bit_mask,
    null_to_false,
    alias_columns,
    null_to_zero,
    percentage,
    translate,
)
from daymark.functions.instants import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    period_number,
    start_of_period,
)
from daymark.operators.monitoring.metrics import filter_finite_samples
from daymark.operators.ordering import cumulative_window, with_trailing_sum


class AlarmRule(NamedTuple):
    """An alarm that is raised when ``compare(statistic, threshold)`` holds for ``periods`` consecutive periods."""

    statistic: Callable[[str], Column]
    period_seconds: int
    compare: Callable[[Column, float], Column]
    threshold: float
    periods: int
    silence_breaches: bool = False


# Alarm rules by metric. Missing data is normal for counters, but is a breach for scores, which should arrive regularly.
ALARM_RULES = {
    "5XXError": AlarmRule(F.sum, FIVE_MINUTES, ge, 10, periods=2),
    "Errors": AlarmRule(F.sum, FIVE_MINUTES, ge, 5, periods=2),
    "ETLErrors": AlarmRule(F.sum, FIVE_MINUTES, ge, 5, periods=2),
    "Throttles": AlarmRule(F.sum, FIVE_MINUTES, ge, 1, periods=1),
    "DuplicatesPrevented": AlarmRule(F.sum, HOUR, ge, 100, periods=1),
    "SuccessPercent": AlarmRule(
        avg, FIVE_MINUTES, lt, 90, periods=2, silence_breaches=True
    ),
    "HolidayDataQualityScore": AlarmRule(
        avg, HOUR, lt, 95, periods=1, silence_breaches=True
    ),
    "completeness": AlarmRule(avg, DAY, lt, 95, periods=1, silence_breaches=True),
}

# Alarm rules for government fetches: any failed run, or a duration within a minute of the 15-minute limit.
FETCH_ALARM_RULES = {
    "FetchFailures": AlarmRule(F.sum, FIVE_MINUTES, ge, 1, periods=1),
    "FetchSeconds": AlarmRule(avg, FIVE_MINUTES, ge, 840, periods=1),
}

# Cache counter metrics, and the hit rate alarm's threshold (in percent) and evaluation periods.
CACHE_METRICS = {"hits": "ItemCacheHits", "misses": "ItemCacheMisses"}
MIN_HIT_RATE = 80
HIT_RATE_PERIODS = 3


def with_sustained_breach(
    df: DataFrame, series_keys: Sequence[str], required_periods: int
) -> DataFrame:
    """Add ``in_alarm``: whether the ``required_periods`` consecutive periods ending at this ``period`` all breach."""
    breach_counts = with_trailing_sum(
        df,
        series_keys,
        "period",
        required_periods,
        col("breaching").cast("int"),
        "_breaches",
    )
    return breach_counts.withColumn(
        "in_alarm", col("_breaches") == required_periods
    ).drop("_breaches")


def find_state_changes(
    counts: DataFrame, series_keys: Sequence[str], threshold: int, required_periods: int
) -> DataFrame:
    """Return the periods at whose end an alarm on ``count`` is raised or cleared, each with its ``new_state``.

    A breaching period sets one bit in its own history bitmask and in those of the next ``required_periods`` periods.
    The alarm is raised when all but the oldest bit are set, and cleared when all but the newest are.
    """
    age, count = col("_age"), col("count")
    alarm_mask = (1 << required_periods) - 1
    return (
        counts.withColumn("_age", explode(sequence(lit(0), lit(required_periods))))
        .groupBy(*series_keys, (col("period") + age).alias("period"))
        .agg(
            null_to_zero(F.sum(when(age == 0, count))).alias("count"),
            bit_or(when(count >= threshold, bit_mask(age))).alias("_history"),
        )
        .withColumn(
            "new_state",
            translate("_history", {alarm_mask: "ALARM", alarm_mask << 1: "OK"}),
        )
        .filter(col("new_state").isNotNull())
        .drop("_history")
    )


def compute_hit_rates(
    samples: DataFrame,
    min_hit_rate: float = MIN_HIT_RATE,
    required_periods: int = HIT_RATE_PERIODS,
) -> DataFrame:
    """Compute each cache's hit rate per five-minute period and flag sustained drops below ``min_hit_rate``."""
    name = col("metric_name")
    value = col("metric_value")
    hit_rates = (
        filter_finite_samples(samples)
        .filter(name.isin(*CACHE_METRICS.values()))
        .groupBy("resource_id", period_number("ts", FIVE_MINUTES).alias("period"))
        .agg(
            *alias_columns(
                {
                    alias: null_to_zero(F.sum(when(name == metric, value)))
                    for alias, metric in CACHE_METRICS.items()
                }
            )
        )
        .withColumn("hit_rate", percentage("hits", col("hits") + col("misses")))
        .withColumn("breaching", null_to_false(col("hit_rate") < min_hit_rate))
    )
    period_start = start_of_period(col("period"), FIVE_MINUTES).alias("period_start")
    alarm_states = with_sustained_breach(hit_rates, ["resource_id"], required_periods)
    return alarm_states.select(
        "resource_id", period_start, *CACHE_METRICS, "hit_rate", "breaching", "in_alarm"
    )


def find_alarm_episodes(
    samples: DataFrame, rules: Mapping[str, AlarmRule] = ALARM_RULES
) -> DataFrame:
    """Find each run of consecutive breaching periods that is long enough to raise its metric's alarm.

    A series is evaluated from its first sample to its last, using one row per non-empty period. Each
    row yields up to two breach intervals: its own period, and the gap before the next non-empty one.
    """

    def get_rule_value(getter: Callable[[AlarmRule], object]) -> Column:
        return translate(
            "metric_name", {metric: getter(rule) for metric, rule in rules.items()}
        )

    def build_interval(
        condition: Column, start: Column, length: Column, is_empty: bool
    ) -> Column:
        fields = {"start": start, "length": length, "empty": length * int(is_empty)}
        return when(condition & (length > 0), struct(*alias_columns(fields)))

    series_keys = ["resource_id", "metric_name"]
    period = col("period")
    period_seconds = get_rule_value(lambda rule: rule.period_seconds)
    required_periods = get_rule_value(lambda rule: rule.periods)
    is_breaching = get_rule_value(
        lambda rule: rule.compare(rule.statistic("metric_value"), rule.threshold)
    )
    intervals = array(
        build_interval(col("breaching"), period, lit(1).cast("bigint"), is_empty=False),
        build_interval(
            get_rule_value(lambda rule: rule.silence_breaches),
            period + 1,
            col("next") - period - 1,
            is_empty=True,
        ),
    )
    # Gaps and islands: adjacent intervals have the same number of non-breaching periods before them.
    episode_id = (
        col("start")
        + col("length")
        - F.sum("length").over(cumulative_window(series_keys, "start"))
    )
    start = col("start")
    boundaries = {
        "breach_start": start,
        "alarm_at": start + required_periods,
        "breach_end": start + col("periods"),
    }
    return (
        filter_finite_samples(samples)
        .filter(col("metric_name").isin(*rules))
        .groupBy(*series_keys, period_number("ts", period_seconds).alias("period"))
        .agg(is_breaching.alias("breaching"))
        .withColumn(
            "next", lead(period).over(Window.partitionBy(series_keys).orderBy(period))
        )
        .select(*series_keys, inline(intervals))
        .filter(start.isNotNull())
        .withColumn("episode", episode_id)
        .groupBy(*series_keys, "episode")
        .agg(
            F.min(start).alias("start"),
            F.sum("length").alias("periods"),
            F.sum("empty").alias("empty_periods"),
        )
        .filter(col("periods") >= required_periods)
        .withColumns(
            {
                name: start_of_period(boundary, period_seconds)
                for name, boundary in boundaries.items()
            }
        )
        .select(*series_keys, *boundaries, "periods", "empty_periods")
    )
