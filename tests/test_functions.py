"""Tests for column expressions, using Python libraries as reference implementations."""

import csv
import io
import json
from datetime import date, timedelta
from random import Random

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col, lit, to_json, transform

from daymark.functions import (
    csv_text,
    dates,
    instants,
    json_text,
    keys,
    places,
    recurrence,
    text,
    workdays,
)
from daymark.functions.columns import divide_half_up
from tests.support import at, collect_dicts

VALUE = "value"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in values], f"{VALUE} {data_type}"
        )
        return [
            row["result"]
            for row in collect_dicts(input_df.select(expression.alias("result")))
        ]

    return evaluate_expression


def test_easter_sunday_matches_dateutil_for_gregorian_years_through_4099(evaluate):
    years = range(1583, 4100)
    assert evaluate(recurrence.easter_sunday(col(VALUE)), years, "int") == [
        easter(year) for year in years
    ]


def test_parse_date_requires_exact_format_match(evaluate):
    formats = (dates.DAY_FIRST_SLASHES, dates.ISO, dates.COMPACT)
    valid = ["29/2/2024", "2024-02-29", "20240229"]
    invalid = [
        "29/2/2025",
        "2024-2-29",
        "2024-02-29\n",
        " 20240229",
        "0000-01-01",
        "２０２４-02-29",
        "",
        None,
    ]
    assert evaluate(dates.parse_date(VALUE, formats), valid + invalid) == [
        date(2024, 2, 29)
    ] * len(valid) + [None] * len(invalid)


def test_numeric_parsing_is_strict(evaluate):
    assert evaluate(
        text.parse_integer(VALUE), ["+007", "-1", "1.0", " 1", "9" * 20]
    ) == [7, -1, None, None, None]
    assert evaluate(text.parse_double(VALUE), ["5.", ".5e1", "1f", "NaN", "1e999"]) == [
        5.0,
        5.0,
        None,
        None,
        None,
    ]


def test_divide_half_up_rounds_ties_up(evaluate):
    assert evaluate(
        divide_half_up(col(VALUE), lit(200)), [19_499, 19_500, 0], "bigint"
    ) == [97, 98, 0]


def test_timestamps_are_formatted_in_utc_despite_session_dst_transition(evaluate):
    timestamps = [at("2025-09-28 03:00:00.089999"), at("1969-12-31 23:59:59.999999")]
    expected = ["2025-09-28T03:00:00.089Z", "1969-12-31T23:59:59.999Z"]
    assert (
        evaluate(instants.format_iso_millis(VALUE), timestamps, "timestamp") == expected
    )
    assert evaluate(instants.to_utc_date(VALUE), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_csv_round_trips_arbitrary_field_values(evaluate):
    rng = Random(1)

    def make_field():
        return "".join(
            rng.choices(['"', ",", "\n", "\r\n", " ", "a", "é"], k=rng.randint(0, 4))
        )

    def to_csv(table):
        buffer = io.StringIO(newline="")
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"])
        ).writerows(table)
        return rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()

    tables = [
        [
            [make_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randint(0, 5))
        ]
        for _ in range(300)
    ]
    tables.append([['"' * 50_000, "x" * 50_000], ["y"] * 20_000])
    records = csv_text.csv_records(VALUE)
    parsed = transform(
        records,
        lambda record: transform(csv_text.split_csv_record(record), csv_text.unquoted),
    )
    assert evaluate(parsed, map(to_csv, tables)) == tables


def test_unclosed_csv_quote_does_not_corrupt_later_records(evaluate):
    assert evaluate(csv_text.csv_records(VALUE), ['a,"b\nc,d\n']) == [['a,"b', "c,d"]]


@pytest.mark.parametrize("allowed", [None, "false", "true"])
def test_json_parsing_validates_whole_document_regardless_of_duplicate_key_config(
    spark, settings, allowed
):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    settings({config_key: allowed} if allowed else {})
    valid = ["[1]", ' {"a":1,"a":2}\n', '"x"', '[{"b":{"a":"x","a":[null,1.5]}}]']
    invalid = [
        "[1] x",
        "[1]]",
        "[1],2",
        "[1],2]",
        "[1,]",
        "[NaN]",
        "['a']",
        "[1",
        "",
        None,
    ]
    invalid += [
        f'{{"a":1,"a":{suffix}'
        for suffix in ("2", "2}]", "'x'}", "NaN}", "01}", '"\t"}', '"\\x"}', '"\\u12"}')
    ]
    input_df = spark.createDataFrame(
        list(enumerate(valid + invalid)), "place int, text string"
    )
    parsed_df = json_text.with_parsed_json(input_df, "text", "json").select(
        "place", to_json("json")
    )
    assert spark.conf.get(config_key, None) == allowed
    results = [value for _index, value in sorted(parsed_df.collect())]
    assert [json.loads(value) for value in results[: len(valid)]] == [
        json.loads(value) for value in valid
    ]
    assert results[len(valid) :] == [None] * len(invalid)


def test_count_non_uppercase_uses_full_unicode_case_mapping(evaluate):
    assert evaluate(
        places.count_non_uppercase(VALUE), [["SÜß", "SÜD", None], None], "array<string>"
    ) == [1, 0]


def test_country_from_key_requires_matching_year(evaluate):
    partition_keys = ["COUNTRY#AU#2025", "COUNTRY#A#B#2025"]
    partition_keys += [
        "COUNTRY#AU#2024",
        "COUNTRY#2025",
        "COUNTRY#AU",
        "country#AU#2025",
    ]
    assert evaluate(
        keys.country_from_key(VALUE, lit(date(2025, 1, 1))), partition_keys
    ) == ["AU", "A#B", *[None] * 4]


@pytest.mark.parametrize("week", [workdays.WEEKDAYS_PER_WEEK, workdays.DAYS_PER_WEEK])
def test_position_round_trip_returns_latest_workday_on_or_before_date(evaluate, week):
    days = [date(1969, 12, 1) + timedelta(offset) for offset in range(60)]
    expected = [day - timedelta(max(0, day.weekday() - week + 1)) for day in days]
    assert (
        evaluate(
            workdays.position_to_date(workdays.date_to_position(VALUE, week), week),
            days,
            "date",
        )
        == expected
    )
