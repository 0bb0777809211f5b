"""Test alias discovery, confidence scoring and changed-answer notifications on hand-computed examples."""

from datetime import date
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array, col, greatest, least, lit

from daymark.operators import similarity
from daymark.plans.calendars.impact import notify_changed_answers
from daymark.plans.store.review import (
    holiday_alias_discovery,
    holiday_confidence_scoring,
)
from daymark.sources.outputs import OutputTable
from tests.support import Stopped, assert_rows, stopping_at, collect_tuples


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = Random(1)
    sets = [
        (set_id % 2, set_id, rng.sample(range(12), rng.randint(0, 10)))
        for set_id in range(150)
    ]
    scored_pairs = (
        (
            left_id,
            right_id,
            len({*left_tokens} & {*right_tokens})
            / max(len({*left_tokens, *right_tokens}), 1),
        )
        for (left_scope, left_id, left_tokens), (
            right_scope,
            right_id,
            right_tokens,
        ) in combinations(sets, 2)
        if left_scope == right_scope
    )
    sets_df = spark.createDataFrame(sets, "scope int, set_id int, pieces array<int>")
    pairs_df = similarity.find_similar_pairs(sets_df, ["scope"], threshold)
    normalized_df = pairs_df.select(
        least("left_id", "right_id"), greatest("left_id", "right_id"), "similarity"
    )
    assert_rows(normalized_df, [pair for pair in scored_pairs if pair[2] >= threshold])


def test_tokens_shared_by_all_sets_produce_no_candidate_pairs(spark):
    unique_tokens = (col("set_id") * 4 + offset for offset in range(4))
    df = (
        spark.range(5_000)
        .toDF("set_id")
        .withColumn("pieces", array(lit(-1), lit(-2), lit(-3), *unique_tokens))
    )
    assert similarity.find_candidate_pairs(
        similarity._sort_tokens_by_frequency(df, []), [], 0.5
    ).isEmpty()


def test_variants_are_proposed_as_aliases_of_more_frequent_spelling(spark, make_source):
    def holiday(name, country="AU"):
        return {"calendar_id": 1, "country": country, "holiday_name": name}

    store_rows = [
        *map(
            holiday,
            [
                "Labour Day",
                "Labour Day",
                "Labor Day",
                "Labour Days",
                "Fête",
                "Fete",
                "A",
                "a.",
                "!",
                "?",
            ],
        )
    ]
    feed_rows = [{"record_id": 1, **holiday("LABOUR_DAY")}] * 3 + [
        {"record_id": 2, **holiday("Labour day", "UK")}
    ]
    proposals_df = holiday_alias_discovery(
        spark, make_source(holiday_store=store_rows, holiday_feed=feed_rows)
    )
    expected = [
        ("LABOUR_DAY", "Labour Day", 1.0, 1, 2),
        ("Labour Days", "LABOUR_DAY", 7 / 8, 1, 1),
        ("Labour Days", "Labour Day", 7 / 8, 1, 2),
        ("a.", "A", 1.0, 1, 1),
    ]
    assert_rows(proposals_df.drop("calendar_id", "country"), expected)


def test_confidence_scoring_counts_each_source_once_and_suggests_majority_date(
    spark, make_source
):
    holiday = {"calendar_id": 1, "country": "AU", "holiday_name": "Show Day"}
    dates = {
        "agreed": date(2025, 5, 2),
        "doubted": date(2025, 5, 1),
        "unheard": date(1999, 5, 2),
    }
    items = [
        {**holiday, "pk": "any", "sk": sk, "holiday_date": day}
        for sk, day in dates.items()
    ]
    feed_rows = [
        {**holiday, "holiday_name": "SHOW_DAY", "date_text": text}
        for text in ("2025-05-01", "2025-05-01", "2025-5-2")
    ]
    rule = {**holiday, "rule_kind": "fixed", "month_no": 5, "day_no": 2}
    body = "Date,Name\n02/05/2025,Show Day\n30/04/2025,Show Day"
    csv_file = {
        "calendar_id": 1,
        "file_kind": "state_csv",
        "source_label": "NSW",
        "http_status": 200,
        "body": body,
    }
    source = make_source(
        holiday_store=items,
        holiday_feed=feed_rows,
        holiday_rules=[rule],
        source_files=[csv_file],
    )
    scores_df = holiday_confidence_scoring(spark, source).select(
        "sk", "confirming", "disputing", "confidence", "suggested_date"
    )
    assert_rows(
        scores_df,
        [
            ("agreed", 2, 1, 2 / 3, None),
            ("doubted", 1, 2, 1 / 3, dates["agreed"]),
            ("unheard", 0, 0, None, None),
        ],
    )


def test_moved_holiday_notifies_only_affected_users_exactly_once(
    spark, make_table, output
):
    def make_store(day):
        return make_table(
            "holiday_store",
            [
                {
                    "calendar_id": 1,
                    "pk": "COUNTRY#AU#2025",
                    "holiday_date": date(2025, 3, day),
                }
            ],
        )

    # The holiday moves from Tuesday the 4th to Thursday the 6th.
    requests = [
        (7, "2025-03-03", "1"),
        (7, "2025-03-07", "-1"),
        (8, "2025-03-03", "5"),
        (9, "2025-03-03", "2"),
        (9, "bad", "1"),
    ]
    common_fields = {"request_kind": "add_days", "calendar_id": 1, "country": "AU"}
    columns = ("user_id", "start_text", "days_text")
    rows = [
        {**common_fields, "request_id": i, **dict(zip(columns, request))}
        for i, request in enumerate(requests)
    ]
    tables = make_table("api_requests", rows), make_store(4), make_store(6)
    with stopping_at("answer_notices", after_writing=True), pytest.raises(Stopped):
        notify_changed_answers(spark, output, *tables)
    tuesday, wednesday, thursday = (date(2025, 3, day) for day in (4, 5, 6))
    expected = [
        (0, 7, 1, wednesday, tuesday, -1, tuesday),
        (1, 7, 1, thursday, wednesday, -1, thursday),
        (3, 9, 1, thursday, wednesday, -1, tuesday),
    ]
    assert_rows(notify_changed_answers(spark, output, *tables), expected)
    assert collect_tuples(
        OutputTable(spark, f"{output}/answer_notices").log(),
        "user_id",
        "changed_answers",
    ) == [(7, 2), (9, 1)]
