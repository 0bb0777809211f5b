"""Example-based tests of the rules for consolidating, merging and scoring holidays."""

from datetime import date

import pytest
from pyspark.sql.functions import get, lit

from daymark.functions.text import join_with_commas
from daymark.operators.holidays import (
    cleanup,
    deduplication,
    government,
    quality,
    unified,
)
from daymark.operators.holidays.items import ITEM_KEY
from daymark.plans.runs import REPORTING_TIME
from daymark.vocabulary import NATIONAL_HOLIDAYS, STATES
from tests.support import assert_rows, collect_tuples

DAY = date(2025, 4, 25)
FIVE, SIX = sorted(STATES)[:5], sorted(STATES)[:6]

# One test case per calendar: the holiday name and the region of each duplicate record.
DUPLICATE_CASES = [
    ("Anzac Day", sorted(STATES)),
    ("Anzac Day", FIVE),
    ("Anzac Day", ["ALL", "NSW"]),
    ("Local Day", SIX),
    ("Queen's Birthday", SIX),
]


def _make_item(calendar_id, name, regions, **attributes):
    return {
        "calendar_id": calendar_id,
        "pk": "COUNTRY#AU#2025",
        "sk": f"HOLIDAY#{DAY}#{name.replace(' ', '_')}#{'_'.join(sorted(regions))}",
        "holiday_date": DAY,
        "holiday_name": name,
        "holiday_type": "public",
        "country": "AU",
        "is_fixed": True,
        "regions": regions,
        **attributes,
    }


@pytest.fixture
def copies(make_table):
    items = [
        _make_item(case_id, name, [region])
        for case_id, (name, regions) in enumerate(DUPLICATE_CASES)
        for region in regions
    ]
    return make_table("holiday_store", items)


def _regions_by_case(items_df):
    rows = collect_tuples(items_df.select("calendar_id", join_with_commas("regions")))
    return [
        [regions for calendar_id, regions in rows if calendar_id == case_id]
        for case_id in range(len(DUPLICATE_CASES))
    ]


def test_feed_consolidation_marks_listed_holidays_national_with_at_least_six_states(
    copies,
):
    lines_df = copies.withColumn("region_code", get("regions", 0))
    expected = [["ALL"], [",".join(FIVE)], ["ALL,NSW"], [",".join(SIX)]]
    assert _regions_by_case(unified.consolidate_lines(lines_df)) == [*expected, ["ALL"]]
    assert _regions_by_case(unified.consolidate_lines(lines_df, NATIONAL_HOLIDAYS)) == [
        *expected,
        [",".join(SIX)],
    ]


def test_deduplication_marks_any_holiday_national_with_at_least_six_states_or_nationwide_record(
    copies,
):
    merged_df = deduplication.build_merge_edits(
        copies, deduplication.plan_merges(copies, "run")
    ).applied_to(copies, ITEM_KEY)
    assert _regions_by_case(merged_df) == [
        ["ALL"],
        [",".join(FIVE)],
        ["ALL"],
        ["ALL"],
        ["ALL"],
    ]


def test_cleanup_consolidates_only_national_holidays_with_at_least_six_regions(copies):
    cleaned_df = cleanup.clean(
        copies,
        cleanup.plan_national_consolidation(copies, REPORTING_TIME),
        REPORTING_TIME,
    )
    assert _regions_by_case(cleaned_df) == [["ALL"], FIVE, ["ALL", "NSW"], SIX, SIX]


def test_last_state_row_takes_precedence_over_national_row(spark):
    df = spark.createDataFrame(
        [
            ("state_csv", 1, "Anzac Day"),
            ("state_csv", 2, "anzac_day"),
            ("national_csv", 3, "ANZAC Day"),
        ],
        ["file_kind", "file_id", "holiday_name"],
    ).withColumns(
        {"calendar_id": lit(1), "holiday_date": lit(DAY), "record_no": lit(1)}
    )
    assert collect_tuples(government.prefer_state_rows(df), "file_id") == [(2,)]


def test_versioned_merge_assigns_outcomes_and_versions(make_table):
    cases = [
        (_make_item(0, "Show Day", ["ACT", "NT"]), ("unchanged", None)),
        (
            _make_item(
                1, "Show Day", ["ACT", "NT"], holiday_type="bank", item_version=3
            ),
            ("updated", 4),
        ),
        (_make_item(2, "Show Day", ["NT", "ACT"], item_version=1), ("updated", 2)),
        (
            _make_item(3, "Show Day", ["ACT", "NT"], holiday_type="bank"),
            ("conflict", None),
        ),
        (_make_item(4, "Show_Day", ["ACT", "NT"], item_version=1), ("conflict", None)),
        (_make_item(5, "Show Day", ["ACT"]), ("new", 1)),
    ]
    store_df = make_table("holiday_store", [stored_item for stored_item, _ in cases])
    feed_columns = {"holiday_name": lit("Show Day"), "regions": lit(["ACT", "NT"])}
    items_df = unified.build_unified_items(
        store_df.select("calendar_id", "holiday_date").withColumns(feed_columns),
        "run",
        REPORTING_TIME,
    )
    merge_plan_df = unified.plan_versioned_merge(items_df, store_df).select(
        "calendar_id", "outcome", "item_version"
    )
    assert_rows(
        merge_plan_df,
        [(case_id, *expected) for case_id, (_, expected) in enumerate(cases)],
    )


def test_quality_score_is_92_for_90_percent_completeness_and_80_percent_uniqueness(
    make_table,
):
    days = [date(2025, 1, day) for day in (1, 1, 1, 2, 3, 4, 5, 6, 7, 8)]
    items = [
        _make_item(1, "Day" * index, ["ALL"], holiday_date=day)
        for index, day in enumerate(days)
    ]
    scores_df = quality.score_dimensions(make_table("holiday_store", items))
    assert_rows(scores_df, [(1, 10, 90.0, 80.0, 100.0, 100.0, 95.0, 92, "REVIEW")])


def test_weighted_score_excludes_null_dimensions(spark):
    scores = {
        "completeness": lit(90),
        "uniqueness": lit(None).cast("int"),
        "timeliness": lit(100),
    }
    assert_rows(
        spark.range(1).select(quality.weighted_score(scores, records=lit(1))), [(93,)]
    )


def test_unified_score_of_exactly_95_is_approved(make_table):
    items = [_make_item(1, "Anzac Day", ["ALL", state]) for state in STATES[:7]] + [
        _make_item(1, "Anzac Day", ["NT"])
    ]
    assert_rows(
        quality.score_consolidation(make_table("holiday_store", items)),
        [(1, 8, 100.0, 87.5, 95.0, "APPROVE")],
    )
