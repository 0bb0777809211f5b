"""Test chat formatting, checking snapshot deduplication against a pairwise comparison. All turns are synthetic."""

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from daymark.llm.chat import ChatTemplate, format_conversations
from daymark.llm.reports import formatted_conversations
from tests.llm.corpus import CLASHING_COLUMNS, get_physical_plan
from tests.support import assert_rows, collect_dicts, read_input_rows, collect_tuples


def _make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def _format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def _reassemble_texts(parts_df):
    texts = defaultdict(str)
    for *conversation_key, _part, text in collect_tuples(
        parts_df, "conv_id", "n_turns", "n_copies", "part", "text"
    ):
        texts[tuple(conversation_key)] += text
    return texts


@pytest.mark.parametrize("turns_per_part", [3, 1_024])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    random, rows, conversations = Random(1), [], {}
    for conv_id in range(150):
        conversations[conv_id] = [
            (("user", "assistant")[n % 2], random.choice("aab"))
            for n in range(random.randint(1, 7))
        ]
        turn_numbers = sorted(random.sample(range(-5, 12), len(conversations[conv_id])))
        rows += [
            (conv_id, number, *turn)
            for number, turn in zip(turn_numbers, conversations[conv_id])
        ]
    expected = {}
    for turns in conversations.values():
        matching_ids = [
            conv_id for conv_id, other in conversations.items() if other == turns
        ]
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations.values()
        ):
            expected[matching_ids[0], len(turns), len(matching_ids)] = _format_chatml(
                turns
            )
    assert 10 < len(expected) < 75
    assert (
        _reassemble_texts(
            format_conversations(
                _make_turns_df(spark, rows + rows[::3]), turns_per_part=turns_per_part
            )
        )
        == expected
    )


def test_deduplication_distinguishes_order_roles_and_turn_boundaries(spark):
    conversations = [
        ["u:a", "u:b"],
        ["u:b", "u:a"],
        ["u:ab"],
        ["ua:b"],
        ["v:a"],
        ["u:c", "u:c"],
        ["u:d", "u:d"],
    ]
    rows = [
        (conv_id, n, *turn.split(":"))
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    assert format_conversations(_make_turns_df(spark, rows)).count() == len(
        conversations
    )


def test_training_spans_cover_assistant_responses(spark):
    rows = [
        (1, 0, "user", "🙂?"),
        (1, 1, "bot", "Yes 🙂"),
        (1, 2, "user", "Say </s>"),
        (1, 3, "bot", ""),
    ]
    template = ChatTemplate(
        before_role="[",
        after_role="] ",
        end_of_turn="</s>",
        after_turn="",
        learnt_role="bot",
    )
    (row,) = collect_dicts(format_conversations(_make_turns_df(spark, rows), template))
    assert (
        row["text"] == "[user] 🙂?</s>[bot] Yes 🙂</s>[user] Say </s></s>[bot] </s>"
        and row["has_markers"]
    )
    assert [
        row["text"][span["start"] : span["end"]] for span in row["learnt_spans"]
    ] == ["Yes 🙂</s>", "</s>"]


def test_handles_nulls_and_long_texts(spark):
    long_text = "long " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 2, "user", long_text),
        (None, 0, "user", "stray"),
    ]
    expected = _format_chatml([("user", long_text), ("unknown", ""), ("user", "last")])
    assert_rows(
        format_conversations(_make_turns_df(spark, rows)),
        [(1, 0, 3, 1, expected, [], False)],
    )


def test_rows_with_same_turn_number_are_preserved_in_bounded_parts(spark):
    rows = [
        (conv_id, 0, "user", f"version {n}") for conv_id in (1, 2) for n in range(200)
    ] + [(2, 1, "assistant", "done")]
    parts_df = format_conversations(_make_turns_df(spark, rows), turns_per_part=10)
    texts = [
        text
        for _conv_id, _part, text in collect_tuples(parts_df, "conv_id", "part", "text")
    ]
    assert sorted(re.findall(r"version (\d+)", "".join(texts))) == sorted(
        map(str, range(200))
    )
    assert (
        texts[-1].endswith("done<|im_end|>\n")
        and max(text.count("<|im_start|>") for text in texts) <= 25
    )


@pytest.mark.parametrize(
    ("turns_per_part", "sizes"), [(1_024, [600]), (250, [250, 250, 100])]
)
def test_part_sizes_ignore_turn_number_gaps_and_duplicate_rows(
    spark, turns_per_part, sizes
):
    rows = [(1, 10 * number, "user", str(number)) for number in range(600)]
    parts = collect_tuples(
        format_conversations(
            _make_turns_df(spark, rows * 2), turns_per_part=turns_per_part
        ),
        "part",
        "text",
    )
    assert [text.count("<|im_start|>") for _part, text in parts] == sizes
    assert "".join(text for _part, text in parts) == _format_chatml(
        row[2:] for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(_make_turns_df(spark, [])).isEmpty()


def test_report_formats_sample_conversations_without_python_udfs(spark, sample):
    conversations = defaultdict(list)
    for row in sorted(
        read_input_rows(sample, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    report_df = formatted_conversations(spark, sample)
    assert _reassemble_texts(report_df) == {
        (conv_id, len(turns), 1): _format_chatml(turns)
        for conv_id, turns in conversations.items()
    }
    assert not re.search("Python|Arrow", get_physical_plan(report_df))
