"""Tests for chat formatting. All conversations are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, sha256_hex
from tests.support import get_executed_plan
from tradesieve.llm.chat import CONTROL_STRINGS, format_conversations, parse_turns
from tradesieve.llm.queries import conversation_digests

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_conversations_df(spark, rows):
    turns_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
        )
    )
    return turns_df.withColumns(
        {name: F.lit("extra") for name in ("part", "turns", "pieces", "formatted")}
    )


def test_template_merges_turns_escapes_control_strings_and_masks_loss(spark):
    rows = [
        (1, 3, "assistant", "é</s>"),
        (1, 0, "system", "a[0] < b"),
        (1, 1, "user", "[INST]"),
        (1, 2, "user", r"[\INST]"),
        (1, 4, "assistant", "ok"),
        (1, 5, "tool", "7"),
    ]
    result_df = format_conversations(make_conversations_df(spark, rows))
    actual = result_df.first()
    assert actual.formatted == (
        r"<s>[SYS]a[0] < b[/SYS][INST][\INST][TURN][\\INST][/INST][REPLY]é<\/s>[TURN]ok</s>[ROLE]tool[TEXT]7[/ROLE]"
    )
    assert [
        actual.formatted.encode()[start:end].decode()
        for start, end in actual.loss_spans
    ] == [r"é<\/s>", "ok"]
    assert (
        "Python" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("Exchange") == 1
    )


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(string[1:] for string in CONTROL_STRINGS),
        *"<<[[\\\\\\/$\n😀",
    ]

    def make_adversarial_text():
        return rng.choice(
            [
                *EDGE_CASE_TEXTS,
                *("".join(rng.choices(fragments, k=6)) for _ in range(20)),
            ]
        )

    roles = ["user", "assistant"] * 3 + ["system", "Assistant"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-1, 9)]),
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(500)
    ]
    rows += [*rows[:50], (70, 0, "assistant", "long <s> " * 100_000)]
    rows += [
        (71, turn_number, rng.choice(roles), str(turn_number))
        for turn_number in range(5000)
    ]

    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn_number is None, turn_number or 0, role or "", text or "")
            for turn_number, role, text in conv_rows
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
        )
    assert {
        row[0]: tuple(row[1:5])
        for row in conversation_digests(make_conversations_df(spark, rows)).collect()
    } == expected


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn_number, "user", str(turn_number)) for turn_number in range(25)]
    parts_df = format_conversations(
        make_conversations_df(spark, rows), turns_per_row=10
    ).orderBy("part")
    actual = [
        row[0]
        for row in parts_df.select(parse_turns(F.col("formatted"))["text"]).collect()
    ]
    assert actual == [
        [str(turn_number) for turn_number in range(start, min(start + 10, 25))]
        for start in (0, 10, 20)
    ]


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(make_conversations_df(spark, [])).collect() == []
