"""All conversations in these tests are synthetic."""

import json
import random

import pytest

from basketweave.llm.chat_layouts import (
    Layout,
    Turn,
    TurnList,
    with_json_record,
    normalize_turns,
    collect_turns_in_parts,
    collect_turns,
)
from basketweave.llm.chat_template import ChatTemplate, format_turns
from basketweave.llm.queries import chat_digests
from basketweave.sources.tables import create_literal_df
from tests.llm.corpora import collect_by_id, untouched, add_conflicting_columns

TURN_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
CHAT_SCHEMA = "conv_id LONG, turns ARRAY<STRUCT<role: STRING, text: STRING>>"
SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]


def pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def convert_and_collect(spark, records, **options):
    raw_records = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = create_literal_df(
        spark, list(enumerate(raw_records)), "conv_id LONG, record STRING"
    )
    rows_by_id = collect_by_id(
        normalize_turns(add_conflicting_columns(df), **options), "conv_id"
    )
    assert all(untouched(row, replaced=["fingerprint"]) for row in rows_by_id.values())
    return [rows_by_id[i] for i in range(len(records))]


def test_normalizes_layouts_to_common_turn_schema(spark):
    def make_message(role, content):
        return {"role": role, "content": content}

    speakers = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    parts = [
        make_message("user", [{"type": "text", "text": "Q"}]),
        make_message("assistant", "A"),
    ]
    cases = [
        (
            {"messages": [make_message(*turn) for turn in SAMPLE_TURNS], "prompt": "x"},
            "messages",
            SAMPLE_TURNS,
        ),
        ({"messages": parts}, "message_parts", SAMPLE_TURNS),
        (
            {"conversations": speakers, "meta": {"tags": [{"a": 1}]}},
            "speakers",
            SAMPLE_TURNS,
        ),
        ({"prompt": "Q", "completion": "A"}, "prompt_completion", SAMPLE_TURNS),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction_output",
            SAMPLE_TURNS,
        ),
        (
            {"system": "S", "instruction": "Q", "input": "I", "output": None},
            "instruction_output",
            [("system", "S"), ("user", "Q\n\nI"), ("assistant", "")],
        ),
        ({"messages": [make_message(None, None)]}, "messages", [("", "")]),
        ({"prompt": "Q"}, None, None),
        ({"messages[].role": "user", "messages[].content": "Q"}, None, None),
        ("{broken", None, None),
        ("", None, None),
        (None, None, None),
    ]
    rows = convert_and_collect(spark, [record for record, *_ in cases])
    assert [(row["layout"], pairs(row["turns"])) for row in rows] == [
        case[1:] for case in cases
    ]


def test_fingerprint_depends_only_on_field_paths(spark):
    records = [{"a": [{"b": 1}], "c": 2}, {"c": None, "a": [{}, {"b": "x"}]}]
    records.append({"a": {"b": 1}, "c": 2})
    first, second, third = (
        row["fingerprint"] for row in convert_and_collect(spark, records)
    )
    assert first == second != third


def test_custom_layout_supports_nested_fields(spark):
    layout = Layout(
        "ticket", [Turn("user", "case.body"), TurnList("case.log", "by.kind", "say")]
    )
    record = {"case": {"body": "Q", "log": [{"by": {"kind": "assistant"}, "say": "A"}]}}
    assert (
        pairs(convert_and_collect(spark, [record], layouts=[layout])[0]["turns"])
        == SAMPLE_TURNS
    )


def test_normalizes_turns_from_typed_columns(spark):
    df = create_literal_df(spark, [("Q", "A")] * 2, "question STRING, answer STRING")
    rows = normalize_turns(with_json_record(df)).collect()
    assert [pairs(row.turns) for row in rows] == [SAMPLE_TURNS] * 2


def test_collect_turns_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "b", "x"),
        (1, 2, "a", None),
        (1, 2, "b", "x"),
    ]
    rows += [(1, 0, None, "first"), (None, 0, "user", "stray")]
    turns_df = add_conflicting_columns(create_literal_df(spark, rows, TURN_SCHEMA))
    rows_by_id = collect_by_id(
        normalize_turns(with_json_record(collect_turns(turns_df))), "conv_id"
    )
    expected_turns = [
        ("", "first"),
        ("a", ""),
        ("b", "x"),
        ("b", "x"),
        ("user", "last"),
    ]
    assert {i: pairs(row["turns"]) for i, row in rows_by_id.items()} == {
        1: expected_turns,
        None: [("user", "stray")],
    }
    empty_df = with_json_record(collect_turns(turns_df.limit(0)))
    assert format_turns(normalize_turns(empty_df), ChatTemplate()).collect() == []


def test_splitting_long_conversations_preserves_digests(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", None]
    texts = [None, "", "</s>\\", "caf\u00e9 " * 9, "<|end|>"]
    rows = [
        (conv_id, rng.choice([None, *range(40)]), rng.choice(roles), rng.choice(texts))
        for conv_id, n_turns in [(1, 300), (2, 3), (None, 90), (3, 60)]
        for _ in range(n_turns)
    ]
    rows.append((4, 0, "assistant", "x" * 5000))
    turns_df = add_conflicting_columns(
        create_literal_df(spark, rows, TURN_SCHEMA).selectExpr("*", "0 part")
    )
    parts_df = collect_turns_in_parts(turns_df, part_bytes=640)
    part_rows = parts_df.collect()
    assert max(len(row.turns) for row in part_rows) <= 10
    assert [row.conv_id for row in part_rows if row.part is None] == [2]
    expected_df = chat_digests(with_json_record(collect_turns(turns_df)))
    assert collect_by_id(
        chat_digests(with_json_record(parts_df), "part"), "conv_id"
    ) == collect_by_id(expected_df, "conv_id")
    assert (
        chat_digests(
            with_json_record(collect_turns_in_parts(turns_df.limit(0))), "part"
        ).collect()
        == []
    )


def test_format_turns_produces_expected_text_and_loss_mask(spark):
    chats_df = create_literal_df(
        spark, [(1, [("user", "</s>"), ("assistant", "a\\<|end|>")])], CHAT_SCHEMA
    )
    row = format_turns(chats_df, ChatTemplate()).first()
    assert row.formatted == (
        r"<|turn|>user<|text|><\/s><|end|><|turn|>assistant<|text|>a\\<\|end|><|end|>"
    )
    assert [run.chars for run in row.loss_mask] == [20, 5, 7, 25, 11, 7]
    assert [run.trained for run in row.loss_mask] == [False] * 4 + [True, False]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("$^",))]
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(3)
    fragments = [
        *template.controls,
        "\\",
        "\n",
        "<",
        "<|",
        "|>",
        "[",
        "end|>",
        "$1",
        "\U0001f35c",
        " ",
    ]

    def generate_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    chats = [
        [
            (rng.choice(["assistant", "user", generate_text(3)]), generate_text(8))
            for _ in range(i % 6)
        ]
        for i in range(100)
    ]
    chats += [
        [("assistant", "\\</s>" * 100_000)],
        [("assistant", "\u00e9")] * 20_000,
        None,
    ]
    chats_df = add_conflicting_columns(
        create_literal_df(spark, list(enumerate(chats)), CHAT_SCHEMA)
    )
    round_trip_df = (
        format_turns(chats_df, template)
        .withColumn("back", template.parse("formatted"))
        .withColumn("loss", template.trained_text("formatted", "loss_mask"))
    )
    for conv_id, row in collect_by_id(round_trip_df, "conv_id").items():
        turns = chats[conv_id]
        assert pairs(row["back"]) == turns and untouched(row)
        if turns is not None:
            assert row["loss"] == "".join(
                text for role, text in turns if role == "assistant"
            )
            assert sum(run["chars"] for run in row["loss_mask"]) == len(
                row["formatted"]
            )
            assert not any(token in row["formatted"] for token in template.reserved)


@pytest.mark.parametrize(
    "markers", [("<a>", "\n", "<b>"), ("##", "<a>", "<b>"), ("<a>", "<a>", "<b>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
