"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
from random import Random

from realmlake.llm import chat
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows, records

SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]


def make_records_df(spark, rows):
    serialized = [
        (key, value if value is None or isinstance(value, str) else json.dumps(value))
        for key, value in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(serialized, "record_id bigint, record string")
    )


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_each_layout_maps_to_canonical_turns(spark):
    cases = [
        (
            messages(SAMPLE_TURNS) | {"prompt": "q", "response": "other"},
            "messages",
            SAMPLE_TURNS,
        ),
        (
            messages(
                [("user", [{"type": "text", "text": "x"}, {"type": "image"}, "y"])]
            ),
            "messages",
            [("user", "xy")],
        ),
        (
            messages([(None, None), ("tool", '["a"]')]),
            "messages",
            [("", ""), ("tool", '["a"]')],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            "speakers",
            SAMPLE_TURNS,
        ),
        (
            {"contents": [{"role": "model", "parts": [{"text": "a"}, {"text": "b"}]}]},
            "parts",
            [("assistant", "ab")],
        ),
        (
            {
                "dialog": {
                    "turns": [{"author": {"role": "user"}, "body": {"text": "q"}}]
                }
            },
            "authored",
            SAMPLE_TURNS[:1],
        ),
        (
            {"instruction": "do", "input": "it", "output": "a"},
            "instruction",
            [("user", "do\n\nit"), SAMPLE_TURNS[1]],
        ),
        (
            {"instruction": "q", "context": "", "response": "a"},
            "instruction_context",
            SAMPLE_TURNS,
        ),
        (
            {"system": "s", "prompt": "q", "completion": "a"},
            "prompt_completion",
            [("system", "s"), *SAMPLE_TURNS],
        ),
        (
            {"prompt": "q", "response": "a", "meta": {"tags": [1]}},
            "prompt_response",
            SAMPLE_TURNS,
        ),
        (
            {"question": "q", "answer": 7},
            "question_answer",
            [SAMPLE_TURNS[0], ("assistant", "7")],
        ),
        *(
            (invalid, None, None)
            for invalid in (
                None,
                "",
                "{cut",
                "[1]",
                {"messages": []},
                {"nested": messages(SAMPLE_TURNS)},
            )
        ),
    ]
    actual = records(
        chat.normalize_turns(
            make_records_df(spark, enumerate(case[0] for case in cases))
        ).orderBy("record_id")
    )
    assert [(row["layout"], to_role_text_pairs(row["turns"])) for row in actual] == [
        case[1:] for case in cases
    ]


def test_schema_fingerprint_depends_only_on_json_paths(spark):
    texts = [
        '{"b":[{"c":1}],"a":2}',
        '{"a":"x","b":[{"c":null},{"c":3}]}',
        '{"a":1,"c":1}',
    ]
    records_df = make_records_df(spark, enumerate(texts))
    catalog = chat.build_schema_catalog(
        records_df, {"own": [chat.TurnList("b", "c", "c")]}
    )
    assert_rows(
        catalog,
        [(["a", "b", "b[]", "b[].c"], 2, "own"), (["a", "c"], 1, None)],
        "paths",
        "records",
        "layout",
    )


def test_format_chats_applies_template_and_loss_mask(spark):
    records_df = make_records_df(
        spark,
        [(None, messages(SAMPLE_TURNS)), (None, messages(SAMPLE_TURNS)), (1, None)],
    )
    text = "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
    for loss_on_turn_end, span_end in [(False, 52), (True, 62)]:
        actual = chat.format_chats(records_df, loss_on_turn_end=loss_on_turn_end)
        expected = [
            (text, [51], [span_end]),
            (text, [51], [span_end]),
            (None, None, None),
        ]
        assert_rows(actual, expected, "text", "loss_spans.start", "loss_spans.end")


def test_adversarial_and_long_texts_round_trip(spark):
    rng = Random(1)
    fragments = [
        chat.TURN_START,
        chat.TURN_END,
        "<",
        "|",
        "<|",
        "<|\\",
        "<|n",
        "\\",
        "n",
        "\n",
        "assistant",
        "😀",
        " ",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    chats += [[("assistant", "é" * 1_000_000)], SAMPLE_TURNS * 400]
    formatted = chat.format_chats(
        make_records_df(spark, enumerate(map(messages, chats)))
    )
    loss_texts = chat.extract_loss_span_texts("text", "loss_spans")
    actual = records(
        formatted.selectExpr(
            "*", f"{chat.parse_turns('text')} AS turns", f"{loss_texts} AS masked"
        )
    )
    assert len(actual) == len(chats)
    for row in actual:
        turns = chats[row["record_id"]]
        assert to_role_text_pairs(row["turns"]) == turns
        assert row["masked"] == [text for role, text in turns if role == "assistant"]
        assert (
            row["text"].count(chat.TURN_START)
            == row["text"].count(chat.TURN_END)
            == len(turns)
        )


def test_handles_empty_input(spark):
    assert chat.format_chats(make_records_df(spark, [])).isEmpty()
