"""Edge-case tests for the expression builders. All malformed inputs are synthetic."""

import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from realmlake.functions import binary, captions, json_values, numbers, times
from realmlake.functions.columns import derive, literal
from realmlake.functions.formulas import formula_to_sql
from tests.models.data import Record
from tests.models.network import read_field
from tests.models.translations import compute_fingerprint
from tests.support import assert_rows, records


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expressions(*expressions: str) -> list:
        return list(
            records(
                spark.range(1).selectExpr(
                    *(f"{e} AS _{i}" for i, e in enumerate(expressions))
                )
            )[0].values()
        )

    return evaluate_expressions


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.text("\\'\"${}%_-;")
        | st.integers(-(2**63), 2**63 - 1)
        | st.floats(allow_nan=False)
    )
)
def test_literals_round_trip(evaluate, values):
    values = [*values, "${env:HOME}", None, True]
    assert evaluate(*map(literal, values)) == values


def test_parse_object_accepts_only_a_single_complete_json_object(evaluate):
    valid = ["{}", ' {"a": [1, {"b": "}"}]}\r\n']
    invalid = [
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '{"a": {"b": 1}',
        '{"a": 1} x',
        '{"a": 1}}',
        "{},{}",
        "{'a': 1}",
        None,
    ]
    valid += ['{"a": 1, "a": {"b": 1, "b": 2}}']
    invalid += ['{"a": 1},"x":{}', '{"a": 1}}] junk }', '{"a": 1},"x"] {}', '{"a": 1}]']
    parsed = evaluate(
        *(
            f"{json_values.parse_object(f'string({literal(text)})')} IS NOT NULL"
            for text in valid + invalid
        )
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    ("read", "accepted"),
    [
        (
            json_values.text_member,
            {'"5"': "5", '"2026-03-01T10:00:00Z"': "2026-03-01T10:00:00Z"},
        ),
        (json_values.int_member, {"5": 5}),
        (json_values.long_member, {"5": 5, "3000000000": 3_000_000_000}),
        (json_values.number_member, {"5": 5, "5.5": 5.5, "5e0": 5, "3000000000": 3e9}),
        (json_values.boolean_member, {"true": True}),
        (json_values.texts_member, {'["a", 1]': ["a", None]}),
        (
            json_values.time_member,
            {'"2026-03-01T10:00:00Z"': datetime(2026, 3, 1, 10, tzinfo=UTC)},
        ),
    ],
)
def test_json_member_of_wrong_type_is_null(evaluate, read, accepted):
    values = [
        "5",
        "5.5",
        "5e0",
        "3000000000",
        '"5"',
        "true",
        "null",
        '["a", 1]',
        "{}",
        '"2026-03-01T10:00:00Z"',
    ]
    documents = (f"parse_json({literal('{"$m": ' + value + '}')})" for value in values)
    assert evaluate(*(read(document, "$m") for document in documents)) == list(
        map(accepted.get, values)
    )


def test_iso_timestamps_truncate_to_microseconds_and_default_to_utc(evaluate):
    timestamp = datetime(2026, 3, 1, 10, 0, 0, 123456, UTC)
    equivalent = [
        "2026-03-01T10:00:00.1234569Z",
        "2026-03-01T12:00:00.123456+02:00",
        "2026-03-01T10:00:00.123456",
    ]
    invalid = ["soon", "2026", "2026-02-30T10:00:00Z"]
    assert (
        evaluate(*(times.parse_iso(literal(text)) for text in equivalent + invalid))
        == [timestamp] * 3 + [None] * 3
    )
    assert evaluate(times.format_iso(literal(timestamp))) == [
        "2026-03-01T10:00:00.123456Z"
    ]


def test_integer_helpers(evaluate):
    assert evaluate(numbers.span(2, 4), numbers.span(4, 2)) == [[2, 3, 4], []]
    assert evaluate(
        numbers.percent_of(f"{2**63 - 1}L", "3"), numbers.percent_of("-199", "3")
    ) == [(2**63 - 1) * 3 // 100, -5]
    assert evaluate(
        *map(numbers.whole_part, ["2.9999999999D", "2.999D", "double('inf')"])
    ) == [3, 2, None]


@pytest.mark.parametrize(
    ("formula", "value"),
    [
        ("2 ^ 3 ^ 2", 512),
        ("-level ^ 2", -16),
        ("1 + 2 * level / 16", 1.5),
        ("10 - 3 - 2", 5),
        ("007 + .5", 7.5),
        ("if(level == 4, 1, 2) + if(level<4,10,20)", 21),
        ("1 / (level - 4)", None),
    ],
)
def test_formulas_follow_standard_operator_precedence(evaluate, formula, value):
    assert evaluate(formula_to_sql(formula, "4")) == [value]


@pytest.mark.parametrize(
    "formula",
    [
        "",
        "lvl + 1",
        "2 ** 3",
        "level +",
        "1e3",
        "level < 3",
        "if(1, 2, 3)",
        "if(1<2<3,1,2)",
        "2(3)",
        "1.2.3",
        "exit()",
    ],
)
def test_invalid_formula_returns_none(formula):
    assert formula_to_sql(formula, "level") is None


def test_caption_map_lookup_matches_direct_extraction(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["|", "||", "||", "de", "DE", "=", "x", "\n"], k=10))
        for _ in range(3000)
    ]

    def get_first_german_entry(caption):
        return next(
            (
                entry[3:]
                for entry in caption.split("||")[1:]
                if entry.lower().startswith("de=")
            ),
            None,
        )

    df = spark.createDataFrame([(text,) for text in texts], "caption string")
    result_df = derive(
        df,
        parsed=captions.entries("caption") + "['de']",
        matched=captions.extract_entry_text("caption", "de"),
    )
    assert_rows(
        result_df,
        [
            (text, get_first_german_entry(text), get_first_german_entry(text))
            for text in texts
        ],
    )


def test_content_hash_ignores_metadata_and_language_code_order_and_case(evaluate):
    translations = captions.translations(
        captions.entries("'Axe||@src=a||zh-CN=斧||de=Axt||de=Beil'")
    )
    assert evaluate(captions.content_hash("'Axe'", translations)) == [
        compute_fingerprint("Axe", {"de": "Axt", "zh-cn": "斧"})
    ]


def test_field_decoding_matches_python_reference_on_random_bytes(spark):
    rng = random.Random(9)
    field_types = [
        *binary.UNSIGNED_TYPES,
        "bits",
        "bool",
        "enum",
        "f32le",
        "text",
        "binary",
        "unheard_of",
    ]
    edge_case_bytes = [0, 0x7F, 0x80, 0xC3, 0xE2, 0xED, 0xF0, 0xFF]
    cases = [
        (
            bytes(
                rng.choice([rng.randrange(256), rng.choice(edge_case_bytes)])
                for _ in range(rng.randint(3, 10))
            ),
            Record(
                field_type=rng.choice(field_types),
                start_at=rng.randint(-1, 6),
                width=rng.choice([None, 0, 1, 3, 9]),
                shift=rng.choice([None, 3, 40]),
                labels=["zero"],
            ),
        )
        for _ in range(6000)
    ]
    schema = "data binary, f struct<field_type string, start_at int, width int, shift int, labels array<string>>"
    decoded_df = spark.createDataFrame(
        [(data, dict(field)) for data, field in cases], schema
    ).selectExpr(
        binary.decode_integer_field("data", "f") + " AS whole",
        binary.float32_from_bits(binary.read_float_bits("data", "f")) + " AS real",
        binary.decode_text_field("data", "f") + " AS text",
    )
    assert_rows(decoded_df, [read_field(data, field) for data, field in cases])
