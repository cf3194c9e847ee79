"""Tests for feed parsing and field profiling. All malformed lines are synthetic."""

import json
import random

from tests.support import make_feed, rows, table
from venuelens.operators.feed import parse_lines, profile_fields

REVIEW = {
    "review_id": "r",
    "user_id": "u",
    "business_id": "b",
    "stars": 4.5,
    "text": 'a"}\n',
}


def is_single_json_object(line: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(line, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_accepts_only_standard_json_objects(spark):
    valid = json.dumps({**REVIEW, "client": {"tags": [1, None, "x"]}})
    suffixes = [
        " ",
        "\r\n",
        "x",
        "}",
        "]",
        ",",
        valid,
        f",{valid}",
        ',"a":1',
        "],[1",
        " ",
    ]
    lines = [valid + suffix for suffix in suffixes] + [
        valid[:n] for n in range(1, len(valid))
    ]
    lines += ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1,}', "{a:1}", '{"text":"\t"}']
    lines += ['""', "[{}]"]
    rng = random.Random(0)
    for _ in range(3_000):
        pos = rng.randrange(len(valid))
        lines.append(
            valid[:pos]
            + rng.choice("{}[]\",:\\\t' 0e")
            + valid[pos + rng.randrange(2) :]
        )
    parsed_df = parse_lines(table(spark, "review_feed", make_feed(lines)))
    corrupt_records = [
        corrupt for _, corrupt in rows(parsed_df.select("line_id", "corrupt_record"))
    ]
    assert corrupt_records == [
        None if is_single_json_object(line) else line for line in lines
    ]
    corrupt_df = parsed_df.filter("corrupt_record IS NOT NULL").drop(
        "line_id", "corrupt_record"
    )
    assert rows(corrupt_df.distinct()) == [(None,) * 9]


def test_type_mismatch_nulls_only_the_affected_column(spark):
    lines = [
        '{"review_id":12,"stars":4,"useful":2.0,"funny":"3","cool":-0,"text":{"a":[true]}}',
        '{"review_id":"\\u00e9","stars":"4","useful":1e2,"funny":9223372036854775808,"cool":7}',
        '{"review_id":"a","review_id":"b","stars":-25e-1,"Cool":1,"text":null}',
        " \t",
    ]
    parsed_df = parse_lines(table(spark, "review_feed", make_feed(lines)))
    assert rows(parsed_df.drop("user_id", "business_id", "date", "corrupt_record")) == [
        (1, "12", 4.0, None, None, 0, '{"a":[true]}'),
        (2, "é", None, None, None, 7, None),
        (3, "b", -2.5, None, None, None, None),
    ]


def test_infers_field_types_from_all_values(spark, any_size):
    nested = '{"whole":1,"outer":{"x":4.0,"inner":{"n":1,"none":null}},"list":[{"hidden":1}]}'
    lines = [
        *[nested] * 30,
        '{"whole":2,"Whole":true,"real":1,"mixed":{"hidden":1},"huge":9223372036854775808}',
        '{"whole":"twice","whole":3,"real":1e0,"mixed":1,"outer":null,"none":null}',
        '{"outer":{},"number_text":"5","outer.x":7}',
        '{"outer":{"x":"twice","x":1}}',
        '{"cut":1',
        '{"glued":1}{}',
        "[]",
    ]
    assert rows(profile_fields(table(spark, "review_feed", make_feed(lines)))) == [
        ("Whole", "boolean", 1),
        ("huge", "double", 1),
        ("list", "array", 30),
        ("mixed", "string", 2),
        ("none", "string", 0),
        ("number_text", "string", 1),
        ("outer", "struct", 32),
        ("outer.inner", "struct", 30),
        ("outer.inner.n", "bigint", 30),
        ("outer.inner.none", "string", 0),
        ("outer.x", "double", 32),
        ("real", "double", 2),
        ("whole", "bigint", 32),
    ]


def test_preserves_numeric_literals_in_string_columns(spark):
    values = ["1.50", "1e2", "1e999", "-0", "0.12345678901234567890123"]
    values.append('[1.0,{"a 2":-2E+1},"3.0"]')
    lines = [
        f'{{"text": "a \\"1.0\\"", "review_id" : {v}, "date": "2.50"}}' for v in values
    ]
    parsed_df = parse_lines(table(spark, "review_feed", make_feed(lines)))
    expected = [
        (line_id, value, 'a "1.0"', "2.50") for line_id, value in enumerate(values, 1)
    ]
    assert rows(parsed_df.select("line_id", "review_id", "text", "date")) == expected
