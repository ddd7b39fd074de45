"""Tests for payload parsing, compared with Python's JSON parser. Malformed inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderloom.quality.drift import profile_payload_paths
from orderloom.sources.payloads import (
    TEXT,
    object_schema,
    prune_schema,
    rejects,
    with_payload,
)
from tests.builders import make_event, raw_orders, text_row
from tests.compare import rows

SCHEMA = object_schema(
    "a",
    b=object_schema("a", b=object_schema("a"), c=ArrayType(object_schema("a", "b"))),
    c=ArrayType(TEXT),
)


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def expected_reason(text):
    if text is None or not text.strip(" \t\r\n"):
        return "empty"
    try:
        return None if isinstance(parse_strict_json(text), dict) else "not_object"
    except ValueError:
        return "malformed"


class JsonObjectPairs(tuple):
    """A JSON object stored as (key, value) pairs, preserving duplicate keys."""


def json_text(value):
    if isinstance(value, JsonObjectPairs):
        return (
            "{" + ",".join(f"{json_text(key)}:{json_text(v)}" for key, v in value) + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    return json.dumps(value, ensure_ascii=False)


def expected_value(value, data_type):
    if isinstance(data_type, StructType):
        if not isinstance(value, JsonObjectPairs):
            return None
        return {
            f.name: expected_value(dict(value).get(f.name), f.dataType)
            for f in data_type
        }
    if isinstance(data_type, ArrayType):
        if not isinstance(value, list):
            return None
        return [expected_value(element, data_type.elementType) for element in value]
    return value if value is None or isinstance(value, str) else json_text(value)


def random_json(rng, depth, kind=None):
    """Generate random JSON from a small key set, so keys repeat and take every value type."""
    kind = kind or rng.choice(
        ["leaf", "object", "object", "array"] if depth else ["leaf"]
    )
    if kind == "leaf":
        scalars = [
            None,
            True,
            12,
            -1.5,
            "",
            "x",
            "~",
            'é"\\\n',
            '{"a": "x"}',
            "[]",
            '"~a',
        ]
        return json.dumps(rng.choice(scalars))
    values = [random_json(rng, depth - 1) for _ in range(rng.randrange(5))]
    if kind == "array":
        return f"[{', '.join(values)}]"
    keys = ["a", "b", "b", "c", "c", "A", "~a", "\\u0061", "error"]
    return "{" + ", ".join(f'"{rng.choice(keys)}" : {value}' for value in values) + "}"


def test_valid_objects_match_reference_parser(spark):
    rng = random.Random(1)
    texts = [
        rng.choice(["", " \n"]) + random_json(rng, 4, "object") for _ in range(3000)
    ]
    parsed_df = with_payload(raw_orders(spark, *map(text_row, texts)), SCHEMA)
    actual = parsed_df.select(
        "data", *(f"payload.{name}" for name in SCHEMA.names)
    ).toArrow()
    assert len(actual) == len(texts)
    for payload in actual.to_pylist():
        text = payload.pop("data")
        assert payload == expected_value(
            json.loads(text, object_pairs_hook=JsonObjectPairs), SCHEMA
        ), text


def test_corrupt_payload_rejection_matches_reference_parser(spark):
    rng = random.Random(2)
    original = make_event()[0]
    texts = {
        None,
        "",
        " \t\r\n",
        "null",
        "7",
        '"x"',
        "[]",
        "{}",
        " {} ",
        "{}{}",
        "{},{}",
        "{} x",
    }
    texts |= {"{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": "\t"}'}
    texts |= {'{}],"b":[1', "{}]}"}
    texts |= {original[:end] for end in range(len(original))} | {
        original[start:] for start in range(200)
    }
    for _ in range(3000):
        position = rng.randrange(len(original))
        mutation = rng.choice(["", *"{}[],:\"'\\ x0"])
        texts.add(
            original[:position] + mutation + original[position + rng.randrange(2) :]
        )

    raw_df = raw_orders(spark, *map(text_row, texts))
    expected = {text: reason for text in texts if (reason := expected_reason(text))}
    assert dict(rows(rejects(raw_df), "data", "reason")) == expected
    unparsed_df = with_payload(raw_df, SCHEMA).filter("payload is null")
    assert {text for (text,) in rows(unparsed_df, "data")} == set(expected)


def test_long_values_are_not_truncated(spark):
    long_value = 'é"\\\n' * 300_000
    raw_df = raw_orders(
        spark, text_row(json.dumps({"b": "of the wrong shape", "a": long_value}))
    )
    assert rows(with_payload(raw_df, SCHEMA), "payload.a") == [(long_value,)]


def test_path_profiling_handles_deep_nesting_and_unusual_keys(spark):
    text = r'{"a": {"gone": 1}, "a": "2", "": {"": ""}, "x\"1\": " : [null, true, {}], "d": DEEP}'
    text = text.replace("DEEP", "[" * 200 + "-1.5e3" + "]" * 200)
    raw_df = raw_orders(spark, text_row(text)).withColumn(
        "source_table", F.lit("raw_orders")
    )
    assert set(rows(profile_payload_paths(raw_df), "path", "json_type")) == {
        ("a", "string"),
        ("", "object"),
        (".", "string"),
        ('x"1": ', "array"),
        *(('x"1": []', json_type) for json_type in ("null", "boolean", "object")),
        *(("d" + "[]" * depth, "array") for depth in range(200)),
        ("d" + "[]" * 200, "number"),
    }


def test_prune_schema_keeps_only_requested_paths():
    assert prune_schema(SCHEMA, ["b.b.a", "c", "b.a"]) == object_schema(
        b=object_schema(b=object_schema("a"), a=TEXT), c=ArrayType(TEXT)
    )


def test_parser_envelope_injection_is_rejected_as_malformed(spark):
    order_json = make_event()[0]
    injected_texts = [
        '{}],"values":[' + order_json,
        order_json + ',{"end_of_envelope":""}]} junk',
    ]
    raw_df = raw_orders(spark, *map(text_row, injected_texts))
    assert rows(rejects(raw_df), "reason") == [("malformed",)] * 2
    assert rows(with_payload(raw_df, SCHEMA), "payload") == [(None,)] * 2
    assert (
        rows(
            profile_payload_paths(
                raw_df.withColumn("source_table", F.lit("raw_orders"))
            )
        )
        == []
    )


def test_deep_or_long_undeclared_fields_do_not_cause_rejection(spark):
    extras = [
        '"x": ' + "[" * 1001 + "]" * 1001,
        '"x": ' + "7" * 1001,
        f'"{"é" * 50_001}": 1',
    ]
    texts = [
        f'{{{extra}, "a": "kept"{suffix}}}'
        for extra in extras
        for suffix in ("", ', "b": 1')
    ]
    raw_df = raw_orders(spark, *map(text_row, texts))
    assert rows(rejects(raw_df)) == []
    assert rows(with_payload(raw_df, SCHEMA), "payload.a") == [("kept",)] * 6
    paths_df = profile_payload_paths(
        raw_df.withColumn("source_table", F.lit("raw_orders"))
    )
    assert rows(paths_df.filter("path = 'a'"), "raw_rows") == [(6,)]

    invalid_escape_df = raw_orders(spark, text_row(f'{{"{"n" * 50_001}\\q": 1}}'))
    assert rows(rejects(invalid_escape_df), "reason") == [("malformed",)]


def test_numeric_literals_preserve_source_text(spark):
    rng = random.Random(3)
    numbers = [
        "2.49999999999999999",
        "1.50",
        "1e2",
        "-1.5E+3",
        "12345678.90",
        "0.0001",
        "1e999",
    ]
    numbers += [
        f"{rng.uniform(-1, 1) * 10 ** (n % 11):.{n % 13}f}" for n in range(2000)
    ]
    numbers = [number for number in numbers if number != "-0"]
    template = '{"a": N, "c": [N, "N", [N]], "b": {"a": {"N":N}, "c": [{"b":N}]}}'
    raw_df = raw_orders(
        spark, *(text_row(template.replace("N", number)) for number in numbers)
    )
    actual_df = with_payload(raw_df, SCHEMA).selectExpr(
        "payload.a", "payload.c", "payload.b.a as nested", "payload.b.c.b"
    )
    assert rows(actual_df) == sorted(
        (n, [n, n, f"[{n}]"], f'{{"{n}":{n}}}', [n]) for n in numbers
    )
    assert rows(with_payload(raw_df, object_schema("a")), "payload.a") == sorted(
        zip(numbers)
    )


def test_single_numeric_literal_is_preserved_at_any_position(spark):
    templates = [
        '{"c":[null,"x.y",N]}',
        '{"b":{"c":[null,{"b":N}]}}',
        '{"a":[N]}',
        '{"a":{"x":N\n}}',
    ]
    numbers = ["1.50", "-2.50", "1e2", "1e999", "-1e999", "0.00001"]
    number_by_text = {
        template.replace("N", number): number
        for template in templates
        for number in numbers
    }
    parsed_df = with_payload(raw_orders(spark, *map(text_row, number_by_text)), SCHEMA)
    actual = dict(rows(parsed_df.select("data", F.to_json("payload"))))
    assert [
        text for text, number in number_by_text.items() if number not in actual[text]
    ] == []
