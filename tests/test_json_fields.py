"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

from jobflow.functions import json_fields


def read(spark, field: json_fields.Field, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(json_fields.extract_fields(df, "text", value=field).collect())


def parse_json_field(spark, field: json_fields.Field, values) -> dict:
    parsed = read(spark, field, [f'{{"a": {value}}}' for value in values])
    return {value: parsed[f'{{"a": {value}}}'] for value in values}


def test_is_object_accepts_only_a_single_well_formed_object(spark):
    valid = [
        "{}",
        ' \n{"a": 1}\r\n',
        '{"a": 1, "a": 2}',
        '{"error": 1, "list": 2, "_mark": "x"}',
        '{"a": "}"}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        '{"a": {}',
        "{} {}",
        "{},{}",
        '{},{"_mark": 1}',
        "{}]}",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "line\nbreak"}',
        "{a: 1}",
    ]
    invalid += [" ", " null ", " 5 ", ' "" ', ' "{}" ', " [] ", " [{}] "]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert read(spark, json_fields.is_object(), expected) == expected


def test_integer_accepts_only_quoted_or_unquoted_64_bit_integers(spark):
    expected = {
        "7": 7,
        '"7"': 7,
        '"-007"': -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [
            str(2**63),
            "7.0",
            "1e2",
            '" 7"',
            '"+7"',
            '"7\\n"',
            '"٧"',
            "true",
            "[7]",
            "null",
        ]
    )
    assert parse_json_field(spark, json_fields.integer("a"), expected) == expected


def test_string_rejects_other_json_types_with_the_same_text(spark):
    expected = {
        '"é\\n"': "é\n",
        '""': "",
        '"12"': "12",
        '"true"': "true",
        '"[1]"': "[1]",
        '"{}"': "{}",
    }
    expected |= dict.fromkeys(["12", "-1.5e3", "true", "[1]", "{}", "null"])
    assert parse_json_field(spark, json_fields.string("a"), expected) == expected


def test_booleans_must_be_unquoted(spark):
    expected = {"true": True, "false": False} | dict.fromkeys(['"true"', "1", "null"])
    assert parse_json_field(spark, json_fields.boolean("a"), expected) == expected


def test_list_length_accepts_only_arrays(spark):
    expected = {"[]": 0, '["a", "a", null, {"b": [1]}]': 4} | dict.fromkeys(
        ['"[1]"', '""', "{}", "3", "null"]
    )
    assert parse_json_field(spark, json_fields.list_length("a"), expected) == expected


def test_type_mismatch_does_not_affect_other_fields(spark):
    df = spark.createDataFrame(
        [('{"a": [5], "b": {"c": [{"d": 1}]}, "e": 2.0}',)], "text string"
    )
    fields = {
        name: json_fields.integer(path)
        for name, path in {"x": "a.x", "d": "b.c[0].d", "e": "e"}.items()
    }
    assert json_fields.extract_fields(df, "text", **fields).drop("text").first() == (
        None,
        1,
        None,
    )
