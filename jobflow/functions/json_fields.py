"""Strict, typed field extraction from potentially malformed JSON.

``extract_fields`` parses each JSON string with a schema built from the declared fields::

    extract_fields(df, "body", kind=string("type"), size=integer("content.parts[0].size"))

A field is null if the input is not a complete JSON object, or the value is missing or has the wrong type.

Nearly all rows need only ``from_json``. The slower variant parser is a fallback, used when ``from_json``
reports a parse error or cannot determine whether a value was quoted.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from jobflow.functions.columns import evaluate_once, contains_any
from jobflow.functions.identifiers import as_integer, as_uuid

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_WHITESPACE = " \t\r\n"
_UNQUOTED_VALUE_PATTERN = r"\A(\[|\{|\"|(true|false|-?[0-9][0-9.eE+-]*)\z)"


@dataclass(frozen=True)
class Field:
    """A JSON field at ``path``, parsed as ``data_type`` and then transformed by ``read``."""

    path: str
    read: Callable[[Column], Column] = lambda value: value
    data_type: str = "string"

    @property
    def steps(self) -> list[str | int]:
        return [
            int(index) if index else key
            for key, index in re.findall(r"(\w+)|\[(\d+)\]", self.path)
        ]


def extract_fields(df: DataFrame, column: str, /, **fields: Field) -> DataFrame:
    """Extract ``fields`` from the JSON object in ``column``, replacing existing columns with the same name."""
    # Spark's parsers stop after the first value and ignore trailing content. Wrap the input in an
    # array that ends with a sentinel to verify that it contains exactly one value.
    sentinel = xxhash64(column)
    wrapped_json = when(
        _may_be_object(col(column)),
        concat(
            lit('{"list":['),
            column,
            lit(',{"_mark":'),
            sentinel.cast("string"),
            lit("}]}"),
        ),
    )
    leaves = [(field.steps, field.data_type) for field in fields.values() if field.path]
    array_type = f"array<{_build_nested_type([*leaves, (['_mark'], 'bigint')])}>"
    items = when(_parsed_cleanly(), col("_parsed.list")).otherwise(
        _get_variant_value("$.list", array_type)
    )
    exprs = {
        name: field.read(reduce(_get_child, field.steps, col("_document")))
        for name, field in fields.items()
    }
    return (
        df.withColumn("_marked", wrapped_json)
        .withColumn(
            "_parsed",
            from_json("_marked", f"list {array_type}, error string", _JSON_OPTIONS),
        )
        .withColumn("_items", items)
        .withColumn(
            "_document", when(get("_items", 1)["_mark"] == sentinel, get("_items", 0))
        )
        .select(
            *[name for name in df.columns if name not in fields], evaluate_once(**exprs)
        )
    )


def may_contain(column: str, strings: list[str]) -> Column:
    """Cheaply prefilter for JSON containing any of ``strings``. Allows false positives but no false negatives."""
    return contains_any(col(column), [*[f'"{word}"' for word in strings], "\\u"])


def is_object() -> Field:
    """Check whether the entire input is a single JSON object."""
    return Field("", lambda document: document.isNotNull())


def is_present(path: str) -> Field:
    """Check whether ``path`` has a non-null value."""
    return Field(path, lambda value: value.isNotNull())


def text(path: str) -> Field:
    """Extract a string as is, or any other value as JSON text."""
    return Field(path)


def typed_field(path: str, data_type: str) -> Field:
    """Extract the value as a Spark type of arrays, structs and ``text`` values; mismatched parts are null."""
    return Field(path, data_type=data_type)


def string(path: str) -> Field:
    """Extract the value only if it is a JSON string."""
    return Field(
        path,
        lambda value: when(
            ~_looks_unquoted(value) | (_json_type(path) == "STRING"), value
        ),
    )


def uuid(path: str) -> Field:
    """Extract a UUID, normalized to lowercase."""
    return Field(path, as_uuid)


def boolean(path: str) -> Field:
    """Extract an unquoted ``true`` or ``false`` as a boolean."""
    return Field(
        path, lambda value: when(_json_type(path) == "BOOLEAN", value == "true")
    )


def integer(path: str) -> Field:
    """Extract a quoted or unquoted 64-bit integer."""
    # The variant parser normalizes 1.0 to 1.
    is_verbatim = _parsed_cleanly() | _json_type(path).isin("BIGINT", "STRING")
    return Field(path, lambda value: when(is_verbatim, as_integer(value)))


def list_length(path: str) -> Field:
    """Extract the element count if the value is a JSON array."""
    return Field(path, array_size, "array<string>")


def _may_be_object(json_text: Column) -> Column:
    """Reject most plain text and truncated JSON early to avoid expensive parse failures."""
    has_valid_suffix = reduce(
        or_, [json_text.endswith(suffix) for suffix in ["}", *_WHITESPACE]]
    )
    return substring(json_text, 1, 1).isin("{", *_WHITESPACE) & has_valid_suffix


def _parsed_cleanly() -> Column:
    return col("_parsed.error").isNull()


def _looks_unquoted(value: Column) -> Column:
    return value.isNotNull() & value.rlike(_UNQUOTED_VALUE_PATTERN)


def _get_variant_value(path: str, data_type: str) -> Column:
    return try_variant_get(try_parse_json("_marked"), path, data_type)


def _json_type(path: str) -> Column:
    return schema_of_variant(_get_variant_value(f"$.list[0].{path}", "variant"))


def _get_child(value: Column, step: str | int) -> Column:
    return get(value, step) if isinstance(step, int) else value[step]


def _build_nested_type(leaves: list[tuple[list[str | int], str]]) -> str:
    """Build a nested DDL type string from (path steps, leaf type) pairs."""
    steps, leaf_type = leaves[0]
    if not steps:
        return leaf_type
    if isinstance(steps[0], int):
        return f"array<{_build_nested_type([(steps[1:], leaf_type) for steps, leaf_type in leaves])}>"
    fields = {}
    for (key, *rest), leaf_type in leaves:
        fields.setdefault(key, []).append((rest, leaf_type))
    return (
        "struct<"
        + ", ".join(
            f"`{key}`: {_build_nested_type(children)}"
            for key, children in fields.items()
        )
        + ">"
    )
