"""General-purpose column expressions: rule-based labels, map lookups and multi-column helpers."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)


def first_match(
    rules: dict[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    (first_label, first_condition), *remaining_rules = rules.items()
    case_expr = when(first_condition, first_label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def map_value(key: Column, mapping: dict) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), key)


def all_not_null(*names: str) -> Column:
    """Check whether all named columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in names])


def contains_any(text: Column, substrings: list[str]) -> Column:
    """Check whether ``text`` contains any of the substrings."""
    return reduce(
        or_, [text.contains(substring) for substring in substrings], lit(False)
    )


def null_unless(condition: Column, *names: str) -> list[Column]:
    """Return the named columns, set to null unless ``condition`` is true."""
    return [when(condition, col(name)).alias(name) for name in names]


def named_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive expressions for a ``select`` so they are evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter on it. It cannot
    do that with generator output, so a single-row generator acts as an optimization barrier.
    """
    return inline(array(named_struct(**columns)))
