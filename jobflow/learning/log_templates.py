"""Mine recurring templates from warning and error messages.

IDs and numbers are masked first. Messages are then grouped by log level and first token. A token is constant
if it appears in enough of the group's distinct messages; runs of other tokens collapse into a wildcard.
Counting distinct messages rather than lines keeps a frequently logged file name from looking constant.
Messages left without a template are regrouped by last token for a second pass, unless masking alone shows
that they recur: those remain separate templates, however similar their suffixes are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from jobflow.functions.columns import contains_any
from jobflow.functions.identifiers import UUID_PATTERN
from jobflow.operators.keyed import lookup_join
from jobflow.operators.service_log import ALARM_RULES, AlarmRule, filter_by_log_level
from jobflow.sources.scratch import materialize

WILDCARD = "<*>"

_GROUP_KEYS = ["log_level", "anchor"]


def mine_log_templates(
    log_lines: DataFrame,
    rules: Sequence[AlarmRule] = ALARM_RULES,
    min_variants: int = 3,
    min_share: float = 0.1,
    min_lines: int = 10,
) -> DataFrame:
    """Return one row per log level and template, with counts of all lines and of lines matching an alarm rule.

    A token is constant if it appears in at least ``min_share`` of its group's messages and in at least
    ``min_variants`` of them. A template must retain most tokens of at least ``min_variants`` messages; other
    messages become their own templates. A masked message is recurring if it covers at least ``min_lines``
    lines whose raw messages are not all identical.
    """
    matches_alarm = contains_any(col("line"), [rule.phrase for rule in rules])
    message_hash = xxhash64("message")
    patterns = (
        filter_by_log_level(log_lines, ["WARN", "ERROR"])
        .groupBy("log_level", _mask_variables(col("message")).alias("shape"))
        .agg(
            count("*").alias("line_count"),
            count_if(matches_alarm).alias("alarmed_lines"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            (
                (count("*") >= min_lines) & (F.min(message_hash) != F.max(message_hash))
            ).alias("recurs"),
        )
        .withColumn("template", lit(None).cast("string"))
    )
    for anchor_index in (1, -1):
        anchored = materialize(
            patterns.withColumn("anchor", substring_index("shape", " ", anchor_index))
        )
        patterns = _generalize(anchored, min_variants, min_share)
        patterns = patterns.withColumn(
            "template", coalesce("template", when(col("recurs"), col("shape")))
        )
    return (
        patterns.groupBy("log_level", coalesce("template", "shape").alias("template"))
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("variants"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max(struct("line_count", "shape"))["shape"].alias("example"),
            F.sum("alarmed_lines").alias("alarmed_lines"),
        )
        .withColumn("covered", col("alarmed_lines") == col("line_count"))
    )


def _mask_variables(message: Column) -> Column:
    without_ids = regexp_replace(message, UUID_PATTERN, "<id>")
    without_numbers = regexp_replace(without_ids, r"\b\d+(\.\d+)?\b", "<number>")
    return trim(regexp_replace(without_numbers, r"\s+", " "))


def _split_tokens() -> Column:
    return split("shape", " ")


def _generalize(patterns: DataFrame, min_variants: int, min_share: float) -> DataFrame:
    """Fill in a null ``template`` for masked messages that share a template within their group."""
    unmatched = patterns.filter(col("template").isNull()).select(*_GROUP_KEYS, "shape")
    constant_tokens = transform(
        _split_tokens(), lambda token: when(array_contains("fixed", token), token)
    )
    candidate = regexp_replace(array_join("kept", " ", WILDCARD), r"(?<=<\*>) <\*>", "")
    candidates = (
        lookup_join(
            unmatched,
            _find_constant_tokens(unmatched, min_variants, min_share),
            _GROUP_KEYS,
            "inner",
        )
        .withColumn("kept", constant_tokens)
        .filter(2 * size(array_compact("kept")) > size("kept"))
        .select("log_level", "shape", candidate.alias("draft"))
    )
    supported = (
        candidates.groupBy("log_level", "draft")
        .count()
        .filter(col("count") >= min_variants)
    )
    matched = lookup_join(candidates, supported, ["log_level", "draft"], "left_semi")
    with_candidates = patterns.join(matched, ["log_level", "shape"], "left")
    return with_candidates.withColumn("template", coalesce("template", "draft")).drop(
        "draft"
    )


def _find_constant_tokens(
    patterns: DataFrame, min_variants: int, min_share: float
) -> DataFrame:
    """Return each group's constant tokens in the array column ``fixed``.

    The array size is bounded by the group's mean tokens per message divided by ``min_share``.
    """
    group_sizes = patterns.groupBy(_GROUP_KEYS).agg(count("*").alias("family_size"))
    tokens = patterns.select(
        *_GROUP_KEYS, explode(array_distinct(_split_tokens())).alias("word")
    )
    token_counts = tokens.groupBy(*_GROUP_KEYS, "word").count()
    return (
        lookup_join(
            token_counts.filter(col("count") >= min_variants),
            group_sizes,
            _GROUP_KEYS,
            "inner",
        )
        .filter(col("count") >= min_share * col("family_size"))
        .groupBy(_GROUP_KEYS)
        .agg(collect_list("word").alias("fixed"))
    )
