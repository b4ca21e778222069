"""Allow or block URLs with a Bloom filter cascade, using only DataFrame functions.

Each URL generates its candidate rules: a host suffix plus a path prefix, for each shape (host depth, path length,
action) in the rule list. The candidates of all URLs form the cascade's universe, so lookups are exact and
classifying a page is a projection with no join or shuffle. Host skew adds no cost.

A large rule list has hundreds of shapes, but most URLs match none of its hosts. A plain Bloom filter of the rule
hosts is therefore applied first, and path prefixes are generated only for the host suffixes that pass it.
"""

from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    from_json,
    greatest,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from jobflow.functions.columns import evaluate_once, named_struct
from jobflow.llm.bloom_cascade import MAX_KEYS, build_cascade, build_filter
from jobflow.llm.texts import ascii_lower, null_to_empty
from jobflow.sources.scratch import materialize_as_table

Action = Literal["allow", "block"]
ALLOW, BLOCK = "allow", "block"
# Maximum lengths of a DNS host name and a rule path. These bound the number of rule shapes.
MAX_HOST_CHARS, MAX_PATH_CHARS = 253, 2048

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# The host filter has a false positive rate of 1 in 2 ** _HOST_PROBES and uses 12 bits per host.
_HOST_PROBES = 8


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: Action = ALLOW,
    rules_per_cascade: int = MAX_KEYS * 9 // 10,
) -> DataFrame:
    """Return page_id, url, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    ``rules`` has action (allow or block), host and path. A rule matches its host and all subdomains if its path
    is a prefix of the URL's; a null path matches any path. The longest rule wins, then the longer host, then
    block. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with no host or an unknown
    action are ignored. A list longer than ``rules_per_cascade`` is applied in several passes.

    The host follows the first ``://`` and is ASCII-lowercased; a URL that is null or has no ``://`` gets an empty
    host and path and matches no rule. URLs may have any length. Duplicate rows and rows with null or duplicate ids
    each get their own output row. Other columns are ignored, and empty input returns an empty result.
    """
    valid_rules = materialize_as_table(
        rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
        .select(
            _rule_struct(
                ascii_lower(col("host")), null_to_empty("path"), col("action")
            ).alias("key")
        )
        .distinct()
    )
    n_rules, max_host_length, max_path_length = valid_rules.agg(
        count("*"), F.max(length("key.host")), F.max(length("key.path"))
    ).first()
    if n_rules and (
        max_host_length > MAX_HOST_CHARS or max_path_length > MAX_PATH_CHARS
    ):
        raise ValueError(
            f"a rule's host has at most {MAX_HOST_CHARS} characters, and its path {MAX_PATH_CHARS}"
        )

    host, path = [
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    urls = pages.select(
        "page_id", "url", evaluate_once(host=ascii_lower(host), path=path)
    )
    urls = urls.withColumn("best", lit(None).cast(valid_rules.schema["key"].dataType))
    n_passes = ceil(n_rules / rules_per_cascade)
    for pass_index in range(n_passes):
        rule_batch = valid_rules.filter(pmod(xxhash64("key"), n_passes) == pass_index)
        urls = _apply_rules(
            materialize_as_table(urls) if pass_index else urls, rule_batch
        )
    return urls.select(
        "page_id",
        "url",
        "host",
        "path",
        concat("best.host", "best.path").alias("rule"),
        coalesce("best.action", lit(default)).alias("verdict"),
    )


def _rule_struct(host: Column, path: Column, action: Column) -> Column:
    """Build a rule struct that sorts by precedence."""
    return named_struct(
        length=length(host) + length(path),
        host_length=length(host),
        action=action,
        host=host,
        path=path,
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Update ``best`` wherever ``rules`` contains a match with higher precedence."""
    candidates = _candidate_rules(rules)
    cascade = build_cascade(rules, urls.select(explode(candidates).alias("key")))
    matches = F.filter(candidates, lambda key: cascade.contains(key))
    return urls.select(
        *urls.drop("best").columns,
        evaluate_once(best=greatest("best", array_max(matches))),
    )


def _candidate_rules(rules: DataFrame) -> Column:
    """Generate a URL's candidate rules: one per applicable shape for each host suffix that passes the Bloom filter."""
    shape = named_struct(chars=length("key.path"), action=col("key.action"))
    by_depth = rules.groupBy(size(split("key.host", r"\.")).alias("labels")).agg(
        sort_array(collect_set(shape)).alias("shapes"),
        count_distinct("key.host").alias("n_hosts"),
    )
    depths_json, n_hosts = by_depth.agg(
        to_json(collect_list(struct("labels", "shapes"))), F.sum("n_hosts")
    ).first()
    depths = from_json(
        lit(depths_json),
        "array<struct<labels: int, shapes: array<struct<chars: int, action: string>>>>",
    )
    host_filter = build_filter(
        rules.select(col("key.host").alias("key")), n_hosts or 1, _HOST_PROBES, seed=-1
    )

    def host_suffix(depth: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -depth["labels"])

    def build_candidates(depth: Column) -> Column:
        shapes = F.filter(depth["shapes"], lambda s: s["chars"] <= octet_length("path"))
        return transform(
            shapes,
            lambda s: _rule_struct(
                host_suffix(depth), left("path", s["chars"]), s["action"]
            ),
        )

    return flatten(
        transform(
            F.filter(depths, lambda depth: host_filter.may_contain(host_suffix(depth))),
            build_candidates,
        )
    )
