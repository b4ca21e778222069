import random
import re

import pytest
from pyspark.sql.functions import col

from jobflow.llm.bloom_cascade import build_cascade
from jobflow.llm.queries import URL_RULES
from jobflow.llm.url_filter import judge_urls
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import ascii_lower, create_test_df

PAGES = "page_id bigint, url string"
RULES = "action string, host string, path string"


def reference_verdict(url: str | None, rules) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            action,
            host_suffix + path_prefix,
        )
        for action, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, action, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, action


def test_edge_case_urls_match_reference(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "://org/",
            "http://example.org",
            "http://example.org?/es/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/x",
            "http://example.org/ES/",
            "http://notexample.org/es/",
            "http://a.com/de/#x",
        ),
        *("http://example.org:80/es/", "http://a.net/?to=http://a.com/de/"),
        *("http://example.org/en/12\n", "x://É.com/fr/"),
        "http://" + "a." * 100_000 + "com/de/" + "b" * 100_000,
    ]
    rows = [*enumerate(urls), (None, urls[7]), (7, urls[7])]
    verdicts_df = judge_urls(
        create_test_df(spark, rows, PAGES),
        create_test_df(
            spark, [*URL_RULES, (None, None, None), ("x", "net", "")], RULES
        ),
    )
    assert collect_sorted_rows(verdicts_df) == sort_rows(
        (*row, *reference_verdict(row[1], URL_RULES)) for row in rows
    )


@pytest.mark.parametrize("options", [{}, {"rules_per_cascade": 200}])
def test_large_rule_set_matches_reference_without_join(spark, options, capsys):
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(rng.choices("abcdefgh", k=rng.randint(2, 4)))

    def generate_path() -> str:
        return ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(400)
    ]
    rows = [
        (page_id, f"https://{generate_host()}{generate_path()}")
        for page_id in range(2000)
    ]
    verdicts_df = judge_urls(
        create_test_df(spark, rows, PAGES),
        create_test_df(spark, rules, RULES),
        **options,
    )
    assert collect_sorted_rows(verdicts_df) == [
        (*row, *reference_verdict(row[1], rules)) for row in rows
    ]
    verdicts_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_handles_non_ascii_paths_and_false_positive_hosts(spark):
    rules = [("block", f"site{i}.example", "/é😀"[: i % 4]) for i in range(300)]
    paths = ["", "/", "/é", "/é😀", "/é😀/more", "/e"]
    rows = [
        (page_id, f"http://www.site{page_id // 6}.example{paths[page_id % 6]}")
        for page_id in range(12_000)
    ]
    verdicts_df = judge_urls(
        create_test_df(spark, rows, PAGES), create_test_df(spark, rules, RULES)
    )
    assert collect_sorted_rows(verdicts_df) == [
        (*row, *reference_verdict(row[1], rules)) for row in rows
    ]


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(100_000).toDF("key")
    key = col("key")
    cascade = build_cascade(spark.range(0, 200_000, 50).toDF("key"), universe_df)
    assert (
        len(cascade.levels) > 2
        and universe_df.filter(cascade.levels[0].may_contain(key)).count() > 2000
    )
    assert universe_df.filter(cascade.contains(key) != (key % 50 == 0)).isEmpty()


def test_handles_empty_pages_and_rules_tables(spark):
    assert (
        judge_urls(
            create_test_df(spark, [], PAGES),
            create_test_df(spark, list(URL_RULES), RULES),
        ).collect()
        == []
    )
    verdicts_df = judge_urls(
        create_test_df(spark, [(1, "http://a.org/")], PAGES),
        create_test_df(spark, [], RULES),
        default="block",
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, "block")]
