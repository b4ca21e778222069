"""Tests for chat formatting, loss masks and branch ranking. All chat turns are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, repeat, sequence, transform

from jobflow.functions.columns import named_struct
from jobflow.llm.chat import (
    TREE_BYTES,
    to_reply_chains,
    audit_conversations,
    format_conversations,
    format_logs,
    format_turns,
    parse_turns,
    extract_loss_texts,
)
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import create_test_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
# Size thresholds at which none, some and all of the trees are split across tasks, respectively.
TREE_LIMITS = [TREE_BYTES, 100_000, 0]


def reference_digests(rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sort_rows(
            (turn is None, turn, role, text)
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for *_, role, text in turns
        )
        loss_text = "".join(
            text or "" for *_, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return sort_rows(expected)


def collect_branch_paths(
    spark, rows: list[tuple], max_branches: int | None, tree_bytes: int
) -> list[tuple]:
    formatted_df = format_conversations(
        create_test_df(spark, rows, MESSAGES_SCHEMA),
        max_branches,
        tree_bytes=tree_bytes,
    )
    return collect_sorted_rows(
        formatted_df.select("conv_id", "branch", parse_turns(col("formatted"))["text"])
    )


@pytest.mark.parametrize("tree_bytes", TREE_LIMITS)
def test_adversarial_and_edge_case_turns_round_trip(spark, tree_bytes):
    rng = random.Random(1)
    fragments = [
        "\\",
        r"\b",
        r"\h",
        "e",
        "c",
        "#",
        "### ",
        "assistant: ",
        "</turn>",
        "</turn",
        ">",
        "\n",
        "😀",
        ":",
    ]

    def generate_fuzz_text() -> str | None:
        return (
            "".join(rng.choices(fragments, k=rng.randint(0, 8)))
            if rng.random() < 0.9
            else None
        )

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(9)]),
            rng.choice(["assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:20],
        (99, 0, "assistant", "long ### " * 200_000),
        *[(98, turn, "user", str(turn)) for turn in range(70)],
    ]
    audit_df = audit_conversations(
        format_logs(create_test_df(spark, rows, TURNS_SCHEMA), tree_bytes=tree_bytes)
    )
    assert collect_sorted_rows(audit_df, *DIGEST_COLUMNS) == reference_digests(rows)


def test_chat_template_formats_turns_and_escapes_delimiters(spark):
    rows = [(1, 0, "user", "### hi"), (1, 1, "assistant", "é</turn>")]
    row = format_conversations(
        to_reply_chains(create_test_df(spark, rows, TURNS_SCHEMA))
    ).first()
    assert row.formatted == "### user: \\h hi</turn>\n### assistant: é\\e</turn>\n"
    assert [row.formatted[span.start :][: span.length] for span in row.loss_spans] == [
        "é\\e"
    ]


def test_byte_and_code_point_spans_cover_same_text(spark):
    texts = ["😀 é", "", "plain", None, "日本語"]
    rows = [
        (1, turn, role, text)
        for turn, text in enumerate(texts)
        for role in ("assistant", "usér")
    ]
    row = format_conversations(
        to_reply_chains(create_test_df(spark, rows, TURNS_SCHEMA))
    ).first()
    code_point_slices = [
        row.formatted[span.start :][: span.length] for span in row.loss_spans
    ]
    byte_slices = [
        row.formatted.encode()[span.byte_start :][: span.byte_length].decode()
        for span in row.loss_spans
    ]
    assert code_point_slices == byte_slices == [text or "" for text in texts]


def test_extracts_all_loss_spans_from_large_conversation(spark):
    n_turns, header, text = 200_000, "### assistant: ", "é" * 20
    block = f"{header}{text}</turn>\n"
    spans = transform(
        sequence("id", lit(n_turns - 1)),
        lambda turn: named_struct(
            byte_start=turn * len(block.encode()) + len(header),
            byte_length=lit(len(text.encode())),
        ),
    )
    loss_texts = extract_loss_texts(repeat(lit(block), col("id") + n_turns), spans)
    assert spark.range(1).select(loss_texts).first()[0] == [text] * n_turns


@pytest.mark.parametrize("tree_bytes", TREE_LIMITS)
def test_branch_ranking_matches_reference_tree_traversal(spark, tree_bytes):
    rng = random.Random(2)
    rows, expected = [], []
    for conv_id in range(25):
        paths, scores = {}, {}
        for node in rng.sample(range(100), rng.randint(1, 40)):
            parent = rng.choice([None, *paths][-4:])
            paths[node], scores[node] = [*paths.get(parent, []), node], rng.randint(
                0, 2
            )
            rows.append((conv_id, node, parent, float(scores[node]), "user", str(node)))
        internal_nodes = {node for path in paths.values() for node in path[:-1]}
        leaf_paths = [
            path for node, path in paths.items() if node not in internal_nodes
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, rank, [str(node) for node in path])
            for rank, path in enumerate(leaf_paths[:3], 1)
        ]
    assert collect_branch_paths(spark, rows, 3, tree_bytes) == expected


@pytest.mark.parametrize("tree_bytes", TREE_LIMITS)
def test_handles_cycles_missing_parents_and_duplicate_ids(spark, tree_bytes):
    rows = [
        *[(1, node, (node + 1) % 3, 1.0, "user", "cycle") for node in range(3)],
        (1, 3, 0, 9.0, "user", "hangs on the cycle"),
        (1, 4, 4, 9.0, "user", "own parent"),
        (1, 5, 77, None, "user", "orphan"),
        (1, 6, 5, float("nan"), "user", "first"),
        (1, 6, 5, float("nan"), "user", "second"),
        (1, None, 5, 1.0, "user", "no id"),
    ]
    assert collect_branch_paths(spark, rows, None, tree_bytes) == [
        (1, 1, ["orphan", "no id"]),
        (1, 2, ["orphan", "first"]),
    ]


def test_ranks_all_branches_of_wide_tree_across_partitions(strained_spark):
    replies = [
        (1, node, 0, float(node % 7), "assistant", str(node)) for node in range(1, 301)
    ]
    rows = [
        (1, 0, None, 0.0, "user", "q"),
        (2, 0, None, 0.0, "user", "alone"),
        *replies,
    ]
    ranked_replies = sorted(replies, key=lambda reply: (-reply[3], reply[1]))
    expected = [
        (1, rank, ["q", reply[5]]) for rank, reply in enumerate(ranked_replies, 1)
    ]
    assert collect_branch_paths(strained_spark, rows, None, 100_000) == [
        *expected,
        (2, 1, ["alone"]),
    ]


def test_format_turns_returns_one_row_per_turn(spark):
    rows = [
        (1, 1, None, 0.0, "user", "q"),
        (1, 2, 1, 1.0, "assistant", "worse"),
        (1, 3, 1, 2.0, "assistant", "ok"),
    ]
    assert collect_sorted_rows(
        format_turns(create_test_df(spark, rows, MESSAGES_SCHEMA)),
        "position",
        "block",
        "loss_length",
    ) == [
        (0, "### user: q</turn>\n", None),
        (1, "### assistant: ok</turn>\n", 2),
    ]


def test_texts_are_shuffled_once(strained_spark, tmp_path, capsys):
    rows = [(1, 1, None, 0.0, "user", "q", 0), (1, 2, 1, 0.0, "assistant", "a", 1)]
    create_test_df(
        strained_spark, rows, f"{MESSAGES_SCHEMA}, turn bigint"
    ).write.parquet(str(tmp_path / "chats"))
    chats_df = strained_spark.read.parquet(str(tmp_path / "chats"))
    for formatted_df in (format_logs(chats_df), format_conversations(chats_df)):
        formatted_df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        assert (
            sum(
                "text#" in columns or "block#" in columns for columns in exchange_inputs
            )
            == 1
        )


def test_empty_input_returns_no_rows(spark):
    assert format_logs(create_test_df(spark, [], TURNS_SCHEMA)).collect() == []
    assert (
        format_conversations(
            to_reply_chains(create_test_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
