"""End-to-end tests for the CLI commands. All documents, addresses and chat turns are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from jobflow.llm.commands import main
from tests.llm.corpus import generate_prose


def write_parquet(path: Path, /, **columns: list) -> Path:
    pq.write_table(pa.table(columns), path)
    return path


def run_command(command: str, output_dir: Path, **options) -> Path:
    cli_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([*command.split(), *cli_args, f"--output={output_dir / command}"])
    return output_dir / command


def read_sorted_column(path: Path, column_name: str) -> list:
    return sorted(pq.read_table(path)[column_name].to_pylist())


def test_pipeline_converts_raw_documents_to_packed_sequences(spark, tmp_path):
    base_text = generate_prose(random.Random(1), 120)
    unique_text = generate_prose(random.Random(2), 120)
    texts = [base_text, base_text, base_text + " More.", unique_text, "too short"]
    docs_path = write_parquet(
        tmp_path / "docs", doc_id=[1, 2, 3, 4, 5], text=texts, source=["web"] * 5
    )
    for command in ("drop-low-quality", "drop-exact-copies", "drop-near-copies"):
        docs_path = run_command(command, tmp_path, source=docs_path)
    weights_path = write_parquet(tmp_path / "weights", source=["web"], weight=[1.0])
    mixed_path = run_command(
        "mix", tmp_path, source=docs_path, weights=weights_path, volume=2
    )
    sequences = read_sorted_column(
        run_command("pack", tmp_path, source=mixed_path, max_tokens=2048), "doc_ids"
    )
    assert [sorted(doc_ids) for doc_ids in sequences] == [[1, 1, 4, 4]]


def test_commands_apply_url_rules_and_write_and_read_archives(spark, tmp_path):
    pages_path = write_parquet(
        tmp_path / "pages",
        page_id=[1, 2],
        url=["http://a.example/", "http://b.example/"],
        html=["x", "x"],
    )
    rules_path = write_parquet(
        tmp_path / "rules", action=["allow"], host=["a.example"], path=["/"]
    )
    verdicts_path = run_command(
        "judge-urls", tmp_path, source=pages_path, rules=rules_path, default="block"
    )
    assert read_sorted_column(verdicts_path, "verdict") == ["allow", "block"]
    index_path = run_command(
        "archive-pages", tmp_path, source=pages_path, archives=tmp_path / "archives"
    )
    assert read_sorted_column(index_path, "record_type") == ["response", "revisit"]
    assert read_sorted_column(
        run_command("read-archives", tmp_path, archives=tmp_path / "archives"),
        "payload",
    ) == [b"x"]


def test_commands_redact_pii_and_scan_and_report_licenses(spark, tmp_path):
    docs_path = write_parquet(
        tmp_path / "documents.parquet",
        doc_id=[1],
        text=["All rights reserved, ask a@b.example"],
    )
    assert read_sorted_column(
        run_command("sanitise", tmp_path, source=docs_path), "sanitised"
    ) == ["All rights reserved, ask [EMAIL]"]
    assert read_sorted_column(
        run_command("scan-licenses", tmp_path, source=docs_path), "labels"
    ) == [["reserved"]]
    assert read_sorted_column(
        run_command("query license_report", tmp_path, data_dir=tmp_path), "n_base"
    ) == [1]


def test_commands_format_chat_logs_and_trees(spark, tmp_path):
    tree_columns = {"message_id": [1, 2], "parent_id": [None, 1], "score": [0.0, 1.0]}
    chats_path = write_parquet(
        tmp_path / "chats",
        conv_id=[1, 1],
        turn=[0, 1],
        role=["user", "bot"],
        text=["q", "a"],
        **tree_columns,
    )
    for command in ("format-logs", "format-trees"):
        assert read_sorted_column(
            run_command(command, tmp_path, source=chats_path), "formatted"
        ) == ["### user: q</turn>\n### bot: a</turn>\n"]
