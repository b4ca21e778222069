import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from jobflow.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    generate_prose,
    split_words,
)


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sort_rows(
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            sha256(text.encode()).hexdigest(),
        )
        for text, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    )


def copies() -> list[tuple]:
    rng = random.Random(1)
    base_texts = [generate_prose(rng, rng.randint(1, 300)) for _ in range(30)]
    long_text = generate_prose(rng, 100_000)
    variants = [
        text.replace(" ", rng.choice([" ", "  ", "", "\t", "\u00a0"]))
        for text in rng.choices(base_texts, k=90)
    ]
    return (
        make_document_rows(
            [
                *base_texts,
                *variants,
                long_text,
                long_text + "\n",
                long_text + "x",
                "a" * 4096,
                "a" * 8192,
            ]
        )
        + EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_bytes": 64, "fingerprint": lambda chunk: pmod(F.hash(chunk), 3)}],
)
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, options):
    rows = copies()
    assert collect_sorted_rows(
        find_exact_duplicates(create_documents_df(spark, rows), **options).drop("key")
    ) == reference_duplicate_groups(rows)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        (1, "a b", "x"),
        (3, "a  b", "y"),
        (2, "a b\n", "z"),
        (None, "a\t\tb", "w"),
        (4, "c", "x"),
        (4, "c", "x"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "source") == [
        (2, "a b\n", "z"),
        (4, "c", "x"),
    ]


@given(st.binary(max_size=600), st.integers(1, 40))
def test_chunks_reconstruct_input_and_respect_max_size(data, chunk_bytes):
    chunks = content_defined_chunks(data, chunk_bytes)
    assert b"".join(chunks) == data and max(map(len, chunks)) <= 4 * chunk_bytes


def test_insertion_changes_only_nearby_chunks():
    data = generate_prose(random.Random(1), 20_000).encode()
    chunks_before = content_defined_chunks(data, 256)
    chunks_after = content_defined_chunks(b"inserted" + data, 256)
    assert len(chunks_before) > 100 and len(set(chunks_after) - set(chunks_before)) <= 3


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
