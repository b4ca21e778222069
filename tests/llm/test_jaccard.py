import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from jobflow.llm import jaccard
from jobflow.llm.components import connected_components
from jobflow.llm.incidence import intersection_sizes
from jobflow.llm.jaccard import drop_near_copies, find_similarity_clusters
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    create_documents_df,
    make_document_rows,
    generate_prose,
    create_test_df,
    split_words,
)

REPORT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def reference_jaccard_report(
    rows: list[tuple], width: int, percent: int
) -> list[tuple]:
    tokenized_docs = [split_words(ascii_lower(row[1])) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(shingles_a & shingles_b)
        if n_shared and 100 * n_shared >= percent * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    member_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    ]
    return sort_rows(
        (row[0], len(shingle_sets[i]), min(member_ids[i], default=None), link_counts[i])
        for i, row in enumerate(rows)
    )


def make_near_duplicates() -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(5, 150)) for _ in range(25)]
    for _ in range(250):
        words = rng.choice(texts).split()
        edit_index = rng.randrange(len(words))
        words[edit_index : edit_index + rng.randint(0, 1)] = rng.choices(
            ["x", "X", "y", "the"], k=rng.randint(0, 2)
        )
        texts.append(" ".join(words))
    shared_prefix = generate_prose(rng, 80)
    unique_words = [f"w{i}" for i in range(300)]
    long_text = generate_prose(rng, 60_000)
    texts += [
        f"{shared_prefix} {generate_prose(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    texts += [" ".join(unique_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [" ".join(unique_words[:n]) for n in range(1, 25)] + [
        " ".join(rng.choices("ab", k=12)) for _ in range(60)
    ]
    rng.shuffle(texts)
    return (
        make_document_rows(
            [*texts, long_text, long_text + " more", long_text[: len(long_text) // 2]]
        )
        + EDGE_CASE_DOCUMENTS
        + [(None, texts[0], "a")]
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(3, 90, 1024), (5, 80, 7), (2, 100, 2)]
)
def test_clusters_and_link_counts_match_all_pairs_reference(
    spark, width, percent, block_rows
):
    rows = make_near_duplicates()
    clusters_df = find_similarity_clusters(
        create_documents_df(spark, rows), width, percent / 100, block_rows
    )
    assert collect_sorted_rows(
        clusters_df, *REPORT_COLUMNS
    ) == reference_jaccard_report(rows, width, percent)


def test_clusters_are_unchanged_when_link_counting_is_disabled(spark):
    rows = make_near_duplicates()
    clusters_df = find_similarity_clusters(
        create_documents_df(spark, rows), block_rows=4, count_links=False
    )
    assert collect_sorted_rows(clusters_df, *REPORT_COLUMNS[:3]) == sort_rows(
        row[:3] for row in reference_jaccard_report(rows, 5, 80)
    )


def test_deduplicates_star_cluster_with_linear_work(spark, monkeypatch):
    rng = random.Random(3)
    tile_row_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(rows, tiles, similarity):
        tile_row_counts.append(tiles.select(explode("others")).count())
        return original_multiply(rows, tiles, similarity)

    words = generate_prose(rng, 60).split()
    variants = [
        [*words[:edit_index], f"edit{i}", *words[edit_index + 1 :]]
        for i, edit_index in enumerate(rng.choices(range(60), k=2000))
    ]
    docs_df = create_documents_df(
        spark,
        make_document_rows([" ".join(doc_words) for doc_words in (*variants, words)]),
    )
    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    assert collect_sorted_rows(drop_near_copies(docs_df, block_rows=50), "doc_id") == [
        (0,)
    ]
    assert sum(tile_row_counts) < 2 * 2000


def test_keeps_one_complete_row_per_cluster(spark):
    text = generate_prose(random.Random(2), 100)
    rows = [
        (5, text, "a"),
        (3, text + " end", "b"),
        (3, text + " end", "b"),
        (None, text, "c"),
        (7, "", "d"),
        (8, "", "e"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "source") == [
        (3, "b"),
        (7, "d"),
        (8, "e"),
    ]


def test_intersection_sizes_sum_dense_and_sparse_columns():
    rng = np.random.default_rng(1)
    sets = [
        set(range(rng.integers(50))) | set(rng.integers(5000, size=40).tolist())
        for _ in range(300)
    ]
    rows = pa.array([sorted(values) for values in sets])
    assert intersection_sizes(rows[:170], rows[170:]).tolist() == [
        [len(a & b) for b in sets[170:]] for a in sets[:170]
    ]


def test_connected_components_of_long_chain_and_star(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (1500, leaf) for leaf in range(1000, 2000) if leaf != 1500
    ]
    component_by_node = dict(
        connected_components(
            create_test_df(spark, edges, "node bigint, other bigint")
        ).collect()
    )
    assert (
        len(component_by_node) == 1201
        and len(
            {(node < 1000, component) for node, component in component_by_node.items()}
        )
        == 2
    )
    assert component_by_node[0] != component_by_node[1000]


def test_handles_empty_input(spark):
    assert drop_near_copies(create_documents_df(spark, [])).collect() == []
