import random
from collections import Counter

import numpy as np
import pytest

from jobflow.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from jobflow.llm.mixing import mix, plan_mix
from jobflow.llm.queries import rotating_weights
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    create_test_df,
    split_words,
)


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "b", "small", "\uffff", "😀", None],
        [60, 10, 10, 1, 7, 4, 8],
        k=1200,
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    return (
        rows
        + EDGE_CASE_DOCUMENTS
        + [
            (5000, None, "wordless"),
            (5001, "w " * 20_000, "hot"),
            *[(5002, "w w", "Z")] * 300,
        ]
    )


def test_sources_meet_word_and_document_targets(spark):
    rows = make_skewed_corpus()
    docs_df = create_documents_df(spark, rows)
    plan_rows = plan_mix(docs_df, rotating_weights(docs_df), block_units=64).collect()
    assert sort_rows((row.doc_id, row.size) for row in plan_rows) == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(
        0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in plan_rows
    )
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / max(source_sizes[source], 1)
            )
            < 2
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = create_documents_df(spark, make_skewed_corpus())
    weights_df = create_test_df(
        spark,
        [("hot", 1.0), ("Z", 0.5), ("Z", 0.5), (None, 1.0), ("b", None)],
        "source string, weight double",
    )
    expected_copies = Counter()
    for row in plan_mix(docs_df, weights_df, volume=0.5).collect():
        expected_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix(docs_df.repartition(7), weights_df, volume=0.5)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(collect_sorted_rows(mixed_df, "doc_id", "source")) == +expected_copies
    )
    assert {source for _, source in +expected_copies} == {"hot", "Z", None}


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probabilities = rng.random(60)
    sizes = rng.integers(0, 5, 60).astype(float) ** 3
    flight_results = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(2000)]
    )
    assert ((flight_results > 0) & (flight_results < 1)).sum(
        axis=1
    ).max() <= LANDING_UNITS
    assert flight_results.sum(axis=1) == pytest.approx(
        probabilities.sum()
    ) and flight_results @ sizes == pytest.approx(probabilities @ sizes)
    assert flight_results.mean(axis=0) == pytest.approx(probabilities, abs=0.04)
    assert set(run_landing_phase(flight_results[0], sizes)) == {0, 1}


def test_handles_empty_input_and_corpus_without_words(spark):
    for rows, expected in (([], []), ([(1, None, None)], [(1, None, 0, 0, 0.0, 0, 0)])):
        docs_df = create_documents_df(spark, rows)
        assert (
            collect_sorted_rows(plan_mix(docs_df, rotating_weights(docs_df)))
            == expected
        )
