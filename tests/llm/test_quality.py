import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from jobflow.llm.label_model import fit_label_model
from jobflow.llm.quality import drop_low_quality, score_quality
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    generate_prose,
    create_test_df,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(
                ["a", "b", "é#", "<", " ", " ", "\n", "\r\n"], k=rng.randint(0, 300)
            )
        )
        for _ in range(200)
    ]
    rows = (
        make_document_rows(
            [
                *texts,
                "a a a",
                "a a a a",
                "spam " * 200_000,
                generate_prose(rng, 200_000),
            ]
        )
        + EDGE_CASE_DOCUMENTS
    )
    scored_df = score_quality(create_documents_df(spark, rows))
    assert collect_sorted_rows(scored_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text, _ in rows
    )
    assert scored_df.filter("base_failed and kept or quality is null").isEmpty()


def test_keeps_documents_with_one_negative_vote_and_drops_those_with_several(spark):
    rng = random.Random(2)
    clean_texts = [generate_prose(rng, 200) for _ in range(40)]
    unpunctuated_text = generate_prose(rng, 200).replace(".", "")
    low_quality_texts = [
        " | ".join(generate_prose(rng, 100).split()),
        "!! ".join(generate_prose(rng, 100).upper().split()),
    ]
    rows = make_document_rows([*clean_texts, unpunctuated_text, *low_quality_texts])
    rows += [rows[0], (None, clean_texts[1], None)]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    assert score_quality(docs_df).filter("doc_id = 40").first().votes.count(-1) == 1
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "source") == sort_rows(
        row for row in rows if row[1] not in low_quality_texts
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    docs_df = create_documents_df(
        spark,
        make_document_rows(
            [generate_prose(rng, rng.randint(50, 400)) for _ in range(500)]
        ),
    )
    assert drop_low_quality(docs_df).count() == 500


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(4)
    positive_accuracies = [0.95, 0.9, 0.7, 0.99, 0.85]
    negative_accuracies = [0.8, 0.6, 0.9, 0.4, 0.75]

    def sample_votes() -> list[int]:
        true_label, accuracies = (
            (1, positive_accuracies)
            if rng.random() < 0.7
            else (-1, negative_accuracies)
        )
        return [
            (
                0
                if rng.random() < 0.2
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        ]

    model = fit_label_model(
        create_test_df(
            spark, [(sample_votes(),) for _ in range(20_000)], "votes array<int>"
        ),
        5,
    )
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(positive_accuracies, abs=0.03)
    assert model.accuracy_on_junk == pytest.approx(negative_accuracies, abs=0.03)


def test_predictions_agree_with_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    predictions_df = (
        score_quality(docs_df)
        .filter("n_words >= 50")
        .select("doc_id", "kept")
        .join(labels_df, "doc_id")
    )
    keep_rate_by_label = dict(
        predictions_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05


def test_handles_empty_input(spark):
    assert drop_low_quality(create_documents_df(spark, [])).collect() == []
