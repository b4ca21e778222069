import random

from corpus_pipeline import STAGES, run
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_prose


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (doc_id, generate_prose(rng, 200), ["a", None][doc_id % 2])
        for doc_id in range(60)
    ]
    clean_rows += [
        (None, generate_prose(rng, 200), "a"),
        (60, generate_prose(rng, 200), None),
    ]
    low_quality_rows = [
        (100, " ### ".join(generate_prose(rng, 100).split()), "a"),
        *EDGE_CASE_DOCUMENTS,
    ]
    exact_duplicates = [(200, clean_rows[0][1].replace(" ", "\t"), "a"), clean_rows[1]]
    near_duplicates = [(300, clean_rows[2][1] + " and more", "a")]
    docs_df = create_documents_df(
        spark, clean_rows + low_quality_rows + exact_duplicates + near_duplicates
    )
    stage_outputs = []
    input_columns = docs_df.columns
    for name, stage in STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df)

    for output_df, expected in zip(
        stage_outputs,
        (
            clean_rows + exact_duplicates + near_duplicates,
            clean_rows + near_duplicates,
            clean_rows,
        ),
    ):
        assert collect_sorted_rows(output_df, "doc_id", "text", "source") == sort_rows(
            expected
        )
    assert collect_sorted_rows(stage_outputs[3].groupBy("source").count()) == [
        (None, 41),
        ("a", 21),
    ]
    assert collect_sorted_rows(
        stage_outputs[4].filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(stage_outputs[3], "doc_id")


def test_handles_empty_corpus_and_single_long_document(spark, tmp_path):
    for name, rows in (
        ("empty", []),
        ("long", [(1, generate_prose(random.Random(1), 100_000), None)]),
    ):
        create_documents_df(spark, rows).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        assert set(collect_sorted_rows(run(spark, str(tmp_path / name)), "doc_id")) == {
            row[:1] for row in rows
        }
