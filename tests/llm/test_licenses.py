import random
import re

from jobflow.llm.license_templates import KEY_PHRASES, NOTICES, Template
from jobflow.llm.licenses import scan_licenses
from tests.comparison import sort_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    create_documents_df,
    make_document_rows,
    generate_prose,
)


def find_phrase_positions(text: str | None, templates) -> tuple[int, list[tuple]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(template.label, template.text.split()) for template in templates]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), sorted(matches)


def test_exact_phrase_spans_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "public_license",
        "All",
        "rights reserved",
        "ccé",
        "x",
        "LİCENSE",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(" \n.@`")
            for _ in range(rng.randint(1, 40))
        )
        for _ in range(150)
    ]
    rows = (
        make_document_rows(
            [*texts, "cc by " * 5000 + "x " * 200_000 + "all rights reserved"]
        )
        + EDGE_CASE_DOCUMENTS
    )
    rows += [(None, "cc by", "a"), (None, "cc by", "a"), (None, "x cc by", "a")]
    templates = (
        *KEY_PHRASES,
        Template("stutter", "cc by cc by"),
        Template("single", "reserved"),
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            sorted((span.start, span.label) for span in row.spans),
        )
        for row in scan_licenses(create_documents_df(spark, rows), templates).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *find_phrase_positions(text, templates)) for doc_id, text, _ in rows
    )


def test_matches_edited_notice_as_one_span_and_ignores_reordered_notice(spark):
    notice = next(template for template in NOTICES if template.label == "mit").text
    edited_notice = notice.replace("any person", "any natural or legal person").replace(
        "hereby ", ""
    )
    clauses = notice.split(",")
    texts = [
        f"one two {notice} end",
        edited_notice,
        ",".join(reversed(clauses)),
        clauses[0],
        generate_prose(random.Random(1), 3000),
    ]
    results_by_id = {
        row.doc_id: row
        for row in scan_licenses(
            create_documents_df(spark, make_document_rows(texts))
        ).collect()
    }
    assert [(span.start, span.end, span.score) for span in results_by_id[0].spans] == [
        (2, 51, 1.0)
    ]
    assert (
        len(results_by_id[1].spans) == 1
        and results_by_id[1].labels == ["mit"]
        and 0.85 < results_by_id[1].score < 1
    )
    assert [
        (results_by_id[doc_id].labels, results_by_id[doc_id].score)
        for doc_id in (2, 3, 4)
    ] == [([], 0.0)] * 3


def test_handles_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
