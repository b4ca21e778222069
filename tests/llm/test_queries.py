"""Compare each query, using production parameters, with a Python reference on a full generated corpus."""

import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from jobflow.llm import queries
from jobflow.llm.license_templates import KEY_PHRASES
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.test_exact_dedup import reference_duplicate_groups
from tests.llm.test_jaccard import reference_jaccard_report
from tests.llm.test_licenses import find_phrase_positions
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import reference_pieces
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_entities
from tests.llm.test_quality import reference_counts
from tests.llm.test_url_filter import reference_verdict
from tests.llm.test_warc import reference_report


def licenses(docs, _):
    for doc_id, text, _ in docs:
        n_words, matches = find_phrase_positions(text, KEY_PHRASES)
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, n_words, len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def personal_data(docs, _):
    for doc_id, text, _ in docs:
        spans = reference_entities(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        yield doc_id, *counts, sha256(serialised_spans.encode()).hexdigest()


def targets(docs, _):
    doc_sizes = [reference_counts(text)[0] for _, text, _ in docs]
    source_sizes = {
        row[2]: sum(
            size for size, other_row in zip(doc_sizes, docs) if other_row[2] == row[2]
        )
        for row in docs
    }
    source_targets = reference_targets(source_sizes)
    return [
        (row[0], size, source_sizes[row[2]], pytest.approx(source_targets[row[2]]))
        for size, row in zip(doc_sizes, docs)
    ]


# Maps each query to a function that computes its expected leading columns from the document and page rows.
EXPECTED = {
    queries.license_report: licenses,
    queries.archived_pages: lambda _, pages: reference_report(pages),
    queries.url_verdicts: lambda _, pages: [
        (page[0], *reference_verdict(page[1], queries.URL_RULES)) for page in pages
    ],
    queries.source_mix: targets,
    queries.near_copies: lambda docs, _: reference_jaccard_report(docs, 3, 90),
    queries.personal_data_report: personal_data,
    queries.exact_copies: lambda docs, _: reference_duplicate_groups(docs),
    queries.quality_verdicts: lambda docs, _: [
        (doc_id, *reference_counts(text)) for doc_id, text, _ in docs
    ],
    queries.packed_pieces: lambda docs, _: [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(docs, 1024)
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    docs, pages = (
        list(
            zip(
                *pq.read_table(data_dir / f"{name}.parquet", columns=columns)
                .to_pydict()
                .values()
            )
        )
        for name, columns in (
            ("documents", ["doc_id", "text", "source"]),
            ("pages", ["page_id", "url", "html"]),
        )
    )
    expected = sort_rows(EXPECTED[query](docs, pages))
    actual_df = query(spark, str(data_dir))
    assert (
        collect_sorted_rows(actual_df, *actual_df.columns[: len(expected[0])])
        == expected
    )
