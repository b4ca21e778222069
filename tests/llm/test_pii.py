"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import random
import re
from collections import Counter
from math import log2

from jobflow.llm.pii import sanitise
from tests.comparison import sort_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "card":
        return (
            12 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]))
            % 10
            == 0
        )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_entities(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda span: span[1],
    )


def test_detected_entities_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.example",
        "x_",
        "@",
        "10.0.0.255",
        "256",
        "0000000000001",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
    ]
    texts = [
        "".join(rng.choices([*fragments, *" .-+é😀\n7"], k=rng.randint(1, 12)))
        for _ in range(1500)
    ]
    rows = (
        make_document_rows(texts)
        + EDGE_CASE_DOCUMENTS
        + [(None, "a@b.example", None)] * 2
    )
    actual = [
        (
            row.doc_id,
            [tuple(span) for span in row.spans if span.kind in REFERENCE_PATTERNS],
        )
        for row in sanitise(create_documents_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_entities(text)) for doc_id, text, _ in rows
    )


def test_handles_very_long_texts_and_overlapping_entities(spark):
    long_runs = f"{'a' * 300_000} {'1' * 300_000} {'1 ' * 100_000}x @ "
    texts = [
        long_runs + "é a@b" + ".c" * 50_000,
        "😀 a@b.example, " * 20_000,
        "to 4111111111111111@b.example.\n",
        None,
    ]
    sanitised_by_id = {
        row.doc_id: row.sanitised
        for row in sanitise(
            create_documents_df(spark, make_document_rows(texts))
        ).collect()
    }
    assert sanitised_by_id == {
        0: long_runs + "é [EMAIL]",
        1: "😀 [EMAIL], " * 20_000,
        2: "to [EMAIL][CARD].\n",
        3: "",
    }


def test_generalises_or_removes_quasi_identifiers(spark):
    background_texts = [f"write to the market of town {i}" for i in range(200)]
    pii_texts = [
        f"write to Marwick Zyxq of the town at mz@b.example {suffix}"
        for suffix in "!?;"
    ]
    distant_name_text = "Zyxq" + " the" * 100 + " MZ@b.example"
    duplicate_texts = ["Onceonly at once@b.example"] * 5
    rows = make_document_rows(
        [
            *pii_texts,
            distant_name_text,
            "Marwick has no address here",
            *duplicate_texts,
            *background_texts,
        ]
    )
    results_by_id = {
        row.doc_id: row for row in sanitise(create_documents_df(spark, rows)).collect()
    }
    assert (
        results_by_id[0].sanitised == "write to Mar* [REMOVED] of the town at [EMAIL] !"
    )
    assert [tuple(span) for span in results_by_id[0].spans] == [
        ("generalised", 9, 16),
        ("removed", 17, 21),
        ("email", 37, 49),
    ]
    assert results_by_id[3].sanitised == "[REMOVED]" + " the" * 100 + " [EMAIL]"
    assert results_by_id[5].sanitised == "[REMOVED] [REMOVED] [EMAIL]"
    assert all(
        results_by_id[doc_id].sanitised == text and not results_by_id[doc_id].spans
        for doc_id, text, _ in rows
        if "@" not in text
    )


def test_sanitises_names_with_low_document_frequency(spark):
    background_texts = [f"write to the market of town {i}" for i in range(200)]
    pii_texts = [
        "write to Zyxq zq@a.example",
        "write to Quorv qv@b.test",
        "write to Quorv qv@b.test!",
    ]
    sanitised_by_id = {
        row.doc_id: row.sanitised
        for row in sanitise(
            create_documents_df(spark, make_document_rows(pii_texts + background_texts))
        ).collect()
    }
    assert [sanitised_by_id[doc_id] for doc_id in range(3)] == [
        f"write to [REMOVED] [EMAIL]{suffix}" for suffix in ("", "", "!")
    ]


def test_sanitises_names_regardless_of_position(spark):
    background_texts = [
        f"write to the market of town {i} 999.1.1.1" for i in range(200)
    ]
    filler = " the" * 500
    distant_name_texts = [f"Zyxq{filler} zq@a.example{suffix}" for suffix in "!?;"]
    pii_texts = [
        *distant_name_texts,
        "Quorv 999.1.1.1 10.0.0.7",
        "the4111111111111111",
        "5555555555554444the",
    ]
    rows = make_document_rows(pii_texts + [f"{text} 555" for text in background_texts])
    sanitised_by_id = {
        row.doc_id: row.sanitised
        for row in sanitise(create_documents_df(spark, rows)).collect()
    }
    assert sanitised_by_id[0] == f"[REMOVED]{filler} [EMAIL]!"
    assert sanitised_by_id[3] == "[REMOVED] 999.1.1.1 [IP]"
    assert (sanitised_by_id[4], sanitised_by_id[5]) == (
        "[REMOVED][CARD]",
        "[CARD][REMOVED]",
    )


def test_quasi_identifiers_match_all_pairs_reference(spark):
    rng = random.Random(2)
    email_groups = [
        [f"u{i}@b.example", f"v{i // 2}@b.example", f"x{i}@b.example"]
        for i in range(40)
    ]
    docs = [
        (
            [f"w{int(rng.paretovariate(0.4))}x" for _ in range(80)],
            rng.choice(email_groups) if i % 3 == 0 else [],
        )
        for i in range(300)
    ]
    docs += docs[:10] * 4
    term_counts = Counter(term for terms, _ in docs for term in set(terms))
    entity_counts = Counter(entity for _, entities in docs for entity in entities)
    cooccurrence_counts = Counter(
        (entity, term)
        for terms, entities in docs
        for entity in entities
        for term in set(terms)
    )

    def is_quasi_identifier(entity: str, term: str) -> bool:
        prior = entity_counts[entity] / len(docs)
        return log2(
            (cooccurrence_counts[entity, term] + prior)
            / (term_counts[term] + 1)
            / prior
        ) > 0.8 * log2(1 / prior)

    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    texts = [
        " ".join([" ".join(terms).translate(digits_to_letters), *entities])
        for terms, entities in docs
    ]
    expected = {
        doc_id: [
            term.translate(digits_to_letters)
            for term in terms
            if any(is_quasi_identifier(entity, term) for entity in entities)
        ]
        for doc_id, (terms, entities) in enumerate(docs)
    }
    actual = {
        row.doc_id: [
            texts[row.doc_id][span.start : span.end]
            for span in row.spans
            if span.kind != "email"
        ]
        for row in sanitise(
            create_documents_df(spark, make_document_rows(texts))
        ).collect()
    }
    assert any(expected.values()) and actual == expected


def test_sanitises_all_names_in_long_email_list(spark):
    names = [f"zq{i}" for i in range(10_000)]
    contacts_text = " ".join([*names, *[f"{name}@b.example" for name in names]])
    rows = make_document_rows(
        [contacts_text, contacts_text + "!", *[f"town {i}" for i in range(200)]]
    )
    sanitised_by_id = {
        row.doc_id: row.sanitised
        for row in sanitise(create_documents_df(spark, rows)).collect()
    }
    assert Counter(sanitised_by_id[0].split()) == {
        "[REMOVED]": len(names),
        "[EMAIL]": len(names),
    }


def test_handles_empty_input(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
