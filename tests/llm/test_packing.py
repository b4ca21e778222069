import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from jobflow.llm.genetic import Island
from jobflow.llm.packing import (
    SearchConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from jobflow.llm.tokens import Encoder
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    generate_prose,
    create_test_df,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def read_tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_pieces(rows: list[tuple], max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    pieces = []
    for doc_id, text, _ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -max_tokens))
        ):
            start = max(end - max_tokens, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return sort_rows(pieces)


def make_exact_fit_lengths(n_bins: int) -> list[int]:
    """Return lengths that exactly fill bins of size 1,000, three per bin. Best-fit decreasing misses this optimum."""
    rng = random.Random(1)
    pairs = [(rng.randint(380, 490), rng.randint(250, 260)) for _ in range(n_bins)]
    return [
        length
        for large, small in pairs
        for length in (large, small, 1000 - large - small)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name, data_root):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x0b\x00\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000",
        "  ",
        " ",
        "'s",
        "'",
        "<|endoftext|>",
    ]
    fragments += [
        "the",
        "7",
        "é",
        "à",
        "中",
        "😀",
        "e\u0301",
        *map(chr, rng.sample(range(0x21, 0x180), 30)),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)
    ] + ["a" * 50_000, " " * 5000]
    texts += [
        " ".join(
            f"a{chr(codepoint)}1{chr(codepoint)}!" for codepoint in range(0x21, 0x200)
        )
    ]
    texts += (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")["text"].to_pylist()
        * 2
    )
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for input_texts in (texts, [""], ["", ""], ["x"]):
        actual = [
            token_ids
            for batch in encoder.encode(pa.array(input_texts))
            for token_ids in batch.to_pylist()
        ]
        assert actual == [
            encoding.ids
            for encoding in tokenizer.encode_batch(
                input_texts, add_special_tokens=False
            )
        ]


def test_sequences_contain_all_pieces_without_gaps(spark):
    rng = random.Random(2)
    texts = [generate_prose(rng, rng.randint(1, 60)) for _ in range(300)] + [
        " a" * n for n in (62, 63, 64, 127, 30_000)
    ]
    rows = make_document_rows(texts) + EDGE_CASE_DOCUMENTS
    packed_df = pack_pieces(
        split_into_pieces(create_documents_df(spark, rows), max_tokens=64),
        64,
        SearchConfig(shard_pieces=120),
    )
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == reference_pieces(rows, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    n_tokens = sum(row.length for row in pieces)
    assert (
        sum(map(len, sequences.values())) == 4 * n_tokens
        and max(map(len, sequences.values())) == 4 * 64
    )
    assert len(sequences) <= 1.02 * n_tokens / 64


def test_genetic_search_outperforms_best_fit_decreasing_and_is_deterministic(spark):
    pieces_df = create_test_df(
        spark,
        [
            (doc_id, 0, length)
            for doc_id, length in enumerate(make_exact_fit_lengths(40))
        ],
        PIECES_SCHEMA,
    )
    greedy_df = pack_pieces(
        pieces_df, 1000, SearchConfig(islands=1, population=1, epochs=1, children=0)
    )
    genetic_df, rerun_df = (
        pack_pieces(df, 1000, SearchConfig(epochs=3, children=300))
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert collect_sorted_rows(genetic_df) == collect_sorted_rows(
        rerun_df
    ) and genetic_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert len(set(collect_sorted_rows(genetic_df, "sequence_id"))) < len(
        set(collect_sorted_rows(greedy_df, "sequence_id"))
    )


def test_breeding_produces_valid_packings_and_lowers_best_cost():
    lengths = np.array(make_exact_fit_lengths(30))
    island = Island(lengths, 1000, 6, np.random.default_rng(1))
    island.settle()
    initial_best_cost = island.ranked()[0][0]
    island.breed(300)
    assert island.ranked()[0][0] < initial_best_cost
    for (n_bins, _), packing in island.ranked():
        bin_loads = np.bincount(packing, lengths)
        assert (
            len(bin_loads) == n_bins and 0 < bin_loads.min() and bin_loads.max() <= 1000
        )


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_test_df(spark, [(1, 0, length)], PIECES_SCHEMA))


def test_handles_empty_input(spark):
    assert (
        pack_pieces(split_into_pieces(create_documents_df(spark, []))).collect() == []
    )
