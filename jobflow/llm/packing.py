"""Best-fit packing of documents into training sequences, using an island-model grouping genetic algorithm.

Documents are split only if they exceed the sequence length. Full-length pieces need no packing. The rest are
ranked by length and distributed round-robin into bounded shards, so every shard has the corpus's length
distribution. Each shard is packed by several islands (see ``genetic``), each processed as a separate group.
Between epochs, a shuffle migrates every island's best packing to the next island in a ring topology. The search
uses only lengths, never tokens.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from jobflow.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from jobflow.llm.genetic import Island
from jobflow.llm.texts import null_to_empty
from jobflow.llm.tokens import Encoder
from jobflow.operators.ordered import with_global_row_number
from jobflow.sources.scratch import materialize_as_table

_ID_BYTES = 4
_PACKING_SCHEMA = "shard bigint, island int, rank int, n_bins int, spread bigint, lengths array<int>, bins array<int>"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search parameters. ``children`` is the number of offspring per island per epoch."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    children: int = 50
    seed: int = 0


def split_into_pieces(
    docs: DataFrame,
    max_tokens: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and split them into pieces: doc_id, piece (0-based), start, length and ids.

    A document is encoded as its token ids followed by ``end_id``. If longer than ``max_tokens``, it is split into
    pieces of that length, of which the first may be shorter. ``ids`` is binary, little-endian uint32. The tokenizer
    file is read on the driver and defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    A null or empty text is encoded as ``end_id`` alone. Texts are never truncated. Duplicate rows and rows with
    null or duplicate ids each get their own pieces. Other columns are ignored, and empty input gives an
    empty result.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    # Safe to broadcast: the vocabulary size is independent of the corpus size.
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )
    schema = (
        docs.select("doc_id").schema.toDDL()
        + ", piece int, start bigint, length bigint, ids binary"
    )
    tokenize_and_split = partial(
        _tokenize_and_split_batches,
        tokenizer=tokenizer,
        max_tokens=max_tokens,
        end_id=end_id,
    )
    return docs.select("doc_id", null_to_empty().alias("text")).mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 1024, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each row of ``pieces`` (doc_id, piece, length, ...) a sequence_id and an offset within that sequence.

    Pieces are laid out contiguously from offset 0. No shard uses more sequences than best-fit decreasing would,
    and results are deterministic. Ties in length are broken by doc_id and piece, nulls first. Duplicate rows are
    packed individually. Existing sequence_id and offset columns are replaced, and all others are preserved. Empty
    input gives an empty result. Raises ValueError if a length is null or outside 1 to ``max_tokens``.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(struct("*").alias("it"))
    indexed = materialize_as_table(
        wrapped.withColumn("row", monotonically_increasing_id())
    )
    sizes = indexed.select(
        "row", col("it.length").cast("int").alias("length"), "it.doc_id", "it.piece"
    )
    length, rank = col("length"), col("place")
    n_short, n_invalid = sizes.agg(
        count_if(length < max_tokens),
        count("*") - count_if(length.between(1, max_tokens)),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have between 1 and {max_tokens} tokens"
        )

    ranked = with_global_row_number(
        sizes, ["length", "doc_id", "piece", "row"], "place"
    )
    ranked = materialize_as_table(
        ranked.select("row", "length", (rank - 1).alias("place"))
    )
    short_pieces = ranked.filter(length < max_tokens)
    longest_first = Window.partitionBy("sequence_id").orderBy(desc("place"))
    packed = short_pieces.join(
        _assign_sequence_ids(short_pieces, n_short, max_tokens, search), "place"
    ).select(
        "row",
        "sequence_id",
        (F.sum(length).over(longest_first) - length).alias("offset"),
    )
    full_pieces = ranked.filter(length == max_tokens).select(
        "row", rank.alias("sequence_id"), lit(0).alias("offset")
    )
    return indexed.join(packed.unionByName(full_pieces), "row").select(
        "it.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the output of ``pack_pieces`` into one row per sequence: sequence_id, ids, doc_ids and offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .withColumns(
            {
                "ids": ids,
                "doc_ids": col("pieces.doc_id"),
                "offsets": col("pieces.offset"),
            }
        )
        .drop("pieces")
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Use large batches because they have a higher proportion of repeated words.
    for batch in split_batches(batches, 32 * 2**20):
        # Cache the encoder in the broadcast value, which a worker reuses across tasks.
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
        row_offset = 0
        for ids in tokenizer.value["encoder"].encode(batch["text"].cast(pa.string())):
            yield _split_token_ids(
                batch["doc_id"].slice(row_offset, len(ids)), ids, max_tokens, end_id
            )
            row_offset += len(ids)


def _split_token_ids(
    doc_ids: pa.Array, ids: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    token_counts = ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(
        ids.flatten().to_numpy(), np.cumsum(token_counts), end_id
    ).astype("<u4", copy=False)
    n_pieces = token_counts // max_tokens + 1
    doc_idx = np.repeat(np.arange(len(ids)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    first_length = token_counts[doc_idx] % max_tokens + 1
    length = np.where(piece_idx == 0, first_length, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": first_length + piece_idx * max_tokens - length,
            "length": length,
            "ids": binary_array(tokens, lengths_to_offsets(length) * _ID_BYTES),
        }
    )


def _assign_sequence_ids(
    short_pieces: DataFrame, n_short: int, capacity: int, search: SearchConfig
) -> DataFrame:
    """Pack the short pieces and map each one's rank (``place``) to a sequence_id less than ``n_short``."""
    n_shards = max(ceil(n_short / search.shard_pieces), 1)
    island = col("island")
    # Islands are small but CPU-bound, so derive the task count from the island count rather than the data size.
    n_tasks = min(
        n_shards * search.islands,
        int(short_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    packings = (
        short_pieces.groupBy((col("place") % n_shards).alias("shard"))
        .agg(sort_array(collect_list("length")).alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(search.islands - 1))))
    )
    destinations = when(
        col("rank") == 0, array(island, (island + 1) % search.islands)
    ).otherwise(array(island))
    for epoch in range(search.epochs):
        migrated = (
            packings.withColumn("island", explode(destinations)) if epoch else packings
        )
        islands = migrated.repartition(n_tasks, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = islands.applyInArrow(
            _make_epoch_function(epoch, capacity, search), _PACKING_SCHEMA
        )
    best = (
        packings.filter("rank = 0")
        .groupBy("shard")
        .agg(F.min(struct("n_bins", "spread", "bins")).alias("best"))
    )
    return best.select("shard", posexplode("best.bins").alias("item", "bin")).select(
        (col("item").cast("bigint") * n_shards + col("shard")).alias("place"),
        (col("bin").cast("bigint") * n_shards + col("shard")).alias("sequence_id"),
    )


def _make_epoch_function(
    epoch: int, capacity: int, search: SearchConfig
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that evolves an island's packings for one epoch. The first epoch receives only lengths."""

    def evolve(packings: pa.Table) -> pa.Table:
        seed = [
            search.seed,
            epoch,
            packings["shard"][0].as_py(),
            packings["island"][0].as_py(),
        ]
        lengths = packings["lengths"][0].values.to_numpy().astype(np.int64)
        island = Island(
            lengths, capacity, search.population, np.random.default_rng(seed)
        )
        if epoch:
            for packing in sorted(
                (bins.values.to_numpy() for bins in packings["bins"]),
                key=np.ndarray.tobytes,
            ):
                island.admit(packing)
        else:
            island.settle()
        island.breed(search.children)
        costs, bins = zip(*island.ranked())
        repeated_row = packings.take([0] * len(bins))
        return pa.table(
            {
                "shard": repeated_row["shard"],
                "island": repeated_row["island"],
                "rank": np.arange(len(bins), dtype=np.int32),
                "n_bins": pa.array([n_bins for n_bins, _ in costs], pa.int32()),
                "spread": pa.array([spread for _, spread in costs], pa.int64()),
                "lengths": pa.array([lengths] * len(bins), pa.list_(pa.int64())).cast(
                    pa.list_(pa.int32())
                ),
                "bins": pa.array(
                    [packing.astype(np.int32) for packing in bins], pa.list_(pa.int32())
                ),
            }
        )

    return evolve
