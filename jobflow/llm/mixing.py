"""Mix sources to target weights using balanced sampling.

A source's target determines the expected number of copies of each of its documents, e.g. 1.4. The integer part
is always included, and the cube method (see ``cube``) samples the fractional parts so that both word and document
counts meet their targets. Sources are partitioned into blocks that run the flight phase independently. The few
undecided units of many blocks are then merged for another flight phase, until only one small landing phase per
source remains. Only ids and sizes are shuffled.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from jobflow.functions.columns import named_struct
from jobflow.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from jobflow.llm.rows import document_key, to_keyed_rows, repeat_rows
from jobflow.llm.texts import WORD_PATTERN, match_count, null_to_empty
from jobflow.operators.keyed import lookup_join
from jobflow.sources.scratch import materialize_as_table


def plan_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, text, source) to include in the mix.

    Returns one row per input row: doc_id, source, size, source_size, target, copies and taken.

    Sizes are in words, and ``taken`` is size times copies. ``weights`` has columns source and weight. Options:

    - ``volume`` (1): total target as a multiple of the input word count, split among sources by weight.
    - ``max_copies`` (3): caps each target at this multiple of its source's size; the excess is redistributed.
    - ``seed`` (0): results are deterministic for a given seed, regardless of partitioning.
    - ``block_units`` (2048): documents per block in the flight phase.

    A source's sampled word count differs from its target by at most half of its longest document. Null is treated
    as a regular source. A source without a positive weight is not sampled, and multiple weights for a source are
    summed. A null or empty text has size 0, and texts are never truncated. Duplicate rows and rows with null or
    duplicate ids each count and get their own result. Other columns are ignored, and empty input gives an empty
    result.
    """
    rows = repeat_rows(_sample_units(docs, weights, **options), "n_rows", "repeat")
    copies = expr("(copies + repeat) div n_rows")
    return rows.select(
        "key.document.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample ``docs`` according to the copy counts from ``plan_mix``, keeping all columns.

    Rows with the same id, text and source are treated as duplicates, and one of them is used for all copies.
    """
    copy_counts = (
        _sample_units(docs, weights, **options)
        .filter("copies > 0")
        .select("key", "copies")
    )
    rows = (
        to_keyed_rows(docs, _unit_key(), copy_counts)
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    return repeat_rows(rows, "copies", "copy").select("row.*")


def _unit_key() -> Column:
    return named_struct(document=document_key(), source=col("source"))


def _sample_units(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1,
    max_copies: int = 3,
    seed: int = 0,
    block_units: int = 2048,
) -> DataFrame:
    """Compute the total ``copies`` of each sampling unit: a document and its duplicates, ``n_rows`` rows in all."""
    if block_units < 4 * LANDING_UNITS:
        raise ValueError(f"a block needs at least {4 * LANDING_UNITS} units")
    units = materialize_as_table(
        docs.groupBy(
            _unit_key().alias("key"),
            match_count(null_to_empty(), WORD_PATTERN).alias("size"),
        )
        .agg(count("*").alias("n_rows"))
        .withColumn("origin", struct("key.source"))
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(struct("source").alias("origin"))
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize_as_table(
        units.groupBy("origin")
        .agg(
            F.sum(col("size") * col("n_rows")).alias("source_size"),
            count("*").alias("n_units"),
        )
        .join(weights, "origin", "left")
        .withColumn("weight", zeroifnull("weight").cast("double"))
    )
    targets = sources.withColumn(
        "target", _source_target_size(sources, volume, max_copies)
    )
    expected = col("n_rows") * zeroifnull(try_divide("target", "source_size"))
    units = lookup_join(units, targets, "origin").withColumns(
        {"copies": floor(expected), "chance": expected % 1}
    )
    max_units = sources.agg(F.max("n_units")).first()[0] or 0
    sample = _draw_balanced_sample(
        units.filter("chance > 0"), max_units, block_units, seed
    ).withColumn("drawn", lit(1))
    return units.join(sample, "key", "left").withColumn(
        "copies", col("copies") + zeroifnull("drawn")
    )


def _source_target_size(sources: DataFrame, volume: float, max_copies: int) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    size_cap = (max_copies * col("source_size")).cast("double")
    weight = col("weight")
    level, n_capped = 0.0, None
    while True:
        is_capped = size_cap <= level * weight
        remaining_words = volume * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, size_cap))
        )
        words_per_weight = try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        new_level, new_n_capped = sources.agg(
            words_per_weight, count_if(is_capped)
        ).first()
        if new_level is None or new_n_capped == n_capped:
            return least(size_cap, level * weight)
        level = max(new_level, level)
        n_capped = new_n_capped


def _draw_balanced_sample(
    units: DataFrame, max_units: int, block_units: int, seed: int
) -> DataFrame:
    """Sample units with inclusion probability ``chance`` and return the selected keys."""
    # Units are sorted by two hashes before sampling, so the result does not depend on input order.
    undecided = units.select("key", "origin", "n_units", "size", "chance").withColumns(
        {"lot": xxhash64(lit(seed), "key"), "second_lot": F.hash("key")}
    )
    selected_dfs, units_per_block = [], block_units
    while True:
        blocks = undecided.withColumn(
            "n_blocks", ceil(col("n_units") / units_per_block)
        )
        blocks = blocks.withColumn("block", pmod("lot", "n_blocks"))
        updated = materialize_as_table(
            blocks.groupBy("origin", "block").applyInArrow(_sample_block, blocks.schema)
        )
        selected_dfs.append(updated.filter("chance = 1").select("key"))
        if max_units <= units_per_block:
            return reduce(DataFrame.union, selected_dfs)
        undecided = updated.filter("chance > 0 and chance < 1")
        units_per_block *= block_units // LANDING_UNITS


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if it is its source's only remaining block."""
    block = block.sort_by([("lot", "ascending"), ("second_lot", "ascending")])
    sizes = block["size"].to_numpy().astype(float)
    probs = run_flight_phase(
        block["chance"].to_numpy(),
        sizes,
        np.random.default_rng([abs(block["lot"][0].as_py()), len(block)]),
    )
    if block["n_blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
