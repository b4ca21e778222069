"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Callable
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct, xxhash64

from jobflow.sources.files import Location
from jobflow.sources.scratch import materialize_with_count

# Composite keys: user and package ids are unique only within an organization.
USER_KEYS = ["organization_id", "user_id"]
PACKAGE_KEYS = ["organization_id", "package_id"]

# Maximum number of key hashes (bigints) that ``prefilter_by_keys`` broadcasts.
MAX_NARROWING_KEYS = 2_000_000
# Below this input size in bytes, joining directly is faster than prefiltering.
PREFILTER_THRESHOLD_CONF = "spark.jobflow.filterFromBytes"
DEFAULT_PREFILTER_THRESHOLD_BYTES = 64 * 2**20


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small and otherwise splits the skewed
    partition. However, it skips the split if an adjacent aggregate or join shares this join's partitioning.
    To prevent that, join on copies of the keys that the optimizer treats as different expressions.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_copies = {f"_{key}": greatest(key, key) for key in join_keys}
    return (
        rows.withColumns(key_copies)
        .join(table.withColumns(key_copies).drop(*join_keys), list(key_copies), how)
        .drop(*key_copies)
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Prefilter ``rows`` to the keys in ``keys_df`` before a join. Non-matching rows may remain.

    A broadcast semi join on the distinct key hashes lets a batch or selective query scan a large table
    without shuffling it. ``rows`` is returned unfiltered if it is small or there are too many keys to
    broadcast. ``keys_df`` is evaluated an extra time, so it should be cheap to compute or materialized.
    """
    if not is_large(rows):
        return rows
    key_hash = xxhash64(
        *[col(key).cast("string") for key in ([on] if isinstance(on, str) else on)]
    )
    distinct_hashes, key_count = materialize_with_count(
        keys_df.select(key_hash.alias("_wanted")).distinct()
    )
    if key_count > MAX_NARROWING_KEYS:
        return rows
    return rows.join(
        broadcast(distinct_hashes), key_hash == col("_wanted"), "left_semi"
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether the total input file size of ``rows`` reaches the prefilter threshold."""
    spark = rows.sparkSession
    threshold_bytes = int(
        spark.conf.get(PREFILTER_THRESHOLD_CONF, str(DEFAULT_PREFILTER_THRESHOLD_BYTES))
    )
    file_sizes = (Location(spark, unquote(file)).size() for file in rows.inputFiles())
    return any(total >= threshold_bytes for total in accumulate(file_sizes, initial=0))


def add_match_flag(
    rows: DataFrame, table: DataFrame, on: str | list[str], flag: str, hot: bool = True
) -> DataFrame:
    """Add a boolean column named by ``flag`` indicating whether each row's key exists in ``table``.

    Keys in ``table`` must be unique. If ``rows`` cannot have hot keys, pass ``hot=False`` to use a plain
    join that preserves its partitioning.
    """
    lookup_keys = table.select(on).withColumn(flag, lit(True))
    joined = (
        lookup_join(rows, lookup_keys, on)
        if hot
        else rows.join(lookup_keys, on, "left")
    )
    return joined.withColumn(flag, col(flag).isNotNull())


def first_per_key(
    rows: DataFrame, keys: list[str], order_by: list[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` (nulls first), with any per-key ``aggregates``."""
    return _one_per_key(F.min, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: list[str], order_by: list[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` (nulls first), with any per-key ``aggregates``."""
    return _one_per_key(F.max, rows, keys, order_by, aggregates)


def _one_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    aggregates: tuple[Column, ...],
) -> DataFrame:
    # Unlike a window, partial aggregation reduces a hot key to one row per task before the shuffle.
    value_columns = [name for name in rows.columns if name not in keys + order_by]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_columns)).alias("_chosen"), *aggregates
    )
    return aggregated.select("*", "_chosen.*").drop("_chosen")
