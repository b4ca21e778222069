"""Find root-to-leaf paths in reply trees by pointer jumping: each self-join doubles the distance covered."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    nanvl,
    struct,
    when,
    zeroifnull,
)

from jobflow.functions.columns import named_struct
from jobflow.operators import ordered
from jobflow.operators.keyed import (
    first_per_key,
    add_match_flag,
    lookup_join,
    prefilter_by_keys,
)
from jobflow.sources.scratch import materialize_as_table


def message_key(id_column: str = "message_id") -> Column:
    """Return a message's composite key (conv_id, message_id) as a non-null struct."""
    return named_struct(conv_id=col("conv_id"), message_id=col(id_column))


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's best paths: conv_id, branch, score, position and ``message_key``.

    ``messages`` has conv_id, message_id, parent_id and score. Branches are ranked from 1 by highest mean score,
    then longest path, then smallest leaf key; ``max_branches=None`` returns them all. A null or NaN score counts
    as 0. A message whose parent is null or missing is a root. Messages that lead into a cycle are excluded.
    Rows with the same ids are deduplicated, keeping the first by parent and score. A tree may have any number of
    leaves: large sets are ranked in slices.
    """
    edges = messages.select(message_key().alias("message"), "parent_id", "score")
    edges = materialize_as_table(
        first_per_key(edges, ["message"], ["parent_id", "score"])
        .withColumn("conv_id", col("message.conv_id"))
        .select(
            "message",
            when(col("parent_id").isNotNull(), message_key("parent_id")).alias("above"),
            lit(1).cast("bigint").alias("length"),
            zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("total"),
        )
    )
    resolved, jump_tables = _traverse_to_roots(edges)
    parents = edges.select(col("above").alias("message")).distinct()
    # An anti join would be pushed down into each branch of the ``resolved`` union and scan all parents once per pass.
    leaves = (
        add_match_flag(resolved, parents, "message", "is_parent", hot=False)
        .filter("not is_parent")
        .select(
            "message.conv_id",
            "message",
            "length",
            (col("total") / col("length")).alias("score"),
        )
        .withColumns({"weakness": -col("score"), "shortness": -col("length")})
    )
    ranked = ordered.with_window_measures(
        leaves,
        ["conv_id"],
        ["weakness", "shortness", "message"],
        branch=ordered.row_number(),
    )
    selected = (
        ranked if max_branches is None else ranked.filter(col("branch") <= max_branches)
    )
    selected_leaves = selected.select(
        "conv_id", "branch", "score", "message", (col("length") - 1).alias("position")
    )
    return _expand_paths(materialize_as_table(selected_leaves), jump_tables)


def _traverse_to_roots(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Extend each message's partial path up to its root, accumulating ``length`` and ``total`` score.

    Also returns a jump table for each pass k, mapping messages to their ancestor 2 ** k levels ``above``.
    """
    resolved = []
    jump_tables = []
    prev_n_pending = None
    while True:
        resolved.append(paths.filter("above is null"))
        pending = paths.filter("above is not null")
        n_pending = pending.count()
        # In a tree, every pass resolves at least one message, so no progress means the rest lead into cycles.
        if n_pending in (0, prev_n_pending):
            return reduce(DataFrame.union, resolved), jump_tables
        jump_tables.append(pending.select("message", "above"))
        ancestors = reduce(DataFrame.union, resolved, pending).select(
            col("message").alias("above"), struct("*").alias("up")
        )
        paths = materialize_as_table(
            lookup_join(
                pending, prefilter_by_keys(ancestors, pending, "above"), "above"
            ).select(
                "message",
                "up.above",
                (col("length") + zeroifnull("up.length")).alias("length"),
                (col("total") + zeroifnull("up.total")).alias("total"),
            )
        )
        prev_n_pending = n_pending


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path, halving the step each time. Every join at most doubles a path's rows.

    A leaf is added at the largest step that fits its path, so short paths skip the joins that only deep ones need.
    """
    position = col("position")
    paths = leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        step = 2**level
        paths = paths.unionByName(leaves.filter(position.between(step, 2 * step - 1)))
        current = struct("message", position)
        ancestor = named_struct(message=col("above"), position=position - step)
        nodes = when(position >= step, array(current, ancestor)).otherwise(
            array(current)
        )
        paths = lookup_join(paths, jump_table, "message").select(
            "conv_id", "branch", "score", inline(nodes)
        )
    return paths.unionByName(leaves.filter(position == 0))
