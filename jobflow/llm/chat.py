"""Format reply trees as training conversations using only DataFrame functions.

Each turn is formatted as ``### role: text</turn>`` followed by a newline. Control strings in roles and texts are
escaped as a backslash and a letter, so a message cannot inject a turn and the original is always recoverable.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    map_from_entries,
    nullifzero,
    octet_length,
    replace,
    right,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from jobflow.functions.columns import evaluate_once, named_struct
from jobflow.llm.reply_trees import select_best_paths, message_key
from jobflow.llm.rows import repeat_rows
from jobflow.llm.texts import let, null_to_empty
from jobflow.operators.keyed import first_per_key
from jobflow.sources.scratch import materialize_as_table

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
# Escape the backslash first, so that every backslash in escaped text starts one of these sequences.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {":": r"\c"}

# Maximum text size of a tree processed in a single task. Each message counts as at least _MESSAGE_BYTES.
TREE_BYTES = 16 * 2**20
_MESSAGE_BYTES = 16 * 2**10


def format_turns(
    messages: DataFrame, branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Return one row per turn of each selected path: conv_id, branch, score, position, block and loss_length.

    ``messages`` has conv_id, message_id, parent_id, score, role and text. See ``select_best_paths`` for path
    ranking and the handling of ties, missing parents and cycles. ``block`` is the formatted turn. For
    ``trained_role`` turns, the text is the last ``loss_length`` characters before the end marker. No step
    collects a whole conversation into one task, so trees and paths can be of any size.

    A null role or text is treated as empty, texts are never truncated, and null is a valid conv_id. Rows with
    the same IDs are deduplicated, keeping the first by parent, score, role and text. Other columns are ignored,
    and empty input returns an empty result.
    """
    return _join_turns_by_message(
        select_best_paths(messages, branches), messages, trained_role
    )


def format_conversations(
    messages: DataFrame,
    branches: int | None = 1,
    trained_role: str = "assistant",
    tree_bytes: int = TREE_BYTES,
) -> DataFrame:
    """Like ``format_turns``, but return one row per path: conv_id, branch, score, formatted and loss_spans.

    ``loss_spans`` holds the zero-based start and length of each ``trained_role`` text in ``formatted``, in code
    points and, as byte_start and byte_length, in UTF-8 bytes. Trees can be of any size, but each path must fit
    in a single row. ``tree_bytes`` only affects performance: texts of trees up to that size are shuffled once,
    while texts of larger trees are first distributed across all tasks.
    """
    return _format_paths(
        select_best_paths(messages, branches), messages, trained_role, tree_bytes
    )


def format_logs(
    turns: DataFrame, trained_role: str = "assistant", tree_bytes: int = TREE_BYTES
) -> DataFrame:
    """Format linear chat logs (conv_id, turn, role, text) as training conversations.

    Equivalent to ``to_reply_chains`` followed by ``format_conversations``. A chain's parent links depend only on
    its row count, so its path is computed without shuffling any text.
    """
    positions = repeat_rows(turns.groupBy("conv_id").count(), "count", "place")
    links = _add_parent_links(
        positions.select("conv_id", (col("place") + 1).alias("message_id"))
    )
    return _format_paths(
        select_best_paths(links), to_reply_chains(turns), trained_role, tree_bytes
    )


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear chat logs (conv_id, turn, role, text) to trees in which each row replies to the previous one.

    Rows are ordered by turn (nulls last), then by role and text. Duplicates are kept. Each log is sorted in a
    single task.
    """
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    return _add_parent_links(
        turns.select(
            "conv_id", "role", "text", row_number().over(window).alias("message_id")
        )
    )


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and checksums for reconciling them with their source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the texts under the loss mask, concatenated without a separator.
    """
    formatted = col("formatted")
    loss_text = array_join(extract_loss_texts(formatted, col("loss_spans")), "")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        "*", evaluate_once(turns=parse_turns(formatted), trained=loss_text)
    ).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
        "branch",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_block(block: Column) -> Column:
        header = substring_index(block, ROLE_END, 1)
        role = substr(header, lit(len(TURN_START) + 1))
        text = substr(block, F.length(header) + len(ROLE_END) + 1)
        return named_struct(
            role=_unescape(role, _ROLE_ESCAPES), text=_unescape(text, _TEXT_ESCAPES)
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_block)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by ``loss_spans``.

    Spans are sliced by byte offset. Finding a code point requires a scan from the start of the string, and doing
    that for every turn would be quadratic in the length of the conversation.
    """

    def slice_span(data: Column, span: Column) -> Column:
        return _unescape(
            substr(data, span["byte_start"] + 1, span["byte_length"]).cast("string"),
            _TEXT_ESCAPES,
        )

    return let(
        formatted.cast("binary"),
        lambda data: transform(loss_spans, lambda span: slice_span(data, span)),
    )


def _add_parent_links(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {"parent_id": nullifzero(col("message_id") - 1), "score": lit(0.0)}
    )


def _format_paths(
    paths: DataFrame, messages: DataFrame, trained_role: str, tree_bytes: int
) -> DataFrame:
    """Format paths as conversations, joining small trees by conv_id and large trees by message.

    The tree with a null conv_id is treated as large, since an equi-join on that column would drop it.
    """
    conv_id, tree = col("conv_id"), col("tree")
    tree_size = F.sum(
        greatest(octet_length(null_to_empty()), lit(_MESSAGE_BYTES))
    ).alias("size")
    tree_sizes = messages.groupBy(conv_id.alias("tree")).agg(tree_size)
    large_trees = materialize_as_table(
        tree_sizes.filter((col("size") > tree_bytes) | tree.isNull()).select(tree)
    )
    inputs = materialize_as_table(paths), messages.select(
        "conv_id", "message_id", "parent_id", "score", "role", "text"
    )
    small_inputs = [
        df.filter(conv_id.isNotNull()).join(large_trees, conv_id == tree, "left_anti")
        for df in inputs
    ]
    formatted = _assemble_conversations(
        _join_turns_by_tree(*small_inputs, trained_role)
    )
    if large_trees.isEmpty():
        return formatted
    large_inputs = [
        df.join(large_trees, conv_id.eqNullSafe(tree), "left_semi") for df in inputs
    ]
    return formatted.unionByName(
        _assemble_conversations(_join_turns_by_message(*large_inputs, trained_role))
    )


def _join_turns_by_message(
    paths: DataFrame, messages: DataFrame, trained_role: str
) -> DataFrame:
    """Join formatted turns to paths on the message key, so that large trees cannot skew the shuffle."""
    return paths.join(
        _format_turn_blocks(messages, paths, trained_role), "message"
    ).drop("message")


def _join_turns_by_tree(
    paths: DataFrame, messages: DataFrame, trained_role: str
) -> DataFrame:
    """Join formatted turns to paths on conv_id, so that assembling the conversations reuses the same shuffle."""
    path_positions = (
        paths.repartition("conv_id")
        .groupBy("conv_id", "message")
        .agg(collect_list(struct("branch", "score", "position")).alias("places"))
        .groupBy("conv_id")
        .agg(
            map_from_entries(collect_list(struct("message", "places"))).alias("places")
        )
    )
    return (
        _format_turn_blocks(
            messages.repartition("conv_id"), paths, trained_role, "conv_id"
        )
        .join(path_positions, "conv_id")
        .select(
            "conv_id",
            inline(try_element_at("places", "message")),
            "block",
            "loss_length",
        )
    )


def _format_turn_blocks(
    messages: DataFrame, paths: DataFrame, trained_role: str, *partition_cols: str
) -> DataFrame:
    """Deduplicate messages and format each as a turn, keyed by the message key used in ``paths``."""
    # Match the key type exactly, so that the join reuses the shuffle that deduplicates the messages.
    join_key = message_key().cast(paths.schema["message"].dataType)
    contents = messages.select(
        *partition_cols, join_key.alias("message"), "parent_id", "score", "role", "text"
    )
    role = _escape(null_to_empty("role"), _ROLE_ESCAPES)
    body = _escape(null_to_empty(), _TEXT_ESCAPES)
    return first_per_key(
        contents, [*partition_cols, "message"], ["parent_id", "score", "role", "text"]
    ).select(
        *partition_cols,
        "message",
        concat(lit(TURN_START), role, lit(ROLE_END), body, lit(TURN_END)).alias(
            "block"
        ),
        when(col("role") == trained_role, F.length(body)).alias("loss_length"),
    )


def _assemble_conversations(turns: DataFrame) -> DataFrame:
    running_window = Window.partitionBy("conv_id", "branch").orderBy("position")
    block = col("block")
    length = col("loss_length")
    byte_length = octet_length(right(block, length + len(TURN_END))) - len(TURN_END)

    def get_span_start(block_size: Column, text_size: Column) -> Column:
        return (
            F.sum(block_size).over(running_window) - len(TURN_END) - text_size
        ).cast("int")

    span = named_struct(
        start=get_span_start(F.length(block), length),
        length=length,
        byte_start=get_span_start(octet_length(block), byte_length),
        byte_length=byte_length,
    )
    return (
        turns.withColumn("span", when(length.isNotNull(), span))
        .groupBy("conv_id", "branch", "score")
        .agg(
            array_join(
                sort_array(collect_list(struct("position", "block")))["block"], ""
            ).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    return reduce(
        lambda acc, raw: replace(acc, lit(raw), lit(escapes[raw])), escapes, text
    )


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return reduce(
        lambda acc, raw: replace(acc, lit(escapes[raw]), lit(raw)),
        reversed(escapes),
        text,
    )
