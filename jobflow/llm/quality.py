"""Quality filtering by weak supervision, using only DataFrame functions.

Rules vote good or junk, or abstain. ``label_model`` estimates each rule's accuracy from their agreement, and a
document is kept if it is likely to be good. A single outlier metric therefore does not reject a document, as it
would if all rules had to pass. Text metrics need no shuffle; only vote pattern counts are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from jobflow.functions.columns import evaluate_once, named_struct
from jobflow.llm.label_model import ABSTAIN, GOOD, JUNK, fit_label_model
from jobflow.llm.rows import document_key, filter_by_keys
from jobflow.llm.texts import WORD_PATTERN, all_matches, let, match_count, null_to_empty
from jobflow.sources.scratch import materialize_as_table

# The most common function words, by language.
STOP_WORDS = {
    "de": "der die und in den von zu das mit ist für nicht ein eine",
    "en": "the of and to a in is that it for with as was be have",
    "es": "de la que el en y a los se del las un por con no",
    "fr": "de la le et les des en un du une que est pour qui dans",
}


@dataclass(frozen=True)
class Rule:
    """A labelling rule that votes good inside the ``usual`` range for prose and junk outside the ``tolerable`` range.

    It abstains in between and on null. ``measure`` is a SQL expression over the ``compute_text_metrics`` columns.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(value.between(*self.usual), GOOD)
            .when(~value.between(*self.tolerable), JUNK)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("non_letters", "try_divide(n_non_letters, word_chars)", (0, 0.1), (0, 0.2)),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.1),
        (0, 0.2),
    ),
    Rule(
        "punctuation_runs",
        "try_divide(n_punctuation_runs, n_words)",
        (0, 0.02),
        (0, 0.1),
    ),
    Rule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.1), (0, 0.3)),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    Rule(
        "sentence_ends",
        "try_divide(n_sentence_ends, n_words)",
        (0.02, 0.25),
        (0.005, 0.5),
    ),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", (0.1, 0.7), (0.03, 0.9)),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.8, inf),
        (0.7, inf),
    ),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.4)),
    Rule(
        "repeated_lines",
        "if(n_lines > 2, n_dup_lines / n_lines, null)",
        (0, 0.1),
        (0, 0.3),
    ),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` (see ``document_key``) and the bigint counts used by the quality rules.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    stop_words = sorted(
        {
            word
            for language_words in STOP_WORDS.values()
            for word in language_words.split()
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": match_count(text, r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_words))),
        "n_non_letters": match_count(text, r"[^a-z\s\p{L}\p{M}]"),
        "n_letterless_words": match_count(
            concat(lit(" "), text), r"\s[^\s\p{L}]++(?!\S)"
        ),
        "n_capitals": match_count(text, r"\p{Lu}"),
        "n_punctuation_runs": match_count(text, r"[!?#*$%&|<>=~^]{2,}"),
        "n_sentence_ends": match_count(text, r"[.!?](?!\S)"),
    }
    base_columns = evaluate_once(
        key=document_key(),
        text=null_to_empty(),
        words=all_matches(null_to_empty(), WORD_PATTERN),
        lines=F.filter(
            split(null_to_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    )
    return docs.select(base_columns).select(
        "key", *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the text metrics plus doc_id, votes, quality, base_failed and kept per row of ``docs`` (doc_id, text).

    ``quality`` is the posterior probability of a good document. ``base_failed`` flags texts that are too short
    or too repetitive regardless of score; ``kept`` flags the remaining rows with ``quality >= min_quality``.

    Null or empty text has no words and fails. Texts are never truncated. Duplicate rows and rows with null or
    duplicate ids each contribute to the model and get their own output row. Other columns are ignored, and
    empty input returns an empty result.
    """
    with_votes = materialize_as_table(compute_text_metrics(docs)).withColumn(
        "votes", array(*[rule.vote() for rule in rules])
    )
    model = fit_label_model(with_votes, len(rules))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return (
        with_votes.select("key.doc_id", "*")
        .withColumns(
            {"quality": model.posterior(col("votes")), "base_failed": base_failed}
        )
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their original columns."""
    return filter_by_keys(docs, score_quality(docs, **options).filter("kept"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams in O(n log n) time.

    Each trigram is packed into a bigint, with its hash in the high bits and its position in the low bits. Sorting
    these yields a few candidate duplicates, which are then sorted by their words to rule out hash collisions.
    """
    position_mask = 2**32 - 1

    def trigram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return named_struct(words=concat_ws(" ", *trigram_at(start)), start=start)

    packed_trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda start: xxhash64(*trigram_at(start)).bitwiseAND(~position_mask) + start,
    )
    candidates = _filter_duplicates_by_key(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    positions = flatten(
        transform(
            duplicates, lambda trigram: sequence(trigram["start"], trigram["start"] + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(positions))).otherwise(0)


def _filter_duplicates_by_key(
    items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. ``key_func`` must return an item's leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key_func(item) == key_func(prev_item)) | (
                key_func(item) == key_func(next_item)
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
