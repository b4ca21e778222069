"""License detection by n-gram matching and diagonal voting, using only DataFrame functions.

Every word n-gram of every text is hashed and joined to an index of template n-grams. Each hit votes for the
diagonal ``text position - template position``. Hits from a verbatim notice fall on one diagonal, while
insertions or deletions shift later hits to a nearby one. Nearby diagonals are merged into bands, and each
band is verified word by word. Only hits are shuffled, never texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from jobflow.functions.columns import evaluate_once, named_struct
from jobflow.llm.license_templates import TEMPLATES, Template
from jobflow.llm.rows import document_key
from jobflow.llm.texts import all_matches, ascii_lower, match_count, null_to_empty
from jobflow.operators.keyed import lookup_join

# A run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Limits the size of the broadcast template index. Split a larger catalogue across several calls.
MAX_TEMPLATE_CHARS = 2_000_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Scan ``docs`` (doc_id, text) for matches of the license templates.

    Returns one row per input row: doc_id, n_words, spans, labels and score.

    ``spans`` lists every verified match, ordered by start: start and end (0-based word offsets, end exclusive),
    template (its index), label and score (the fraction of matching words). ``labels`` holds their sorted distinct
    labels, and ``score`` is their highest score. Matching is case-insensitive for ASCII letters.

    A null or empty text has no words, no spans and score 0. Texts are never truncated. Duplicate rows and rows
    with null or duplicate ids each get their own result. Other columns are ignored, and empty input gives an
    empty result.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have between 1 and {MAX_TEMPLATE_CHARS} characters in all"
        )
    index = _build_template_index(docs.sparkSession, templates, gram_words)
    spans = _verify_spans(
        _merge_diagonals(
            _group_hits_by_diagonal(_find_ngram_hits(docs, index, gram_words))
        )
    )
    spans_by_doc = spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    word_counts = docs.select(
        document_key().alias("key"),
        match_count(null_to_empty(), WORD_PATTERN).alias("n_words"),
    )
    matched_spans = coalesce("spans", array())
    return lookup_join(word_counts, spans_by_doc, "key").select(
        "key.doc_id",
        "n_words",
        matched_spans.alias("spans"),
        sort_array(array_distinct(matched_spans["label"])).alias("labels"),
        coalesce(array_max(matched_spans["score"]), lit(0.0)).alias("score"),
    )


def _tokenize(text: Column) -> Column:
    return all_matches(ascii_lower(text), WORD_PATTERN)


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Index every template n-gram with its position. A template shorter than ``gram_words`` is a single n-gram."""
    literals = [
        named_struct(
            id=lit(i), label=lit(t.label), text=lit(t.text), min_score=lit(t.min_score)
        )
        for i, t in enumerate(templates)
    ]
    words = col("words")
    width = least(size(words), lit(gram_words))
    ngrams = transform(
        sequence(lit(1), size(words) - width + 1),
        lambda start: F.slice(words, start, width),
    )
    template = struct(
        "id", "label", "min_score", size(words).alias("length"), width.alias("width")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*literals)))
        .withColumn("words", _tokenize(col("text")))
        .filter(size(words) > 0)
        .select(
            template.alias("template"), posexplode(ngrams).alias("place", "expected")
        )
        .withColumn("gram", xxhash64("expected"))
    )


def _find_ngram_hits(docs: DataFrame, index: DataFrame, gram_words: int) -> DataFrame:
    """Join document n-grams to the template index by hash, flagging whether the words themselves match."""
    widths = sorted(index.agg(collect_set("template.width")).first()[0]) or [gram_words]
    shifted = [
        F.slice("words", start + 1, size("words")).alias(f"word{start}")
        for start in range(gram_words)
    ]
    window = [col("window")[f"word{start}"] for start in range(gram_words)]
    words_match = F.slice(array(*window), 1, col("template.width")) == col("expected")
    return (
        docs.select(evaluate_once(key=document_key(), words=_tokenize(null_to_empty())))
        .select("key", posexplode(arrays_zip(*shifted)).alias("position", "window"))
        .withColumn(
            "gram", explode(array(*[xxhash64(*window[:width]) for width in widths]))
        )
        .join(broadcast(index), "gram")
        .select(
            "key",
            "template",
            struct("position", "place", words_match.alias("agrees")).alias("hit"),
        )
    )


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    """Group hits by diagonal, dropping single hits as noise unless the template has only one n-gram."""
    ngram_count = col("template.length") - col("template.width") + 1
    return (
        hits.groupBy(
            "key",
            "template",
            (col("hit.position") - col("hit.place")).alias("diagonal"),
        )
        .agg(collect_set("hit").alias("hits"))
        .filter(size("hits") >= least(ngram_count, lit(2)))
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals into bands when their gap is at most the number of unmatched words the template allows."""
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    max_gap = col("template.length") * (1 - col("template.min_score"))
    return (
        diagonals.withColumn(
            "opens", col("diagonal") - lag("diagonal").over(diagonal_window) > max_gap
        )
        .withColumn("band", count_if("opens").over(diagonal_window))
        .groupBy("key", "template", "band")
        .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Return a span for each band in which enough words match the template in order."""

    def extend_chain(chain: Column, hit: Column) -> Column:
        n_added = least(
            "template.width",
            hit["position"] - chain["position"],
            hit["place"] - chain["place"],
        )
        extended = named_struct(
            start=coalesce(chain["start"], hit["position"]),
            position=hit["position"],
            place=hit["place"],
            matched=chain["matched"] + n_added,
        )
        return when(hit["agrees"] & (n_added > 0), extended).otherwise(chain)

    null = lit(None).cast("int")
    chain = aggregate(
        "hits",
        named_struct(start=null, position=null, place=null, matched=lit(0)),
        extend_chain,
    )
    start = col("chain.start")
    end = col("chain.position") + col("template.width")
    score = col("chain.matched") / greatest("template.length", end - start)
    span = named_struct(
        start=start,
        end=end,
        template=col("template.id"),
        label=col("template.label"),
        score=score,
    )
    return (
        bands.select("key", "template", evaluate_once(chain=chain))
        .filter(score >= col("template.min_score"))
        .select("key", span.alias("span"))
    )
