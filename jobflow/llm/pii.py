"""Redact PII and the terms that disclose it, using only DataFrame functions.

Regex patterns detect the protected entities: email addresses, IP addresses, card and phone numbers. Masking them
is not enough if a nearby name correlates with the same entity across the corpus. Following the C-sanitized
model of Sánchez and Batet (2016), a term discloses an entity if their pointwise mutual information exceeds a
fraction of the entity's information content. Such a term is generalised to its prefix if the prefix is
common enough to be safe, and removed otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    forall,
    greatest,
    inline,
    lead,
    least,
    left,
    length,
    lit,
    log2,
    lower,
    posexplode,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from jobflow.functions.columns import named_struct
from jobflow.llm.texts import all_matches, let, null_to_empty
from jobflow.operators.keyed import lookup_join
from jobflow.sources.scratch import materialize_as_table, temporary_table

# Regex per entity kind. The possessive quantifiers and lookbehinds do not change the matches; they keep matching
# linear and prevent stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERALISED, REMOVED = "generalised", "removed"
KINDS = (*PATTERNS, GENERALISED, REMOVED)
TERM_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"
_STEM_CHARS = 3


def sanitise(docs: DataFrame, max_disclosure: float = 0.8) -> DataFrame:
    """Return doc_id, spans and sanitised (the text with all spans replaced) for each row of ``docs`` (doc_id, text).

    ``spans`` holds kind, start and end (0-based code point offsets, end exclusive), sorted by start and then in
    ``KINDS`` order. Entities of different kinds may overlap. A term co-occurs with an entity if it appears anywhere
    in the same text. If it reveals more than the fraction ``max_disclosure`` of the entity's information content,
    it is sanitised in every text containing the entity, however low the co-occurrence count. Texts without an
    entity are unchanged.

    Null text is treated as empty, and texts are never truncated. Duplicate rows and rows with null or duplicate
    ids each count towards the probabilities and get their own output row. Other columns are ignored, and empty
    input returns an empty result.
    """
    hashed_docs = docs.select("doc_id", null_to_empty().alias("text")).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    candidates = (
        hashed_docs.filter(_may_have_entity(col("text")))
        .groupBy("digest")
        .agg(first("text").alias("text"), count("*").alias("copies"))
    )
    with temporary_table(candidates) as texts, temporary_table(
        _document_frequencies(hashed_docs)
    ) as vocabulary:
        entities = materialize_as_table(_extract_entities(texts))
        mentions = materialize_as_table(_build_entity_mentions(entities))
        disclosures = materialize_as_table(
            _find_disclosures(
                texts, mentions, vocabulary, hashed_docs.count(), max_disclosure
            )
        )
        masks = entities.select(
            "digest",
            "kind",
            "start",
            "end",
            _placeholder(col("kind")).alias("replacement"),
        )
        edits = materialize_as_table(
            _collect_edits(
                masks.unionByName(_find_term_spans(texts, mentions, disclosures))
            )
        )
    doc_edits = coalesce("edits", array())
    return hashed_docs.join(edits, "digest", "left").select(
        "doc_id",
        transform(
            doc_edits,
            lambda edit: named_struct(
                kind=edit["kind"], start=edit["start"], end=edit["end"]
            ),
        ).alias("spans"),
        _apply_edits(col("text"), doc_edits).alias("sanitised"),
    )


def _may_have_entity(text: Column) -> Column:
    has_email = when(text.contains("@"), text.rlike(PATTERNS["email"])).otherwise(False)
    numeric_pattern = "|".join(PATTERNS[kind] for kind in ("ip", "card", "phone"))
    return has_email | when(text.rlike("[0-9]"), text.rlike(numeric_pattern)).otherwise(
        False
    )


def _placeholder(kind: Column) -> Column:
    return concat(lit("["), upper(kind), lit("]"))


def _extract_terms(text: Column) -> Column:
    return array_distinct(all_matches(lower(text), TERM_PATTERN))


def _document_frequencies(docs: DataFrame) -> DataFrame:
    return (
        docs.select(explode(_extract_terms(col("text"))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )


def _find_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return one row per match, with its index (``number``) and the text since the previous match (``before``)."""
    text = col("text")
    matches_by_kind = [
        named_struct(
            kind=lit(kind),
            value=all_matches(text, pattern),
            before=split(text, pattern),
        )
        for kind, pattern in patterns.items()
    ]
    zipped_matches = arrays_zip("value", "before")
    return (
        texts.select("digest", "copies", inline(array(*matches_by_kind)))
        .select(
            "digest",
            "copies",
            "kind",
            posexplode(zipped_matches).alias("number", "match"),
        )
        .select("digest", "copies", "kind", "number", "match.*")
        .filter(col("value").isNotNull())
    )


def _add_match_offsets(matches: DataFrame) -> DataFrame:
    """Replace ``number`` and ``before`` with each match's start and end offsets."""
    running_window = Window.partitionBy("digest", "kind").orderBy("number")
    return (
        matches.withColumn(
            "end", F.sum(length("before") + length("value")).over(running_window)
        )
        .withColumn("start", col("end") - length("value"))
        .drop("number", "before")
    )


def _extract_entities(texts: DataFrame) -> DataFrame:
    """Return the valid PII matches, each with its normalised entity key."""
    kind = col("kind")
    value = col("value")
    digits = col("digits")
    is_valid = (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(kind == "card", when(length(digits) <= 19, _passes_luhn(digits)))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )
    entity = concat_ws(
        ":", kind, when(kind.isin("card", "phone"), digits).otherwise(lower(value))
    )
    return (
        _add_match_offsets(_find_matches(texts, PATTERNS))
        .withColumn("digits", regexp_replace(value, "[^0-9]", ""))
        .filter(is_valid)
        .select("digest", "copies", "kind", "start", "end", entity.alias("entity"))
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return let(
            digit.cast("int") * (1 + index % 2),
            lambda value: when(value > 9, value - 9).otherwise(value),
        )

    values = transform(all_matches(reverse(digits), "."), luhn_value)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _build_entity_mentions(entities: DataFrame) -> DataFrame:
    """Return one row per entity and text, with the entity's document frequency in ``n_entity``.

    Entities that appear in exactly the same texts are disclosed by the same terms, so only one representative is
    kept. A list of addresses is therefore joined to its terms once rather than once per address.
    """
    mentions = entities.select("entity", "digest", "copies").distinct()
    fingerprint = array(*[bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2)])
    representatives = (
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("n_entity"), fingerprint.alias("fingerprint"))
        .groupBy("fingerprint", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup_join(mentions, representatives.drop("fingerprint"), "entity", "inner")


def _find_disclosures(
    texts: DataFrame,
    mentions: DataFrame,
    vocabulary: DataFrame,
    n_documents: int,
    max_disclosure: float,
) -> DataFrame:
    """Return (entity, term) pairs above the disclosure threshold; ``must_go`` flags stems that may also exceed it."""

    def information_content(count_column: str) -> Column:
        return log2(n_documents / col(count_column))

    threshold = max_disclosure * information_content("n_entity")

    def exceeds_threshold(n_both: Column) -> Column:
        # Smooth with one pseudo-document that contains the term, and the entity with its prior probability. This
        # shrinks the estimate for rare terms and barely affects common ones.
        prior = col("n_entity") / n_documents
        return log2((n_both + prior) / (col("n_term") + 1) / prior) > threshold

    terms = texts.join(mentions, "digest", "left_semi").select(
        "digest", explode(_extract_terms(col("text"))).alias("term")
    )
    risky_pairs = (
        lookup_join(
            lookup_join(terms, vocabulary, "term", "inner"), mentions, "digest", "inner"
        )
        # Before aggregating, prune pairs that are safe even at their maximum possible co-occurrence count.
        .filter(exceeds_threshold(least("n_entity", "n_term")))
        .groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.sum("copies").alias("n_both"))
        .filter(exceeds_threshold(col("n_both")))
    )
    # A stem is at least as frequent as its most frequent term, and reveals at most its own information content.
    stem = left("term", lit(_STEM_CHARS)).alias("stem")
    stems = vocabulary.groupBy(stem).agg(F.max("n_term").alias("n_stem"))
    must_remove = (col("stem") == col("term")) | (
        information_content("n_stem") > threshold
    )
    return lookup_join(risky_pairs.select("*", stem), stems, "stem").select(
        "entity", "term", must_remove.alias("must_go")
    )


def _find_term_spans(
    texts: DataFrame, mentions: DataFrame, disclosures: DataFrame
) -> DataFrame:
    """Return the span and replacement for each occurrence of a term that discloses an entity in the same text."""
    terms_to_redact = materialize_as_table(
        lookup_join(mentions, disclosures, "entity", "inner")
        .groupBy("digest", "term")
        .agg(bool_or("must_go").alias("must_go"))
    )
    terms = _add_match_offsets(
        _find_matches(
            texts.join(terms_to_redact, "digest", "left_semi"), {"term": TERM_PATTERN}
        )
    )
    generalisation = concat(left("value", lit(_STEM_CHARS)), lit("*"))
    return (
        terms.withColumn("term", lower("value"))
        .join(terms_to_redact, ["digest", "term"])
        .select(
            "digest",
            when(col("must_go"), REMOVED).otherwise(GENERALISED).alias("kind"),
            "start",
            "end",
            when(col("must_go"), _placeholder(lit(REMOVED)))
            .otherwise(generalisation)
            .alias("replacement"),
        )
    )


def _collect_edits(spans: DataFrame) -> DataFrame:
    """Collect each text's spans into a sorted array, where ``covered`` is the maximum end offset of earlier spans.

    A term fully contained in an entity needs no span of its own. A partially overlapping term is removed rather
    than generalised, because its prefix could be part of the entity.
    """
    span_window = Window.partitionBy("digest").orderBy("start", "rank")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    next_start = lead("start").over(span_window)
    overlaps = (col("start") < col("covered")) | (col("next_start") < col("end"))
    must_remove = (col("kind") == GENERALISED) & overlaps
    removal_values = {"kind": lit(REMOVED), "replacement": _placeholder(lit(REMOVED))}
    edit = struct("start", "rank", "end", "kind", "covered", "replacement")
    return (
        spans.withColumn("rank", array_position(lit(list(KINDS)), col("kind")))
        .withColumns(
            {
                "covered": zeroifnull(F.max("end").over(preceding_window)),
                "next_start": next_start,
            }
        )
        .filter(col("kind").isin(*PATTERNS) | (col("end") > col("covered")))
        .withColumns(
            {
                name: when(must_remove, value).otherwise(col(name))
                for name, value in removal_values.items()
            }
        )
        .groupBy("digest")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply ``edits`` to ``text``, using a character array so that each slice takes time linear in its own length."""

    def rebuild_text(characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        segments = transform(
            edits,
            lambda edit: concat(
                substring(edit["covered"], edit["start"]), edit["replacement"]
            ),
        )
        return concat(
            array_join(segments, ""),
            substring(array_max(edits["end"]), size(characters)),
        )

    return when(
        size(edits) > 0, let(all_matches(text, "(?s)."), rebuild_text)
    ).otherwise(text)
