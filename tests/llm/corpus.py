"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "row",
        "size",
        "copies",
        "digest",
        "words",
        "score",
        "spans",
        "kept",
        "length",
        "host",
        "best",
    ),
    *("payload", "content", "message", "origin", "odd.name"),
]

EDGE_CASE_DOCUMENTS = [
    (-1, None, "a"),
    (-2, "", None),
    (-3, " \t\n\x0b\x0c\r", "a"),
    (-4, "One", "b"),
    (-5, "one", "b"),
    (-6, "Two  words", None),
    (-7, "É İ ß K \u00a0 \u2003x\x1cy\x85z \x00 😀😀", "é"),
    (None, "a row without an id", "a"),
    (None, "another row without an id", "a"),
    (None, None, None),
    (-8, "a row that is there three times", "b"),
    (-8, "a row that is there three times", "b"),
    (-8, "a row that is there three times", "b"),
    (-9, "one id", "a"),
    (-9, "for two different texts", "a"),
    (2**63 - 1, "the largest id", "a"),
    (-(2**63), "the smallest id", "a"),
]


def create_test_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal column names."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in schema.names
    ]
    return df.repartition(3).select("*", *extra_columns)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_test_df(spark, rows, "doc_id bigint, text string, source string")


def make_document_rows(texts: list[str]) -> list[tuple]:
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudowords mixed with English stop words."""
    words = []
    for _ in range(n_words):
        pseudoword = "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(4, 8)))
        word = (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if rng.random() < 0.3
            else pseudoword
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 7, 5, 3])[0])
    return "".join(words).strip()
