"""Small document tables for the corpus tests; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """NULLs in every column, empty and blank texts, a very long text, repeated rows and ids."""
    rows = [
        (1, "one two three four five six seven"),
        (1, "one two three four five six seven"),
        (1, "another text under the same id as before"),
        (2, ""),
        (3, " \n\t "),
        (4, None),
        (None, "a text whose id was lost on the way here"),
        (5, "word " * 60_000),
        (6, "x" * 200_000),
        (7, "é́   ß 漢字 \U0001f600 <|endoftext|> it's"),
    ]
    return documents(spark, rows).union(spark.createDataFrame([(8, "no source or language", None, None, None)], SCHEMA))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """The same documents with columns named like those the operators work with."""
    names = "shard slot score kept copy part start ids words label word pair range set_id text_key group size rate".split()
    return docs.selectExpr("*", *[f"'clash' as {name}" for name in names])
