"""Small synthetic corpora for tests."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id version data start spans row host kept node size score n_words".split()
)


def table(spark, rows, **types: pa.DataType) -> DataFrame:
    """Create a DataFrame with the given schema, plus extra columns to expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )


def documents(spark, rows) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def generate_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random alphabetic words, some containing non-ASCII letters."""
    to_letters = str.maketrans("0123456789", "abcdéfghïk")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(to_letters) for _ in range(n_words)
    )


def edited(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, 10**6)
    return " ".join(words)


def make_edge_case_corpus(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Build (doc_id, text) rows that cover edge cases.

    Includes exact and near duplicates, a passage shared by most texts, nulls, empty and periodic
    texts, and duplicate rows.
    """
    rng = Random(seed)
    common = generate_text(rng, 30)
    base = generate_text(rng, 80)
    duplicate = generate_text(rng, 25)
    texts = [
        f"{generate_text(rng, i % 9)} {common}\n{generate_text(rng, i % 7)}"
        for i in range(60)
    ]
    texts += [edited(rng, base, i % 5) for i in range(40)]
    texts += [generate_text(rng, 120, vocabulary=2) for _ in range(6)]
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "One",
        "ab " * 300,
        "ab  ab\tab " * 9,
        "é" * 500,
        base.upper(),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -3))
    return rows + [
        (500, duplicate),
        (500, duplicate),
        (501, base),
        (501, duplicate),
        (None, base),
        (None, None),
    ]
