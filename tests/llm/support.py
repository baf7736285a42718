"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ta", "ke", "mi", "lo", "sun", "dra", "pe", "vo", "ri", "gal", "né", "ßu")
# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "text_hash",
    "digest",
    "word",
    "label",
    "line",
    "length",
    "key",
    "start",
    "count",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a multi-partition DataFrame with doc_id, text, string ``extra_columns`` and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            **dict.fromkeys(extra_columns, pa.string()),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .select("*", *(F.lit("x").alias(name) for name in CONFLICTING_COLUMNS))
    )


def random_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``n_words`` random words separated by single spaces."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"changed{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    """Return all shingles of ``width`` consecutive words."""
    words = split_words(text)
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
