"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "ÄÖ äö 😀",
    "a\x00b",
    "word",
    "long text " * 40_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row hash count score key block words label start end copies digest found set".split()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
):
    """Build a multi-partition DataFrame of texts with conflicting columns and default ids from 0."""
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )
    return with_conflicting_columns(df).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of 2 to 7 characters from ``alphabet``."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def mutate_words(rng: random.Random, words: list[str], num_changes: int) -> list[str]:
    """Return a copy of ``words`` with ``num_changes`` entries replaced by random words."""
    words = list(words)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_words(rng, 1)[0]
    return words


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def has_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    return bool(re.search("EvalPython|InArrow|InPandas", physical_plan(df)))
