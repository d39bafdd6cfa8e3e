"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "origin spans start end base anchor node root bucket fingerprint component_id score lang_pred token_ids decoded"
    " n_tokens n_words kept kept_text leaks contaminated item words lines windows row draw share poor quality"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 --- 5678",
    "naïve café 日本語 🙂 é",
    "nul\x00byte",
]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate random words so that texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_columns_ddl}"
    ).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def assign_doc_ids(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    return list(enumerate(texts, start_id))


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
