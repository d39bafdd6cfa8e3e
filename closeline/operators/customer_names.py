"""Detect potential duplicate customers by exact and fuzzy name matching."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.expressions import let
from closeline.functions.frames import conform_to_schema
from closeline.functions.joins import lookup_join
from closeline.functions.similarity import find_similar_pairs
from closeline.sources.books import Books
from closeline.workspace import materialize

MIN_SIMILARITY = Fraction(3, 4)

CANDIDATES_SCHEMA = """name_key string, customers bigint, first_customer_id string, similar_names bigint,
    similar_customers bigint, best_match string, best_similarity double"""

# Distinct character trigrams. A name shorter than three characters becomes a single token.
_TRIGRAMS_SQL = let(
    "letters",
    "split(name_key, '')",
    """array_distinct(transform(sequence(0, greatest(size(letters) - 3, 0)),
        at -> concat_ws('', letters[at], get(letters, at + 1), get(letters, at + 2))))""",
)


def build_name_keys(books: Books) -> DataFrame:
    """Normalize each customer name into a `name_key` of lowercase words, preserving accents. Drop empty keys."""
    name_key = F.trim(
        F.regexp_replace(F.lower("customer_name"), r"[^\p{L}\p{M}\p{N}]+", " ")
    )
    return books.customers.select(
        name_key.alias("name_key"), "customer_id", "customer_name"
    ).filter("name_key <> ''")


def find_duplicate_candidates(
    books: Books, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per name key that is shared by multiple customers or similar to another key.

    Two keys are similar if the Jaccard similarity of their trigram sets is at least `min_similarity`.
    Each row counts the key's customers, similar keys and their customers, and gives the best match,
    breaking ties by lowest key. Keys are deduplicated before comparison, and no similar pair is missed.
    """
    names_df = materialize(
        build_name_keys(books)
        .groupBy("name_key")
        .agg(
            F.count("*").alias("customers"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    pairs_df = materialize(
        find_similar_pairs(
            names_df.selectExpr("id", f"{_TRIGRAMS_SQL} AS tokens"), min_similarity
        )
    )
    symmetric_pairs_df = pairs_df.union(pairs_df.select("other_id", "id", "similarity"))
    match_stats_df = (
        lookup_join(
            symmetric_pairs_df,
            names_df.selectExpr("id AS other_id", "name_key", "customers"),
            "other_id",
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("similar_names"),
            F.sum("customers").alias("similar_customers"),
            F.expr("min(struct(-similarity, name_key)).name_key AS best_match"),
            F.max("similarity").alias("best_similarity"),
        )
    )
    candidates_df = names_df.join(match_stats_df, "id", "left").fillna(
        0, ["similar_names", "similar_customers"]
    )
    return conform_to_schema(
        candidates_df.filter("customers > 1 OR similar_names > 0"), CANDIDATES_SCHEMA
    )


def get_candidate_customers(books: Books, candidates_df: DataFrame) -> DataFrame:
    """Return the customers matching each key from `find_duplicate_candidates`, with their original names."""
    return lookup_join(
        build_name_keys(books),
        candidates_df.select("name_key"),
        "name_key",
        "left_semi",
    )
