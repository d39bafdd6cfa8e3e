"""Test similarity joins and duplicate customer detection. All company names are fictional."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from closeline.functions.similarity import find_candidate_pairs, find_similar_pairs
from closeline.plans.duplicate_customers import find_duplicate_customers
from closeline.sources.stored import StoredTable
from tests.comparing import assert_same_rows, collect_sorted


@pytest.mark.parametrize(
    ("threshold", "max_paired_size"),
    [(Fraction(3, 4), 12), (Fraction(1, 4), 5), (Fraction(1), 64)],
)
def test_similar_pairs_match_brute_force_jaccard(
    shuffling_spark, threshold, max_paired_size
):
    rng, token_sets = random.Random(7), [set(), set()]
    for size in [1, 1, 2, 2, 3, *range(1, 26)] * 2:
        base_tokens = set(rng.sample(range(40), size))
        token_sets += [
            base_tokens ^ set(rng.sample(range(40), rng.randint(0, 3)))
            for _ in range(6)
        ]
    rows = [
        (set_id, [f"t{token}" for token in tokens])
        for set_id, tokens in enumerate(token_sets)
    ]
    tokens_df = shuffling_spark.createDataFrame(rows, "id long, tokens array<string>")
    similarities = [
        (a, b, Fraction(len(x & y), len(x | y) or 1))
        for (a, x), (b, y) in combinations(enumerate(token_sets), 2)
    ]
    actual = find_similar_pairs(tokens_df, threshold, max_paired_size).collect()
    assert_same_rows(
        [(*sorted(row[:2]), row[2]) for row in actual],
        [row for row in similarities if row[2] >= threshold],
    )


def test_tokens_shared_by_all_sets_produce_no_candidates(spark):
    unique_tokens = "transform(sequence(1, 4), n -> id || ':' || n)"
    common_tokens = "transform(sequence(1, 12), n -> string(n))"
    assert find_candidate_pairs(
        spark.range(2000).selectExpr(
            "id", f"{unique_tokens} || {common_tokens} AS tokens"
        ),
        Fraction(3, 4),
    ).isEmpty()


def test_small_vocabulary_yields_few_candidates_despite_shared_prefixes(spark):
    rng = random.Random(3)
    token_sets = [sorted(rng.sample(range(40), 16)) for _ in range(1000)]
    rows = [*enumerate(token_sets), (-1, token_sets[0][1:])]
    candidates = find_candidate_pairs(
        spark.createDataFrame(rows, "id long, tokens array<int>"), Fraction(3, 4)
    ).collect()
    assert (
        sum(left[:2] == right[:2] for left, right in combinations(token_sets, 2))
        > 20_000
    )
    assert (-1, 0) in candidates and len(candidates) < 2000


def test_names_are_grouped_fuzzy_matched_and_mapped_to_customers(
    spark, source, tmp_path
):
    names = [
        *[
            "Brightwater Mills, Inc.",
            "  BRIGHTWATER   mills inc",
            "Brightwater Mills Inc A",
            "Brightwater Mills Inc B",
        ],
        *["Café 𝐀𝐁", "CAFÉ-𝐀𝐁", "Cafe 𝐀𝐁", "AB", "ab!", "?", "--", "𝐀𝐁𝐂𝐃𝐄", "𝐀𝐁𝐂𝐃𝐄𝐅"],
    ]
    source_dir = source(
        customers=[
            {"customer_id": f"C{n:02}", "customer_name": name}
            for n, name in enumerate(names)
        ]
    )
    assert collect_sorted(
        find_duplicate_customers(spark, source_dir, str(tmp_path))
    ) == [
        ("ab", 2, "C07", 0, 0, None, None),
        ("brightwater mills inc", 2, "C00", 2, 2, "brightwater mills inc a", 19 / 21),
        ("brightwater mills inc a", 1, "C02", 2, 3, "brightwater mills inc b", 20 / 22),
        ("brightwater mills inc b", 1, "C03", 2, 3, "brightwater mills inc a", 20 / 22),
        ("café 𝐀𝐁", 2, "C04", 0, 0, None, None),
        ("𝐀𝐁𝐂𝐃𝐄", 1, "C11", 1, 1, "𝐀𝐁𝐂𝐃𝐄𝐅", 0.75),
        ("𝐀𝐁𝐂𝐃𝐄𝐅", 1, "C12", 1, 1, "𝐀𝐁𝐂𝐃𝐄", 0.75),
    ]
    customer_ids = collect_sorted(
        StoredTable(spark, f"{tmp_path}/duplicate_name_customers").read(), "customer_id"
    )
    assert customer_ids == [
        f"C{n:02}" for n in range(len(names)) if n not in (6, 9, 10)
    ]
