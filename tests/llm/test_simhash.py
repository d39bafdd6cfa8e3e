import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from closeline.llm import queries, simhash
from closeline.llm.components import connected_components
from closeline.llm.hashing import xxh64
from closeline.llm.rows import scratch_tables
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    assign_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.llm.sample_tables import connect_duckdb_documents


def fingerprint_by_hand(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance: int = 4):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def compute_reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint_by_hand(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = compute_reference_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )
    doc_roots = [
        (doc_id, roots[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    min_doc_id_by_root = {
        root: doc_id for doc_id, root in sorted(doc_roots, reverse=True)
    }
    return [
        (doc_id, fingerprint, min_doc_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_edge_case_rows() -> list[tuple]:
    base = generate_text(1, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base.upper(),
        *(f"{base} edit{n}" for n in range(6)),
        generate_text(2, 20_000),
        generate_text(3, 50),
    ]
    duplicate_id_rows = [
        (90, generate_text(4, 30)),
        (90, generate_text(4, 30)),
        (90, generate_text(5, 30)),
    ]
    return [
        *assign_doc_ids(texts, 10),
        *duplicate_id_rows,
        (None, base),
        (None, generate_text(6, 30)),
    ]


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_xxh64_matches_xxhash_library_across_input_lengths(seed):
    data = random.Random(0).randbytes(200)
    starts = np.arange(201)
    hashes = xxh64(np.frombuffer(data, np.uint8), starts, np.full(201, 200), seed).view(
        np.uint64
    )
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(data[start:], seed) for start in starts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.none(), st.text("aAbÉé \n\t ", max_size=40)),
        min_size=1,
        max_size=6,
    )
)
def test_fingerprints_match_reference_implementation(texts):
    actual = simhash.fingerprints(pa.array(texts, pa.string())).to_pylist()
    assert [fingerprint % 2**64 for fingerprint in actual] == list(
        map(fingerprint_by_hand, texts)
    )


@given(st.integers(2, 8), st.sets(st.integers(0, 63), max_size=8), st.integers(0, 2))
def test_at_least_one_segment_is_within_its_hamming_radius(
    n_segments, flipped_bits, extra_distance
):
    segments = simhash.build_segments(n_segments, len(flipped_bits) + extra_distance)
    assert any(
        sum(0 <= bit - segment.shift < segment.width for bit in flipped_bits)
        <= segment.radius
        for segment in segments
    )


def test_segment_width_grows_with_corpus_size():
    assert [
        len(simhash.choose_segments(size, 4)) for size in (10**3, 10**7, 10**11)
    ] == [3, 3, 2]


@pytest.mark.parametrize("count, page_size", [(2, 256), (3, 8), (5, 8)])
def test_components_match_brute_force_across_segment_counts(
    shuffling_spark, count, page_size
):
    rng, fingerprints = random.Random(count), set()
    for _ in range(25):
        unsigned_fingerprint = rng.getrandbits(64)
        for _ in range(8):
            unsigned_fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            fingerprints.add(unsigned_fingerprint - 2**63)
    fingerprints |= {i << 20 for i in range(200)}
    nodes_df = shuffling_spark.createDataFrame(
        [(node,) for node in fingerprints], "node long"
    ).coalesce(2)
    with scratch_tables(shuffling_spark) as store:
        edges_df = simhash.find_near_duplicate_edges(
            nodes_df, simhash.build_segments(count, 4), 4, store, page_size
        )
        assert edges_df.count() < 5 * len(fingerprints)
        roots = dict(connected_components(edges_df, store).collect())
    assert {
        node: roots.get(node, node) for node in fingerprints
    } == compute_reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 300))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    with scratch_tables(spark) as store:
        roots = dict(connected_components(edges_df, store).collect())
    assert roots == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 300), 500], 100),
    }


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark):
    rows = generate_edge_case_rows()
    result_rows = simhash.assign_near_duplicate_groups(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(compute_reference_groups(rows))


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(
    shuffling_spark,
):
    documents_df = with_clashing_columns(
        create_documents_df(shuffling_spark, generate_edge_case_rows())
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    # One shuffle for the documents and one for the keys to keep.
    assert get_physical_plan(deduplicated_df).count("Exchange") == 2
    expected = [
        (doc_id, "extra")
        for doc_id in (10, 13, 14, 15, 16, 17, 18, 25, 26, 90, 90, None)
    ]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "origin").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.assign_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )


def test_report_matches_brute_force(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    groups = compute_reference_groups(
        connect_duckdb_documents(dataset_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, dataset_dir).collect()
    ) == to_sorted_tuples(expected)
