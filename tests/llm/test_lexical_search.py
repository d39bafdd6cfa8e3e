import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from closeline import crosscheck
from closeline.llm import queries
from closeline.llm.arrays import lengths_to_offsets
from closeline.llm.lexical_search import BM25Params, search
from closeline.llm.presence_masks import PostingsBlock, TopK
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    assign_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.llm.sample_tables import connect_duckdb_documents

TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def extract_terms(text: str | None) -> list[bytes]:
    return [term.encode().lower() for term in TERM_PATTERN.findall(text or "")]


def compute_reference_ranking(
    docs: list[tuple],
    query_rows: list[tuple],
    top_k: int,
    params: BM25Params = BM25Params(),
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms, ranked = defaultdict(set), []
    for item_id, text in query_rows:
        query_terms[item_id].update(extract_terms(text))

    def compute_bm25(terms: set, counts: Counter) -> int:
        length_norm = (
            100 - params.b + params.b * counts.total() * n_documents // n_terms
        )
        idf_weights = {
            term: math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf
            * (10**9 * counts[term] // (1000 * counts[term] + params.k1 * length_norm))
            for term, idf in idf_weights.items()
        )

    for item_id, terms in query_terms.items():
        scores = [
            (doc_id, compute_bm25(terms & counts.keys(), counts))
            for doc_id, counts in doc_term_counts
        ]
        top_hits = sorted(
            (row for row in scores if row[1]),
            key=lambda row: (-row[1], row[0] is None, row[0]),
        )[:top_k]
        ranked += [(item_id, rank, *row) for rank, row in enumerate(top_hits, 1)]
    return to_sorted_tuples(ranked)


def generate_zipf_text(rng: random.Random, n_words: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(n_words))


@pytest.mark.parametrize(
    "top_k, scoring, block_bytes",
    [(5, BM25Params(), 1 << 20), (1000, BM25Params(k1=12, b=100), 300_000)],
)
def test_rankings_match_brute_force_bm25(either_spark, top_k, scoring, block_bytes):
    rng = random.Random(top_k)
    texts = [generate_zipf_text(rng, rng.randint(1, 80)) for _ in range(400)]
    long_text = generate_text(1, 150_000)
    docs = assign_doc_ids(
        [
            *texts,
            *[texts[0]] * 30,
            *EDGE_CASE_TEXTS,
            "École ÉCOLE W1_w2-X",
            f"{long_text} needle",
        ],
        -20,
    )
    docs += [docs[3], (None, texts[0]), (None, "needle"), (2**63 - 1, "needle")]
    query_rows = assign_doc_ids(
        [
            *(generate_zipf_text(rng, n) for n in (1, 3, 8, 9, 30, 900)),
            texts[0],
            *EDGE_CASE_TEXTS,
            long_text,
        ]
    )
    query_rows += [
        (100, "école X"),
        (100, "NEEDLE"),
        (None, "needle"),
        (101, "unheard"),
        query_rows[2],
    ]
    rng.shuffle(docs)

    docs_df, queries_df = map(
        with_clashing_columns,
        (create_documents_df(either_spark, docs), items(either_spark, query_rows)),
    )
    result_df = search(docs_df, queries_df, top_k, scoring, block_bytes)
    assert (
        result_df.schema.simpleString()
        == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert to_sorted_tuples(result_df.collect()) == compute_reference_ranking(
        docs, query_rows, top_k, scoring
    )


@pytest.mark.parametrize(
    "docs, asked",
    [([], ["a"]), (["a"], []), ([None, "--"], ["a"]), (["a"], [None, "b"])],
)
def test_returns_no_rows_for_empty_inputs_or_unmatched_queries(spark, docs, asked):
    assert (
        search(
            create_documents_df(spark, assign_doc_ids(docs)),
            items(spark, assign_doc_ids(asked)),
        ).collect()
        == []
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    result_df = search(
        create_documents_df(spark, assign_doc_ids(["the"] * 600 + ["the end"])),
        items(spark, [(1, "the"), (2, "the end")]),
    )
    assert [row[:3] for row in result_df.collect()] == [(2, 1, 600)]


def test_prunes_masks_that_cannot_reach_top_k():
    common_postings = np.arange(1000)
    rare_postings = np.arange(0, 1000, 100)
    impact_scores = np.concatenate(
        [1 + common_postings % 7, np.full(len(rare_postings), 50)]
    )
    tie_breaks = np.column_stack([np.zeros(1000, np.int64), common_postings])
    block = PostingsBlock(
        lengths_to_offsets([1000, 10]),
        np.concatenate([common_postings, rare_postings]),
        impact_scores,
        tie_breaks,
    )
    top_hits = TopK(3)
    assert block.search(np.array([0, 1]), top_hits) == len(rare_postings)
    assert top_hits.rows.tolist() == [[57, 0, 300], [56, 0, 600], [55, 0, 200]]
    assert block.search(np.array([0]), top_hits) == 0


def test_query_matches_duckdb_reference(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    expected = (
        connect_duckdb_documents(dataset_dir)
        .sql(crosscheck.load_query("best_documents_per_item"))
        .fetchall()
    )
    assert_same_rows(
        queries.best_documents_per_item(spark, dataset_dir).collect(), expected
    )
