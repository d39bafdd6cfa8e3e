"""Top-k document retrieval for a set of queries, using BM25 with integer arithmetic.

A single scan builds blocks of postings for the query terms, without shuffling any text.
Corpus statistics are aggregated from the blocks, which are then searched within their partitions
(see `presence_masks`). Only each task's top-k documents per query are shuffled for final ranking.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.frames import union_by_name
from closeline.functions.joins import lookup_join
from closeline.functions.ordering import with_running_total
from closeline.llm.arrays import lengths_to_offsets, parent_indices
from closeline.llm.batches import (
    MAX_BATCH_BYTES,
    make_arrow_udf,
    flatten_list_array,
    to_list_array,
    map_texts,
)
from closeline.llm.hash_filter import HashFilter
from closeline.llm.hashing import xxh64
from closeline.llm.presence_masks import PostingsBlock, TopK
from closeline.llm.rows import scratch_tables, get_column_type
from closeline.llm.texts import Texts, Words
from closeline.workspace import materialize

TOP_K = 50

# Per-task memory budget for one block of queries, covering their terms and top-k candidates.
QUERY_BLOCK_BYTES = 32 << 20
BYTES_PER_ENTRY = 24

# Merge candidates from this many tasks first, so that group sizes grow more slowly than the task count.
FAN_IN = 1024

# Lookup table by byte value: true for ASCII letters, digits and all bytes of non-ASCII characters.
_TERM_BYTES = np.array([value > 127 or chr(value).isalnum() for value in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# With this seed, XXH64 matches Spark's `xxhash64`.
_SPARK_SEED = 42

_INDEX_COLUMNS = (
    "doc_ids array<long>, lengths array<long>, terms array<binary>, counts array<long>, documents binary,"
    " frequencies binary"
)


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters as scaled integers: `k1` in tenths and `b` in percent.

    For a corpus of N documents and L total terms, a term with document frequency df has weight
    w = floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has length norm m = 100 - b + (b n N div L).
    Each query term with term frequency tf adds w (10^9 tf div (1000 tf + k1 m)) to the document's score.
    Integer arithmetic makes scores independent of summation order.
    """

    k1: int = 20
    b: int = 50

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 may not be negative, and b lies between 0 and 100")


class CorpusStats(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    n_documents: int
    n_terms: int


def search(
    documents: DataFrame,
    queries: DataFrame,
    top_k: int = TOP_K,
    scoring: BM25Params = BM25Params(),
    query_block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the `top_k` documents per query (`item_id`, `text`) as `item_id`, `rank`, `doc_id` and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Query
    terms are deduplicated. Only positive scores are ranked, starting at rank 1. Ties are broken by
    integer `doc_id`, nulls last. The search is exact and runs eagerly. Queries are sent to tasks in blocks
    of `query_block_bytes`, exceeded by at most one query; the block size does not affect the result.

    Null or empty texts have no terms and never match. Texts are not truncated. Every document row is
    ranked, including duplicates. Query rows with the same id, including null, are merged into one query
    with the union of their terms. Other columns are ignored, and empty input returns no rows.
    """
    if top_k < 1 or query_block_bytes < 1:
        raise ValueError("top_k and query_block_bytes must be positive")
    spark = documents.sparkSession
    with scratch_tables(spark) as checkpoint:
        tokenize_udf = make_arrow_udf(spark, _extract_term_lists, "array<binary>")
        query_terms = checkpoint(
            queries.select(
                "item_id", F.explode(tokenize_udf("text")).alias("term")
            ).distinct()
        )
        indexer = partial(
            _index_block,
            wanted=HashFilter(query_terms.selectExpr("xxhash64(term) AS hash"), "hash"),
        )
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        index = checkpoint(map_texts(texts, indexer, _INDEX_COLUMNS, MAX_BATCH_BYTES))

        doc_lengths = index.select(F.explode("lengths").alias("n"))
        corpus = CorpusStats(
            *doc_lengths.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first()
        )
        blocks = _iter_query_blocks(
            _with_term_weights(
                query_terms, checkpoint(_count_document_frequencies(index)), corpus
            ),
            top_k,
            query_block_bytes,
        )
        schema = (
            f"item_id {get_column_type(queries, 'item_id')}, doc_id long, score long"
        )
        search_fns = (
            partial(_search_blocks, QueryBlock(block), top_k, scoring, corpus)
            for block in blocks
        )
        return union_by_name(
            [
                materialize(_rank_top_k(index.mapInArrow(fn, schema), top_k))
                for fn in search_fns
            ]
        )


class QueryBlock:
    """A block of queries whose terms are dictionary-encoded against a shared `vocabulary`."""

    def __init__(self, queries: pa.Table):
        self.item_ids = queries["item_id"].combine_chunks()
        entries, self.offsets = flatten_list_array(queries["terms"].combine_chunks())
        self.vocabulary, self.terms = Texts.of(entries.field("term")).distinct()
        self.weights = np.zeros(len(self.vocabulary), np.int64)
        self.weights[self.terms] = entries.field("weight").to_numpy()


def _extract_terms(column: pa.Array) -> Words:
    words = Words.of(Texts.of(column), _TERM_BYTES)
    return words._replace(
        spelled=Texts(_LOWER_CASE[words.spelled.data], words.spelled.offsets)
    )


def _extract_term_lists(column: pa.Array) -> pa.Array:
    words = _extract_terms(column)
    return to_list_array(words.spelled.column().cast(pa.binary()), words.offsets)


def _index_block(batch: pa.RecordBatch, wanted: HashFilter) -> dict:
    """Build a single-row inverted index of the batch for the terms that pass `wanted`.

    `counts` holds the number of postings for each of `terms`. Postings are packed as 32-bit integers.
    """
    words = _extract_terms(batch["text"])
    unique_terms, term_ids = words.spelled.distinct()
    term_bytes, offsets = Texts.of(unique_terms)
    is_indexed = wanted.passes(
        xxh64(term_bytes, offsets[:-1], offsets[1:], _SPARK_SEED)
    )
    occurrences = np.flatnonzero(is_indexed[term_ids])
    keys = (np.cumsum(is_indexed) - 1)[term_ids[occurrences]] * len(
        batch
    ) + parent_indices(words.offsets)[occurrences]
    postings, frequencies = np.unique(keys, return_counts=True)
    list_columns = {
        "doc_ids": batch["doc_id"],
        "lengths": np.diff(words.offsets),
        "terms": unique_terms.filter(is_indexed).cast(pa.binary()),
        "counts": np.bincount(postings // len(batch)),
    }
    packed_columns = {"documents": postings % len(batch), "frequencies": frequencies}
    return {
        **{
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in list_columns.items()
        },
        **{
            name: pa.array([values.astype("<u4").tobytes()])
            for name, values in packed_columns.items()
        },
    }


def _count_document_frequencies(index: DataFrame) -> DataFrame:
    partial_counts = index.selectExpr("inline(arrays_zip(terms, counts)) AS (term, n)")
    return partial_counts.groupBy("term").agg(F.sum("n").alias("df"))


def _with_term_weights(
    query_terms: DataFrame, doc_frequencies: DataFrame, corpus: CorpusStats
) -> DataFrame:
    """Add an IDF `weight` to each query term and drop terms that cannot contribute to a score."""
    weight = F.floor(
        1000 * F.ln(F.lit(2.0 * corpus.n_documents + 2) / (2 * F.col("df") + 1))
    )
    return (
        lookup_join(query_terms, doc_frequencies, "term")
        .withColumn("weight", weight)
        .filter("weight > 0")
    )


def _iter_query_blocks(
    weighted_terms: DataFrame, top_k: int, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect queries and their `terms` to the driver one block at a time. Always yields at least one block."""
    queries = weighted_terms.groupBy("item_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms"),
        (
            F.sum(F.octet_length("term") + BYTES_PER_ENTRY) + BYTES_PER_ENTRY * top_k
        ).alias("n_bytes"),
    )
    batched = with_running_total(queries, ["item_id"], "n_bytes")
    batched = batched.selectExpr(
        "item_id", "terms", f"(running_total - n_bytes) div {block_bytes} AS block"
    )
    for block_id in sorted(
        block for (block,) in batched.select("block").distinct().collect()
    ) or [0]:
        yield batched.filter(F.col("block") == block_id).toArrow()


def _search_blocks(
    queries: QueryBlock,
    top_k: int,
    scoring: BM25Params,
    corpus: CorpusStats,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top-k documents per query. Earlier blocks set the score threshold for later ones."""
    collectors = [TopK(top_k) for _ in queries.item_ids]
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block_terms = row["terms"].flatten().cast(pa.large_binary())
        term_idx = (
            pc.index_in(queries.vocabulary, value_set=block_terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        is_in_block = term_idx >= 0
        if not is_in_block.any():
            continue
        weights = np.zeros(len(block_terms), np.int64)
        weights[term_idx[is_in_block]] = queries.weights[is_in_block]
        block = _score_block(row, weights, scoring, corpus)
        for terms, collector in zip(
            np.split(term_idx[queries.terms], queries.offsets[1:-1]), collectors
        ):
            block.search(terms[terms >= 0], collector)
    if collectors:
        score, is_null_id, doc_id = np.concatenate([c.rows for c in collectors]).T
        item_id = queries.item_ids.take(
            parent_indices(lengths_to_offsets([len(c.rows) for c in collectors]))
        )
        yield pa.record_batch(
            {
                "item_id": item_id,
                "doc_id": pa.array(doc_id, mask=is_null_id > 0),
                "score": score,
            }
        )


def _score_block(
    row: pa.RecordBatch, weights: np.ndarray, scoring: BM25Params, corpus: CorpusStats
) -> PostingsBlock:
    counts = row["counts"].flatten().to_numpy()
    doc_ids = row["doc_ids"].flatten()
    buffers = (row[name][0].as_py() for name in ("documents", "frequencies"))
    doc_idx, tf = (np.frombuffer(buffer, "<u4").astype(np.int64) for buffer in buffers)
    # Use Python integers because document length times corpus size can overflow 64 bits.
    scaled_lengths = [
        scoring.b * n * corpus.n_documents // corpus.n_terms
        for n in row["lengths"].flatten().to_pylist()
    ]
    length_norms = scoring.k1 * (100 - scoring.b + np.array(scaled_lengths, np.int64))
    term_scores = np.repeat(weights, counts) * (
        10**9 * tf // (1000 * tf + length_norms[doc_idx])
    )
    tie_breakers = np.column_stack(
        [
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            doc_ids.fill_null(0).to_numpy(),
        ]
    )
    return PostingsBlock(lengths_to_offsets(counts), doc_idx, term_scores, tie_breakers)


def _rank_top_k(candidates: DataFrame, top_k: int) -> DataFrame:
    def keep_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top_k
        )

    bucketed = candidates.withColumn("lane", F.floor(F.spark_partition_id() / FAN_IN))
    return keep_top_k(
        keep_top_k(bucketed, "item_id", "lane").drop("rank"), "item_id"
    ).select("item_id", "rank", "doc_id", "score")
