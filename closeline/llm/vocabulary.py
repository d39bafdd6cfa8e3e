"""A word-to-id vocabulary of arbitrary size, stored in a sharded Spark table and queried per document block.

Each block is one row with a `block` id, the hashes of its distinct `words`, and `n_documents`,
the document frequency of each word within the block.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.llm import sharded_counts
from closeline.llm.arrays import find_run_starts
from closeline.llm.batches import flatten_list_array, to_list_array
from closeline.llm.rows import Materializer
from closeline.llm.varints import pack, unpack

UNKNOWN = 0

# Target number of lookups served by each shard replica, per word in the shard.
LOOKUPS_PER_WORD = 8

_REQUEST_SCHEMA = "block long, shard long, words array<long>"
_RESPONSE_SCHEMA = "block long, shard long, ids binary"


class Vocabulary(NamedTuple):
    """A `table` of `size` rows with columns `shard`, `word` and `id`. Ids are below `id_limit` and may have gaps."""

    table: DataFrame
    size: int
    id_limit: int
    n_shards: int
    shard_words: int

    @classmethod
    def of(
        cls,
        blocks: DataFrame,
        min_documents: int,
        first_id: int,
        shard_words: int,
        materialize: Materializer,
    ) -> "Vocabulary":
        """Index words found in at least `min_documents` documents. Frequent words get low ids for shorter varints."""
        counts = blocks.selectExpr(
            "inline(arrays_zip(words, n_documents)) AS (word, n)"
        )
        frequent_words = materialize(
            counts.groupBy("word")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_documents)
        )
        size = frequent_words.count()
        n_shards = math.ceil((size or 1) / shard_words)
        # Interleave ids across shards to avoid ranking all words in a single task.
        rank = (
            F.row_number()
            .over(Window.partitionBy("shard").orderBy(F.desc("n"), "word"))
            .cast("long")
            - 1
        )
        sharded = frequent_words.withColumn("shard", F.pmod("word", F.lit(n_shards)))
        table = materialize(
            sharded.select(
                "shard",
                "word",
                (first_id + rank * n_shards + F.col("shard")).alias("id"),
            )
        )
        last_id = table.agg(F.max("id")).first()[0]
        return cls(
            table, size, last_id + 1 if size else first_id, n_shards, shard_words
        )

    def look_up(self, blocks: DataFrame, materialize: Materializer) -> DataFrame:
        """Return the varint-encoded word `ids` for each `block` and `shard`. Decode them with `resolve_word_ids`.

        Each block emits at most `sharded_counts.FAN_OUT` requests. With more shards, requests target shard ranges.
        """
        depth = next(
            levels
            for levels in count(1)
            if sharded_counts.FAN_OUT**levels >= self.n_shards
        )
        fan_out = next(
            branches for branches in count(1) if branches**depth >= self.n_shards
        )
        n_shards = self.n_shards
        range_size = fan_out ** (depth - 1)

        def generate_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, words in zip(batch["block"], batch["words"]):
                    yield _build_requests(
                        block, words.values.to_numpy(), n_shards, range_size
                    )

        n_blocks, n_lookups = blocks.agg(
            F.count("*"), F.sum(F.size("n_documents"))
        ).first()
        n_replicas = math.ceil(
            (n_lookups or 1) / (LOOKUPS_PER_WORD * self.shard_words * n_shards)
        )
        requests = blocks.select("block", "words").mapInArrow(
            generate_requests, _REQUEST_SCHEMA
        )
        return self._replies(
            requests, n_blocks, range_size, fan_out, n_replicas, materialize
        )

    def _replies(
        self,
        requests: DataFrame,
        n_blocks: int,
        range_size: int,
        fan_out: int,
        n_replicas: int,
        materialize: Materializer,
    ) -> DataFrame:
        """Resolve requests spanning `range_size` shards by merging them per hash bucket and recursing on subranges.

        Frequent words are hot keys requested by every block, so single shards are salted (`lane`) over `n_replicas` replicas.
        """
        n_shards = self.n_shards
        n_buckets = n_replicas if range_size == 1 else math.ceil(n_blocks / fan_out)
        salted_requests = requests.withColumn(
            "lane", F.pmod(F.xxhash64("block"), F.lit(n_buckets))
        )
        if range_size == 1:
            replicas = self.table.selectExpr(
                "*", f"explode(sequence(0L, {n_buckets - 1}L)) AS lane"
            )
            return (
                salted_requests.groupBy("shard", "lane")
                .cogroup(replicas.groupBy("shard", "lane"))
                .applyInArrow(_build_responses, _RESPONSE_SCHEMA)
            )

        def merge_requests(bucket_requests: pa.Table) -> pa.Table:
            return pa.table(
                _build_requests(
                    bucket_requests["lane"][0],
                    _get_distinct_words(bucket_requests),
                    n_shards,
                    range_size // fan_out,
                )
            )

        def split_responses(
            bucket_requests: pa.Table, merged_responses: pa.Table
        ) -> pa.Table:
            words = _get_distinct_words(bucket_requests)
            return _build_responses(
                bucket_requests,
                pa.table(
                    {
                        "word": words,
                        "id": resolve_word_ids(words, merged_responses, n_shards),
                    }
                ),
            )

        requests_by_bucket = materialize(salted_requests).groupBy("shard", "lane")
        merged_requests = requests_by_bucket.applyInArrow(
            merge_requests, _REQUEST_SCHEMA
        )
        responses = materialize(
            self._replies(
                merged_requests,
                n_buckets,
                range_size // fan_out,
                fan_out,
                n_replicas,
                materialize,
            )
        )
        responses_by_bucket = responses.withColumn(
            "wider", F.expr(f"shard div {fan_out}")
        ).groupBy("wider", "block")
        return requests_by_bucket.cogroup(responses_by_bucket).applyInArrow(
            split_responses, _RESPONSE_SCHEMA
        )


def resolve_word_ids(
    words: np.ndarray, responses: pa.Table, n_shards: int
) -> np.ndarray:
    """Map a block's `words` to their ids, or `UNKNOWN`, using that block's rows from `Vocabulary.look_up`."""
    ids = np.empty(len(words), np.int64)
    ids[_argsort_by_shard(words, n_shards)] = unpack(
        responses.sort_by("shard")["ids"].combine_chunks()
    )[0]
    return ids


def _argsort_by_shard(words: np.ndarray, n_shards: int) -> np.ndarray:
    return np.argsort(
        (words % n_shards).astype(np.min_scalar_type(n_shards)), kind="stable"
    )


def _build_requests(
    block: pa.Scalar, words: np.ndarray, n_shards: int, range_size: int
) -> pa.RecordBatch:
    words = words[_argsort_by_shard(words, n_shards)]
    shards = words % n_shards // range_size
    run_starts = find_run_starts(shards)
    word_lists = to_list_array(words, np.append(run_starts, len(words)))
    return pa.record_batch(
        {
            "block": pa.repeat(block, len(run_starts)),
            "shard": shards[run_starts],
            "words": word_lists,
        }
    )


def _get_distinct_words(requests: pa.Table) -> np.ndarray:
    return np.unique(requests["words"].combine_chunks().flatten().to_numpy())


def _build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
    words, offsets = flatten_list_array(requests["words"].combine_chunks())
    ids = (
        shard["id"]
        .take(pc.index_in(words, shard["word"].combine_chunks()))
        .fill_null(UNKNOWN)
    )
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "ids": pack(ids.to_numpy(), offsets),
        }
    )
