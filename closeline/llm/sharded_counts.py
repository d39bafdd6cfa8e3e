"""Sum counts by key across blocks and return the global totals to each block.

A request is one row: a `block`, a `shard`, the block's sorted keys for that shard delta-encoded as
packed `gaps`, and one packed column per count. Its reply is the same row without the keys, and with
every count replaced by its sum over all blocks.

Each block emits at most `FAN_OUT` rows, and each task's fan-in has roughly the same limit. Larger
corpora use tree aggregation, where each level passes its partial sums to the next.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, find_run_starts
from closeline.llm.rows import Materializer
from closeline.llm.varints import pack, unpack

COUNT_COLUMNS = ("in_target", "in_all")
REPLY_COLUMNS = f"block long, shard long, {' binary, '.join(COUNT_COLUMNS)} binary"
REQUEST_COLUMNS = f"{REPLY_COLUMNS}, gaps binary"

FAN_OUT = 1024


def cap_shard_count(n_shards: int) -> int:
    return min(n_shards, FAN_OUT)


def assign_shards(keys: np.ndarray, n_shards: int, level: int = 0) -> np.ndarray:
    """Hash-partition the keys into `n_shards` shards. Each level uses different bits of the hash."""
    return (
        (keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(24)).view(np.int64)
        // FAN_OUT**level
        % n_shards
    )


def replies_to(
    requests: DataFrame, n_blocks: int, store: Materializer, level: int = 1
) -> DataFrame:
    """Return one reply per request, with the global totals for its keys.

    Above `FAN_OUT` blocks, the blocks are hashed into groups (the `lane` column). Each lane merges its
    requests per shard and acts as a single block at the next level, where the shard is split into subshards.
    """
    n_lanes = math.ceil(n_blocks / FAN_OUT)
    if n_lanes <= 1:
        return requests.groupBy("shard").applyInArrow(_sum_counts, REPLY_COLUMNS)

    def sort_by_subshard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort a lane's keys by subshard and key, and the subshards in that order."""
        subshards = assign_shards(keys, cap_shard_count(n_lanes), level)
        order = np.lexsort((keys, subshards))
        return order, subshards[order]

    def merge_requests(lane_requests: pa.Table) -> pa.Table:
        aggregator = _ShardAggregator(lane_requests)
        order, subshards = sort_by_subshard(aggregator.keys)
        counts = {count: aggregator.sum_of(count)[order] for count in COUNT_COLUMNS}
        return build_requests(
            lane_requests["lane"][0],
            lane_requests["shard"][0].as_py() * FAN_OUT + subshards,
            aggregator.keys[order],
            counts,
        )

    def distribute_totals(lane_requests: pa.Table, lane_replies: pa.Table) -> pa.Table:
        aggregator = _ShardAggregator(lane_requests)
        totals = lane_replies.sort_by("shard")
        inverse_order = np.argsort(sort_by_subshard(aggregator.keys)[0])
        return aggregator.reply(
            {
                count: unpack(totals[count].combine_chunks())[0][inverse_order]
                for count in COUNT_COLUMNS
            }
        )

    requests_by_lane = store(
        requests.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(n_lanes)))
    ).groupBy("shard", "lane")
    totals = store(
        replies_to(
            requests_by_lane.applyInArrow(merge_requests, REQUEST_COLUMNS),
            n_lanes,
            store,
            level + 1,
        )
    )
    totals_by_lane = totals.withColumn(
        "coarser", F.expr(f"shard div {FAN_OUT}")
    ).groupBy("coarser", "block")
    return requests_by_lane.cogroup(totals_by_lane).applyInArrow(
        distribute_totals, REPLY_COLUMNS
    )


def build_requests(
    block: pa.Scalar,
    shards: np.ndarray,
    keys: np.ndarray,
    counts: dict[str, np.ndarray],
) -> pa.Table:
    """Build one request per shard from a block's keys and counts, which must be sorted by shard and then by key."""
    shard_starts = find_run_starts(shards)
    deltas = np.diff(keys, prepend=0)
    deltas[shard_starts] = keys[shard_starts]
    packed = {
        name: pack(values, np.append(shard_starts, len(keys)))
        for name, values in {**counts, "gaps": deltas}.items()
    }
    return pa.table(
        {
            "block": pa.repeat(block, len(shard_starts)),
            "shard": shards[shard_starts],
            **packed,
        }
    )


class _ShardAggregator:
    """Aggregates a batch of requests for one shard. `keys` holds the distinct keys in first-seen order."""

    def __init__(self, requests: pa.Table):
        self.requests = requests
        deltas, self.offsets = unpack(requests["gaps"].combine_chunks())
        prefix_sums = lengths_to_offsets(deltas)
        keys = prefix_sums[1:] - np.repeat(
            prefix_sums[self.offsets[:-1]], np.diff(self.offsets)
        )
        encoded = pa.array(keys).dictionary_encode()
        self.keys = encoded.dictionary.to_numpy()
        self.which = encoded.indices.to_numpy()

    def sum_of(self, count: str) -> np.ndarray:
        return np.bincount(
            self.which, unpack(self.requests[count].combine_chunks())[0]
        ).astype(np.int64)

    def reply(self, totals: dict[str, np.ndarray]) -> pa.Table:
        counts = {
            count: pack(key_totals[self.which], self.offsets)
            for count, key_totals in totals.items()
        }
        return pa.table(
            {"block": self.requests["block"], "shard": self.requests["shard"], **counts}
        )


def _sum_counts(requests: pa.Table) -> pa.Table:
    aggregator = _ShardAggregator(requests)
    return aggregator.reply(
        {count: aggregator.sum_of(count) for count in COUNT_COLUMNS}
    )
