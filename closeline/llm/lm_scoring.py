"""Document ranking by cross-entropy difference (Moore and Lewis, 2010).

Two word n-gram models are trained with the same vocabulary, order and smoothing: a target model
on in-domain documents, and a background model on all documents. A document's score is its mean
per-token target loss minus its background loss, so lower scores indicate target-like text.

The vocabulary and n-gram counts grow with the corpus, so they are never pruned to a fixed size,
collected or broadcast. Each block of documents looks up its word ids (see `vocabulary`), counts its
n-grams locally and exchanges those counts for global totals (see `sharded_counts`). Text is never
shuffled: blocks store token ids, and target rows are identified by a join on document id.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.frames import union_by_name
from closeline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    segment_sums,
)
from closeline.llm.batches import to_list_array, map_texts
from closeline.llm.rows import Materializer, scratch_tables, get_column_type
from closeline.llm.sharded_counts import (
    COUNT_COLUMNS,
    REQUEST_COLUMNS,
    cap_shard_count,
    replies_to,
    build_requests,
    assign_shards,
)
from closeline.llm.texts import Texts, Words
from closeline.llm.varints import pack, unpack
from closeline.llm.vocabulary import UNKNOWN, Vocabulary, resolve_word_ids
from closeline.workspace import materialize

# Token ids start at 1 so that n-grams of different orders get distinct integer keys.
# An out-of-vocabulary word's id is FIRST_SHAPE plus a bitmask of the byte classes it contains.
BYTE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,]",
    rb"[\x80-\xff]",
    rb"[^a-zA-Z0-9.,\x80-\xff]",
)
BOUNDARY, FIRST_SHAPE = 1, 2
FIRST_WORD_ID = FIRST_SHAPE + 2 ** len(BYTE_CLASSES)

_BYTE_CLASS_BIT = np.array(
    [
        next(
            1 << bit
            for bit, regex in enumerate(BYTE_CLASSES)
            if re.match(regex, bytes([byte]))
        )
        for byte in range(256)
    ]
)

# Bytes of text per block. On average, a shard receives at most half this many n-grams.
BLOCK_BYTES = 2 << 20

# Sizes vocabulary shards to take about as much memory as a block.
BYTES_PER_WORD = 32

MAX_KEY = 2**63 - 1

RESULT_COLUMNS = "n_tokens long, n_unknown long, target_bits double, background_bits double, score double"


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains every word that occurs in at least `min_documents` documents, with no size cap.
    Out-of-vocabulary words map to their word shape (the character classes they contain). This separates
    ordinary rare words from `SALE!!` or `$$$`, no matter how often a single text repeats them.
    Unigrams use add-one smoothing, and each higher order is smoothed towards the next lower order with
    a weight of `prior` pseudo-counts.
    """

    order: int = 2
    min_documents: int = 5
    prior: float = 1000.0

    def __post_init__(self):
        if self.order < 1:
            raise ValueError("order must be positive")


def score_documents(
    documents: DataFrame,
    target: DataFrame,
    settings: ModelSettings = ModelSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_unknown`, `target_bits`, `background_bits` and `score`.

    Text is split on ASCII whitespace without normalization, and an end token is appended. The bits columns
    are mean per-token losses and `score` is their difference; lower means more similar to the documents
    whose `doc_id` is in `target`. Scoring is leave-one-out: a document's own n-grams are excluded from
    both models, so being in the target set gives no advantage.

    Texts are not truncated. Null or empty texts have 0 tokens and null losses. Duplicate rows are counted
    and scored each time. Rows with a null id are scored but are never targets. With no target documents,
    the target model is uniform over all tokens. Other columns are ignored, and empty input returns no
    rows. The job runs eagerly.
    """
    rows = documents.select("doc_id", "text")
    id_type = get_column_type(rows, "doc_id")
    with scratch_tables(documents.sparkSession) as checkpoint:
        blocks, n_ids, id_limit = _encode(rows, settings, block_bytes, checkpoint)
        doc_positions = blocks.selectExpr(
            "block", "posexplode(doc_ids) AS (row, doc_id)"
        )
        target_positions = doc_positions.join(
            target.select("doc_id"), "doc_id", "left_semi"
        )
        targets = checkpoint(
            target_positions.groupBy("block").agg(F.collect_list("row").alias("rows"))
        )

        n_blocks, n_tokens = blocks.agg(F.count("*"), F.sum("n_tokens")).first()
        n_shards = cap_shard_count(
            math.ceil(2 * (n_tokens or 1) * settings.order / block_bytes)
        )
        models = _Models(settings, n_ids, id_limit, n_shards)
        replies = replies_to(
            _apply_per_block(blocks, targets, models.ask, REQUEST_COLUMNS),
            n_blocks,
            checkpoint,
        )
        return materialize(
            _apply_per_block(
                blocks,
                union_by_name([targets, replies]),
                models.score,
                f"doc_id {id_type}, {RESULT_COLUMNS}",
            )
        )


def _apply_per_block(
    blocks: DataFrame,
    messages: DataFrame,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its `messages` and apply `step`. Steps in the same query reuse the blocks' shuffle."""

    def apply_step(block: pa.Table, block_messages: pa.Table) -> pa.Table:
        return step(block, block_messages)

    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(apply_step, schema)
    )


def _encode(
    rows: DataFrame, settings: ModelSettings, block_bytes: int, checkpoint: Materializer
) -> tuple[DataFrame, int, int]:
    """Encode documents as token ids. Return the blocks, the number of ids and an exclusive upper bound on the ids."""
    block_schema = f"doc_ids array<{get_column_type(rows, 'doc_id')}>, n_tokens long, tokens array<binary>"
    with scratch_tables(rows.sparkSession) as temp_checkpoint:
        word_schema = "shapes binary, words array<long>, n_documents array<int>"
        tokenized = map_texts(
            rows, _tokenize_block, f"{block_schema}, {word_schema}", block_bytes
        )
        blocks = temp_checkpoint(
            tokenized.withColumn("block", F.monotonically_increasing_id())
        )
        words_per_shard = math.ceil(block_bytes / BYTES_PER_WORD)
        vocabulary = Vocabulary.of(
            blocks,
            settings.min_documents,
            FIRST_WORD_ID,
            words_per_shard,
            temp_checkpoint,
        )
        replies = temp_checkpoint(vocabulary.look_up(blocks, temp_checkpoint))
        remap = partial(_remap_token_ids, n_shards=vocabulary.n_shards)
        encoded = checkpoint(
            _apply_per_block(
                blocks.drop("n_documents"),
                replies,
                remap,
                f"block long, {block_schema}",
            )
        )
        return encoded, FIRST_WORD_ID + vocabulary.size, vocabulary.id_limit


def _tokenize_block(batch: pa.RecordBatch) -> dict:
    """Tokenize the batch into a single row. Tokens are 1-based indices into `words`, and 0 marks a document's end."""
    words = Words.of(Texts.of(batch["text"]))
    unique_words, word_idx = words.spelled.distinct()
    vocab = Texts.of(unique_words)
    lengths = np.diff(words.offsets)
    pairs = np.sort(word_idx * np.int64(len(batch)) + parent_indices(words.offsets))
    tokens = np.insert(word_idx + np.int64(1), words.offsets[1:][lengths > 0], 0)
    row_offsets = np.array([0, len(batch)])
    vocab_offsets = np.array([0, len(unique_words)])
    return {
        "doc_ids": to_list_array(batch["doc_id"], row_offsets),
        "n_tokens": [len(tokens)],
        "tokens": to_list_array(
            pack(tokens, lengths_to_offsets(lengths + (lengths > 0))), row_offsets
        ),
        "shapes": pack(
            np.bitwise_or.reduceat(_BYTE_CLASS_BIT[vocab.data], vocab.offsets[:-1]),
            vocab_offsets,
        ),
        "words": to_list_array(vocab.hashes(), vocab_offsets),
        "n_documents": to_list_array(
            np.bincount(pairs[find_run_starts(pairs)] // len(batch)).astype(np.int32),
            vocab_offsets,
        ),
    }


def _remap_token_ids(row: pa.Table, replies: pa.Table, n_shards: int) -> pa.Table:
    """Replace block-local token ids with global token ids."""
    word_ids = resolve_word_ids(row["words"][0].values.to_numpy(), replies, n_shards)
    shape_ids = FIRST_SHAPE + unpack(row["shapes"].combine_chunks())[0]
    local_ids, offsets = unpack(row["tokens"][0].values)
    tokens = pack(
        np.append(BOUNDARY, np.where(word_ids == UNKNOWN, shape_ids, word_ids))[
            local_ids
        ],
        offsets,
    )
    metadata = row.select(["block", "doc_ids", "n_tokens"])
    return metadata.append_column(
        "tokens", to_list_array(tokens, np.array([0, len(tokens)]))
    )


class _Block(NamedTuple):
    """A block's tokens and its distinct n-grams of all orders, sorted by shard and then by key."""

    tokens: np.ndarray
    offsets: np.ndarray
    in_target: np.ndarray
    keys: np.ndarray
    shards: np.ndarray
    # `ending[n, i]` is the index in `keys` of the n-gram of length `n` that ends at token `i`.
    ending: np.ndarray


@dataclass(frozen=True)
class _Models:
    settings: ModelSettings
    n_ids: int
    id_limit: int
    n_shards: int

    def ask(self, row: pa.Table, targets: pa.Table) -> pa.Table:
        """Build per-shard requests with the block's sorted, delta-encoded n-gram keys and their local counts."""
        block = self._open(row, targets)
        target_counts = np.bincount(
            block.ending[:, block.in_target].ravel(), minlength=len(block.keys)
        )
        counts = {
            "in_target": target_counts,
            "in_all": np.bincount(block.ending.ravel()),
        }
        return build_requests(row["block"][0], block.shards, block.keys, counts)

    def score(self, row: pa.Table, targets_and_replies: pa.Table) -> pa.Table:
        """Score each document in the block. Sorting the replies by shard aligns them with the block's n-grams."""
        block = self._open(row, targets_and_replies)
        totals = targets_and_replies.sort_by("shard")
        target_counts, background_counts = (
            unpack(totals[name].combine_chunks())[0] for name in COUNT_COLUMNS
        )
        doc_idx = parent_indices(block.offsets)
        in_doc_counts = np.array(
            [
                _count_occurrences(grams * len(block.offsets) + doc_idx)
                for grams in block.ending
            ]
        )
        target_losses = self._losses(
            target_counts[block.ending] - in_doc_counts * block.in_target, block.offsets
        )
        background_losses = self._losses(
            background_counts[block.ending] - in_doc_counts, block.offsets
        )
        lengths = np.diff(block.offsets)
        is_unknown = (block.tokens >= FIRST_SHAPE) & (block.tokens < FIRST_WORD_ID)

        def average_per_doc(losses: np.ndarray) -> pa.Array:
            return pa.array(
                segment_sums(losses, block.offsets) / np.maximum(lengths, 1),
                mask=lengths == 0,
            )

        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "n_tokens": lengths,
                "n_unknown": segment_sums(is_unknown.astype(np.int64), block.offsets),
                "target_bits": average_per_doc(target_losses),
                "background_bits": average_per_doc(background_losses),
                "score": average_per_doc(target_losses - background_losses),
            }
        )

    def _losses(self, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each token's loss in bits from the counts of n-grams ending at it. Order 0 counts all tokens."""
        is_nonempty = np.diff(offsets) > 0
        first_idx = offsets[:-1][is_nonempty]
        last_idx = offsets[1:][is_nonempty] - 1
        probability = np.full(counts.shape[1], 1 / (self.n_ids - 1))
        for n in range(1, self.settings.order + 1):
            context_counts = np.roll(counts[n - 1], 1)
            # Document starts and ends are equally frequent, so reuse the end token's count for the start context.
            context_counts[first_idx] = counts[min(n - 1, 1), last_idx]
            prior = self.settings.prior if n > 1 else self.n_ids - 1
            probability = (counts[n] + prior * probability) / (context_counts + prior)
        return -np.log2(probability)

    def _open(self, row: pa.Table, targets: pa.Table) -> _Block:
        tokens, offsets = unpack(row["tokens"][0].values)
        is_target_doc = np.isin(
            np.arange(len(offsets) - 1),
            targets["rows"].combine_chunks().flatten().to_numpy(),
        )
        is_target_token = np.repeat(is_target_doc, np.diff(offsets))
        positions = concat_ranges(0, np.diff(offsets))
        grams = np.zeros((self.settings.order + 1, len(tokens)), np.int64)
        for lag in range(self.settings.order):
            lagged_tokens = np.where(positions < lag, BOUNDARY, np.roll(tokens, lag))
            grams[lag + 1] = self._extended(grams[lag], lag, lagged_tokens)

        encoded = pa.array(grams.ravel()).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        shards = assign_shards(keys, self.n_shards)
        key_order = np.argsort(keys)
        sort_order = key_order[
            np.argsort(
                shards[key_order].astype(np.min_scalar_type(self.n_shards)),
                kind="stable",
            )
        ]
        inverse_order = np.empty_like(sort_order)
        inverse_order[sort_order] = np.arange(len(sort_order))
        gram_idx = inverse_order[encoded.indices.to_numpy()].reshape(grams.shape)
        return _Block(
            tokens,
            offsets,
            is_target_token,
            keys[sort_order],
            shards[sort_order],
            gram_idx,
        )

    def _extended(
        self, keys: np.ndarray, length: int, prev_tokens: np.ndarray
    ) -> np.ndarray:
        """Prepend a token to each n-gram of `length`. Keys are base-`id_limit` integers, or hashes if too large."""
        if self.id_limit ** (length + 1) <= MAX_KEY:
            return keys + prev_tokens * self.id_limit**length
        pairs = (
            np.column_stack([keys, prev_tokens * self.settings.order + length])
            .ravel()
            .view(np.uint8)
        )
        return Texts(pairs, 16 * np.arange(len(keys) + 1)).hashes() & MAX_KEY


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    indices = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(indices)[indices]
