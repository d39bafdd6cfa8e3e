"""Remove long duplicate word sequences from a corpus using relative Lempel-Ziv parsing.

The corpus serves as its own reference. Spark partitions it into reference blocks and routes each passage
of a document to the block that contains all of its possible long matches (see `passages`); parsing it
against any other block would only give short factors. Each task indexes its blocks and factorizes the
passages greedily (Kuruppu, Puglisi and Zobel, 2010).
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from closeline.llm.arrays import concat_ranges
from closeline.llm.batches import make_arrow_udf, to_struct_array
from closeline.llm.passages import (
    MAX_BUCKET_SIZE,
    Spans,
    WordUnits,
    outside,
    with_repeated_spans,
)
from closeline.llm.texts import Texts, Words

MIN_WORDS = 35


def remove_repeated_words(
    documents: DataFrame, min_words: int = MIN_WORDS, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including overlapping ones, and duplicates are detected on the original input. Adds:

    - `spans`: the removed ranges, as `start` and exclusive `end` word offsets;
    - `n_words`: the word count of the input;
    - `kept_text`: the remaining words, joined by single spaces.

    A null or empty text has no words, and a text with fewer than `min_words` keeps all of them. Rows are
    identified by position, not by id: repeated rows count as duplicates, and null or shared ids are allowed.
    Texts are never truncated. Other columns pass through unless they share a name with an output column,
    and empty input returns no rows.
    """
    spans_df = with_repeated_spans(
        documents, WordUnits, min_words, long_factors, max_bucket
    )
    result = make_arrow_udf(
        documents.sparkSession, _remove_word_spans, "n_words long, kept_text string"
    )("text", "spans")
    return spans_df.withColumns(
        {"n_words": result["n_words"], "kept_text": result["kept_text"]}
    )


class ReferenceBlock:
    """A suffix array over the concatenated word ids of passages, each terminated by a unique sentinel."""

    def __init__(self, words: Words):
        vocabulary, word_ids = words.spelled.distinct()
        row_indices = np.arange(len(words.offsets) - 1)
        self.starts = words.offsets[:-1] + row_indices
        self.ends = words.offsets[1:] + row_indices
        symbols = np.insert(word_ids, words.offsets[1:], len(vocabulary) + row_indices)
        self._slot = _compute_suffix_ranks(symbols)
        # Lookups past either end of the suffix array resolve to a padding suffix, which matches nothing.
        self._suffixes = np.full(len(symbols) + 1, len(symbols))
        self._suffixes[self._slot] = np.arange(len(symbols))
        lookahead = int(np.diff(words.offsets).max()) + 1
        self._ahead = sliding_window_view(
            np.pad(symbols, (0, lookahead), constant_values=-1), lookahead
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest common prefix with a suffix array neighbour."""
        prefixes = self._ahead[positions]
        ranks = self._slot[positions]
        previous_lcp, next_lcp = (
            (prefixes != self._ahead[self._suffixes[ranks + step]]).argmax(axis=1)
            for step in (-1, 1)
        )
        return np.maximum(previous_lcp, next_lcp)


def factorize(block: ReferenceBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the greedy factors of all passages, in order. Literals have length 0."""
    starts, lengths = [], []
    cursors, ends = block.starts, block.ends
    while len(cursors):
        match_lengths = block.longest_match(cursors)
        starts.append(cursors)
        lengths.append(match_lengths)
        cursors = cursors + np.maximum(match_lengths, 1)
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    starts = np.concatenate(starts)
    lengths = np.concatenate(lengths)
    order = np.argsort(starts)
    return starts[order], lengths[order]


def long_factors(passages: Texts, window: int) -> Spans:
    """Find factors of at least `window` words, and duplicates of that length that cross factor boundaries.

    A factor that starts inside a duplicate extends at least to its end. A duplicate window therefore lies
    within one factor or across two adjacent ones, and only the latter case needs an extra check.
    """
    block = ReferenceBlock(Words.of(passages))
    starts, lengths = factorize(block)
    boundaries = starts[1:]
    min_starts = np.maximum(starts[:-1], boundaries - window) + 1
    max_starts = np.minimum(boundaries + lengths[1:] - window, boundaries - 1)
    is_adjacent = starts[:-1] + lengths[:-1] == boundaries
    cross_boundary_starts = concat_ranges(
        min_starts, np.maximum(max_starts - min_starts + 1, 0) * is_adjacent
    )

    starts = np.concatenate([starts, cross_boundary_starts])
    lengths = np.concatenate([lengths, block.longest_match(cross_boundary_starts)])
    starts, ends = starts[lengths >= window], (starts + lengths)[lengths >= window]
    # Among matches with the same end, keep the one that starts first, as it contains the others.
    order = np.argsort(starts)
    ends, longest_indices = np.unique(ends[order], return_index=True)
    starts = starts[order][longest_indices]
    row_indices = np.searchsorted(block.starts, starts, "right") - 1
    return Spans(
        row_indices,
        starts - block.starts[row_indices],
        ends - block.starts[row_indices],
    )


def _compute_suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute suffix array ranks by prefix doubling. Symbols must be numbered from 0 without gaps."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while ranks.max() < len(ranks) - 1:
        rank_pairs = ranks * (len(ranks) + 1)
        rank_pairs[:-prefix_length] += ranks[prefix_length:] + 1
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length *= 2
    return ranks


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    word_counts, kept_texts = [], []
    for text, text_spans in zip(
        Texts.of(texts).column().to_pylist(), spans.to_pylist()
    ):
        words = text.split()
        word_counts.append(len(words))
        kept_texts.append(b" ".join(chain.from_iterable(outside(words, text_spans))))
    return to_struct_array(
        n_words=pa.array(word_counts, pa.int64()),
        kept_text=pa.array(kept_texts, pa.binary()).view(pa.string()),
    )
