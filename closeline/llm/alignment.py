"""Vectorized local alignment (Smith and Waterman, 1981) of one word sequence against many passages."""

from typing import NamedTuple

import numpy as np

from closeline.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignments(NamedTuple):
    """The best alignment score for each passage and its word range, `[start, end)`."""

    score: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(query: np.ndarray, words: np.ndarray, offsets: np.ndarray) -> Alignments:
    """Return the best local alignment of `query` with each passage, breaking ties by earliest end, then shortest."""
    scores, ends = _find_best_ends(query, words, offsets)
    # Find each start position by aligning the reversed sequences from the end position.
    reversed_indices = np.repeat(offsets[:-1] + ends - 1, ends) - concat_ranges(0, ends)
    _, lengths = _find_best_ends(
        query[::-1], words[reversed_indices], lengths_to_offsets(ends)
    )
    return Alignments(scores, ends - lengths, ends)


def compute_masked_scores(
    query: np.ndarray, mask: np.ndarray, words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the best score for each passage, rewarding matches only for query words where `mask` is true."""
    return _find_best_ends(query, words, offsets, mask)[0]


def _find_best_ends(
    query: np.ndarray,
    words: np.ndarray,
    offsets: np.ndarray,
    mask: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best score and its end position for each passage.

    Fills all scoring matrices together, one row per query word, keeping only the current row.
    """
    words = np.insert(words, offsets[:-1], 0)
    offsets = offsets + np.arange(len(offsets))
    boundaries = offsets[:-1]
    passage_indices = parent_indices(offsets)
    # With a linear gap penalty, horizontal moves reduce to a running maximum once the penalty is added to each cell.
    # A per-passage offset larger than any score keeps that maximum from leaking into the next passage.
    bias = -GAP * np.arange(len(words)) + passage_indices * MATCH * len(query)
    row = np.zeros(len(words), np.int64)
    column_max = np.zeros(len(words), np.int64)
    for word, match_score in zip(query, np.full(len(query), MATCH) * mask):
        diagonal = row[:-1] + np.where(words[1:] == word, match_score, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row[boundaries] = 0
        row = np.maximum.accumulate(row + bias) - bias
        np.maximum(column_max, row, out=column_max)
    scores = np.maximum.reduceat(column_max, boundaries)
    best_positions = np.flatnonzero(column_max == scores[passage_indices])
    return (
        scores,
        best_positions[np.searchsorted(best_positions, boundaries)] - boundaries,
    )
