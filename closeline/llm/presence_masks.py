"""Top-k retrieval for one query over one postings block, pruning most documents without scoring them.

Each term has a bitmap of the documents that contain it. Transposing the bitmaps of a query's terms
gives each document a mask of the terms it matches. Documents with the same mask share a score upper
bound, so masks are evaluated in descending order of that bound until none can enter the top k.
"""

import numpy as np

from closeline.llm.arrays import lengths_to_offsets, parent_indices, segment_sums
from closeline.llm.texts import Texts

# Batch sizes for building masks (in terms) and for scoring (in document-term cells).
TERMS_PER_BATCH = 64
CELLS_PER_BATCH = 1 << 22

_BITS_OF_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


class TopK:
    """The top `size` documents so far. Each row holds a positive score and two ascending tie-break keys."""

    def __init__(self, size: int):
        self.size = size
        self.rows = np.zeros((0, 3), np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score that can enter the top k. A document tied with the last entry can still win on id."""
        return self.rows[-1, 0] if len(self.rows) == self.size else 1

    def offer(self, scores: np.ndarray, tie_breaks: np.ndarray) -> None:
        rows = np.concatenate(
            [self.rows, np.column_stack([scores, tie_breaks])[scores >= self.threshold]]
        )
        self.rows = rows[np.lexsort((rows[:, 2], rows[:, 1], -rows[:, 0]))[: self.size]]


class PostingsBlock:
    """Postings sorted by term and then by document, with each posting's score contribution in `gains`."""

    def __init__(
        self,
        offsets: np.ndarray,
        documents: np.ndarray,
        gains: np.ndarray,
        tie_breaks: np.ndarray,
    ):
        self.size = len(tie_breaks)
        self.gains = gains
        self.tie_breaks = tie_breaks
        terms = parent_indices(offsets)
        self.postings = terms * self.size + documents
        self.best_gains = np.maximum.reduceat(gains, offsets[:-1])
        self.bitmaps = np.zeros((len(offsets) - 1, -(-self.size // 8)), np.uint8)
        np.bitwise_or.at(
            self.bitmaps,
            (terms, documents >> 3),
            (128 >> (documents & 7)).astype(np.uint8),
        )

    def search(self, terms: np.ndarray, top_k: TopK) -> int:
        """Update `top_k` with every document that could qualify, and return the number of documents scored."""
        if self.best_gains[terms].sum() < top_k.threshold:
            return 0
        documents, masks, mask_ids = self._group_by_mask(terms)
        upper_bounds = self._maximum_scores(terms, masks)[mask_ids]
        candidates = np.flatnonzero(upper_bounds >= top_k.threshold)
        candidates = candidates[
            np.lexsort((mask_ids[candidates], -upper_bounds[candidates]))
        ]

        n_scored = 0
        while len(candidates):
            batch_size = max(
                min(top_k.size + n_scored, CELLS_PER_BATCH // len(terms)), 1
            )
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            scores = self._scores(terms, documents[batch], masks[mask_ids[batch]])
            top_k.offer(scores, self.tie_breaks[documents[batch]])
            candidates = candidates[upper_bounds[candidates] >= top_k.threshold]
            n_scored = n_scored + len(batch)
        return n_scored

    def _group_by_mask(
        self, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the documents matching any term, the distinct masks as byte rows, and each document's mask index."""
        bitmaps = self.bitmaps[terms]
        documents = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bitmaps)))
        batches = np.split(bitmaps, range(TERMS_PER_BATCH, len(terms), TERMS_PER_BATCH))
        masks = np.hstack(
            [
                np.packbits(np.unpackbits(batch, axis=1).T[documents], axis=1)
                for batch in batches
            ]
        )
        width = masks.shape[1]
        distinct_masks, mask_ids = Texts(
            masks.ravel(), np.arange(len(masks) + 1) * width
        ).distinct()
        return documents, Texts.of(distinct_masks).data.reshape(-1, width), mask_ids

    def _maximum_scores(self, terms: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """Return each mask's score upper bound: the sum of its terms' maximum contributions in this block."""
        max_gains = np.pad(self.best_gains[terms], (0, -len(terms) % 8)).reshape(-1, 8)
        return sum(
            (_BITS_OF_BYTES @ byte_gains)[mask_bytes]
            for byte_gains, mask_bytes in zip(max_gains, masks.T)
        )

    def _scores(
        self, terms: np.ndarray, documents: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        doc_indices, term_indices = np.nonzero(np.unpackbits(masks, axis=1))
        gains = self.gains[
            np.searchsorted(
                self.postings, terms[term_indices] * self.size + documents[doc_indices]
            )
        ]
        return segment_sums(gains, lengths_to_offsets(np.bincount(doc_indices)))
