"""A size-bounded Bloom filter that tasks use to prefilter 64-bit hashes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashFilter:
    """A Bloom filter that drops most unmatched rows before a join, with no false negatives.

    Its size scales with the key count up to `MAX_BITS`; beyond that, only the false positive rate grows.
    Each key sets two bits, so false positives stay rare even across the hundreds of n-grams in a document.
    """

    BITS_PER_KEY = 1024
    MAX_BITS = 1 << 27

    def __init__(self, rows: DataFrame, key: str):
        n_bits = min(
            1 << (self.BITS_PER_KEY * (rows.count() + 1)).bit_length(), self.MAX_BITS
        )
        self.mask = n_bits - 1
        bit_positions = rows.selectExpr(
            f"explode(array({key} & {self.mask}, shiftright({key}, 32) & {self.mask})) AS bit"
        )
        cells = bit_positions.groupBy(F.expr("bit DIV 64 AS cell")).agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        )
        nonzero_cells = cells.toArrow()
        self.cells = np.zeros(n_bits // 64, np.int64)
        self.cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        might_contain = self._is_set(hashes >> 32 & self.mask)
        candidates = np.flatnonzero(might_contain)
        might_contain[candidates] = self._is_set(hashes[candidates] & self.mask)
        return might_contain

    def _is_set(self, bit_positions: np.ndarray) -> np.ndarray:
        return (self.cells[bit_positions >> 6] >> (bit_positions & 63) & 1).astype(bool)
