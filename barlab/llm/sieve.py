"""A size-bounded Bloom filter that lets tasks drop non-matching keys before a join."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from barlab.llm.arrays import odd_constants
from barlab.llm.tasks import Output, map_batches
from barlab.operators.frames import aggregate

# 32 MB. Exceeding 8 million keys only raises the false positive rate: 3% at 32 million keys.
MAX_BITS = 1 << 28

_BITS_PER_KEY = 32
_HASH_MULTIPLIERS = odd_constants(3, seed=4)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast membership filter with no false negatives and few false positives."""

    cells: Broadcast

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n_keys: int,
        extract_keys: Callable[[pa.RecordBatch], np.ndarray] = lambda batch: batch[
            0
        ].to_numpy(),
    ) -> BloomFilter:
        """Build a filter for about ``n_keys`` 64-bit keys, by default from the first column."""
        n_cells = (
            min(1 << math.ceil(math.log2(_BITS_PER_KEY * n_keys + 128)), MAX_BITS) // 64
        )

        def build_partial_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
            cells = np.zeros(n_cells, np.uint64)
            for keys in (extract_keys(batch).view(np.uint64) for batch in batches):
                for multiplier in _HASH_MULTIPLIERS:
                    np.bitwise_or.at(cells, *_places(keys, multiplier, n_cells))
            nonzero_indices = np.flatnonzero(cells)
            yield {
                "cell": nonzero_indices,
                "bits": cells[nonzero_indices].view(np.int64),
            }

        partial_filters = map_batches(rows, build_partial_filter, "cell int, bits long")
        merged = aggregate(partial_filters, ["cell"], bits="bit_or(bits)").toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
        return cls(rows.sparkSession.sparkContext.broadcast(cells.view(np.uint64)))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``keys`` that may be in the filter."""
        cells, indices = self.cells.value, None
        for multiplier in _HASH_MULTIPLIERS:
            cell_indices, bit_masks = _places(keys, multiplier, len(cells))
            hits = np.flatnonzero((cells.take(cell_indices) & bit_masks) != 0)
            keys = keys[hits]
            indices = hits if indices is None else indices[hits]
        return indices


def _places(
    keys: np.ndarray, multiplier: np.uint64, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_indices = (keys * multiplier) >> (64 - (64 * n_cells - 1).bit_length())
    return (bit_indices >> 6).view(np.int64), np.uint64(1) << (bit_indices & 63)
