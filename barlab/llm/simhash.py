"""SimHash fingerprints of sliding windows (Charikar, 2002), and a Hamming index for Spark joins.

Each 64-bit fingerprint is split into three blocks. Two fingerprints within the Hamming radius
differ by at most a third of the radius in at least one block, so the index stores each fingerprint
under its blocks and all their variants within that distance (Norouzi et al., 2012). An equi-join on
those keys therefore finds every fingerprint within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from barlab.functions.values import array
from barlab.llm.arrays import lengths_to_offsets
from barlab.operators.frames import with_expr_columns
from barlab.operators.skew import salt_join_inputs

N_BLOCKS = 3

_BLOCK_BITS = 21
_BLOCK_MASK = (1 << _BLOCK_BITS) - 1
# Short words tend to be frequent, so they get a weight of one instead of three.
_SHORT_WORD_BYTES = 3
_MAX_VOTES = 3
_PROBES_PER_SALT = 1024


class SimHashes:
    """Computes fingerprints of sliding word windows from prefix sums of weighted bit votes."""

    def __init__(self, hashes: np.ndarray, word_lengths: np.ndarray) -> None:
        self._bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        self._weights = np.where(
            word_lengths > _SHORT_WORD_BYTES, _MAX_VOTES, 1
        ).astype(np.uint8)
        self._totals: dict[np.dtype, tuple[np.ndarray, np.ndarray]] = {}

    def of_size(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of the window at each word. Windows may cross text boundaries."""
        counter_dtype = np.min_scalar_type(_MAX_VOTES * window_size)
        vote_sums, weight_sums = self._running(counter_dtype)
        threshold = (weight_sums[window_size:] - weight_sums[:-window_size]) // 2
        is_set = (vote_sums[window_size:] - vote_sums[:-window_size]).view(
            counter_dtype
        ) > threshold[:, None]
        return np.packbits(is_set).view(np.uint64)

    def _running(self, counter_dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        # Several counters are packed into each 64-bit word. Prefix sums overflow into adjacent
        # counters, but the difference of two sums (a window's votes) is still exact.
        if counter_dtype not in self._totals:
            packed_votes = (
                self._bits.astype(counter_dtype, copy=False).view(np.uint64)
                * self._weights[:, None]
            )
            vote_sums = np.zeros(
                (len(packed_votes) + 1, packed_votes.shape[1]), np.uint64
            )
            np.cumsum(packed_votes, axis=0, out=vote_sums[1:])
            self._totals[counter_dtype] = vote_sums, lengths_to_offsets(
                self._weights
            ).astype(counter_dtype)
        return self._totals[counter_dtype]


def block_keys(fingerprints: np.ndarray, family: int, block: int) -> np.ndarray:
    """Return the join keys for probing ``hamming_index`` on the given family and block."""
    key_prefix = (family * N_BLOCKS + block) << _BLOCK_BITS
    return key_prefix | ((fingerprints >> block * _BLOCK_BITS) & _BLOCK_MASK)


def hamming_index(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each row's ``stored`` fingerprint and ``family`` into one row per lookup ``key``."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius // N_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), distance)
    ]
    blocks = with_expr_columns(fingerprints, block=f"explode({array(range(N_BLOCKS))})")
    key = f"""shiftleft(bigint(family * {N_BLOCKS} + block), {_BLOCK_BITS})
        | (shiftright(stored, block * {_BLOCK_BITS}) & {_BLOCK_MASK})"""
    variants = with_expr_columns(
        with_expr_columns(blocks, key=key), flip=f"explode({array(flip_masks)})"
    )
    return with_expr_columns(variants, key="key ^ flip").drop("family", "block", "flip")


def search(probes: DataFrame, index: DataFrame, radius: int, salt_by: str) -> DataFrame:
    """Join ``probes`` on ``key`` to all index rows within ``radius`` of their ``fingerprint``."""
    probes, index = salt_join_inputs(probes, index, ["key"], salt_by, _PROBES_PER_SALT)
    # Force a sort-merge join: Spark uses the pre-explode size and could broadcast a huge index.
    joined = probes.join(index.hint("merge"), ["key", "lane"]).drop("lane")
    return joined.where(f"bit_count(fingerprint ^ stored) <= {radius}")
