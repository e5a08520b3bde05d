"""Blockwise suffix array construction using a difference cover (Kärkkäinen, 2007).

Every residue modulo ``PERIOD`` is the difference of two members of ``DIFFERENCE_COVER``, so for any
two positions some common shift of less than a period moves both into the cover. The suffixes at
covered positions, about a fifth of the total, are ranked first. Two suffixes with the same first
``PERIOD`` bytes can then be ordered by comparing two of those ranks, however long their common
prefix is. Only the ranks and one bucket are held in sorted form at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

# A perfect difference set: each nonzero difference occurs exactly once.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

# For each pair of residues, the smallest shift that moves both into the cover.
_COVER_SHIFTS = np.array(
    [
        [
            min(
                k
                for k in range(PERIOD)
                if {(i + k) % PERIOD, (j + k) % PERIOD} <= set(DIFFERENCE_COVER)
            )
            for j in range(PERIOD)
        ]
        for i in range(PERIOD)
    ]
)
# For each pair, the sample index of the shifted first residue, relative to the start of its period.
_SHIFTED_SAMPLE_INDEX = np.searchsorted(
    np.r_[DIFFERENCE_COVER, np.add(DIFFERENCE_COVER, PERIOD)],
    np.arange(PERIOD)[:, None] + _COVER_SHIFTS,
)
_PREFIX_WORDS = math.ceil(PERIOD / 8)


class SuffixOrder:
    """Lexicographic suffix ordering for a byte array of up to one gigabyte."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(8 * _PREFIX_WORDS, np.uint8)])
        self._beginnings = np.ndarray(
            len(data), f"V{8 * _PREFIX_WORDS}", padded, strides=(1,)
        )
        sample_positions = np.add.outer(
            np.arange(0, len(data), PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._sample, self._ranks = self._rank(
            sample_positions[sample_positions < len(data)]
        )

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield ``positions`` in suffix order, in buckets of about ``bucket_size``.

        Splitters are evenly spaced sample suffixes, so even groups with equal prefixes are split.
        """
        stride = math.ceil(bucket_size * len(DIFFERENCE_COVER) / PERIOD)
        splitters = self._sample[stride::stride]
        bucket_ids = np.zeros(len(positions), np.min_scalar_type(len(splitters)))
        for start in range(0, len(positions), bucket_size):
            chunk = slice(start, start + bucket_size)
            bucket_ids[chunk] = self._bucket_numbers(positions[chunk], splitters)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)).tolist():
            yield self._sort(positions[np.flatnonzero(bucket_ids == bucket_id)])

    def _bucket_numbers(
        self, positions: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Binary search the splitters on the first eight bytes, breaking ties by full comparison."""
        prefixes = self._prefixes(positions)[0]
        splitter_prefixes = self._prefixes(splitters)[0]
        low = np.searchsorted(splitter_prefixes, prefixes)
        high = np.searchsorted(splitter_prefixes, prefixes, "right")
        while len(unresolved := np.flatnonzero(low < high)):
            mid = (low[unresolved] + high[unresolved]) // 2
            is_less = self._precede(positions[unresolved], splitters[mid])
            high[unresolved[is_less]], low[unresolved[~is_less]] = (
                mid[is_less],
                mid[~is_less] + 1,
            )
        return low

    def _prefixes(self, positions: np.ndarray) -> np.ndarray:
        """Return one-period prefixes as order-preserving 64-bit words, indexed [word, position]."""
        words = self._beginnings[positions].view(">u8").reshape(-1, _PREFIX_WORDS)
        return np.ascontiguousarray(words.T, np.uint64)

    def _by_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes with equal one-period prefixes by sample rank, returning -1, 0 or 1."""
        (left_base, left_residue), (right_base, right_residue) = _locate_in_period(
            left
        ), _locate_in_period(right)
        return np.sign(
            self._ranks.take(
                left_base
                + _SHIFTED_SAMPLE_INDEX.take(left_residue * PERIOD + right_residue)
            )
            - self._ranks.take(
                right_base
                + _SHIFTED_SAMPLE_INDEX.take(right_residue * PERIOD + left_residue)
            )
        )

    def _precede(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_less = self._by_ranks(left, right) < 0
        for left_word, right_word in zip(
            self._prefixes(left)[::-1], self._prefixes(right)[::-1]
        ):
            is_less = np.where(left_word == right_word, is_less, left_word < right_word)
        return is_less

    def _by_prefix(self, positions: np.ndarray) -> _TieGroups:
        """Sort the indices into ``positions`` by the one-period prefix of each suffix."""
        ties = _TieGroups(np.arange(len(positions)))
        for words in self._prefixes(positions):
            ties.refine(words.take(ties.members()))
        return ties

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort by one-period prefix, then quicksort all tied groups at once by sample rank."""
        ties = self._by_prefix(positions)
        rng = np.random.default_rng(0)
        ties.order = positions[ties.order]
        while len(members := ties.members()):
            pivots = members[ties.starts + rng.integers(ties.sizes)]
            ties.partition(self._by_ranks(members, np.repeat(pivots, ties.sizes)))
        return ties.order

    def _rank(self, sample_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the samples in suffix order and their ranks in text order, using prefix doubling.

        Positions past the end get decreasing ranks, so the shorter of two tied suffixes sorts first.
        """
        n_samples = len(sample_positions)
        ties = self._by_prefix(sample_positions)
        ranks = np.arange(
            n_samples - 1, -n_samples - 2 * len(DIFFERENCE_COVER), -1, dtype=np.int32
        )
        ranks[ties.order] = np.arange(n_samples)
        offset = len(DIFFERENCE_COVER)
        while len(members := ties.members()):
            ranks[members] = np.repeat(ties.places[ties.starts], ties.sizes)
            tied_indices = ties.places
            ties.refine(ranks[members + offset])
            ranks[ties.order[tied_indices]] = tied_indices
            offset *= 2
        return sample_positions[ties.order], ranks


def _locate_in_period(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the first sample in each position's period, and the position's residue."""
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER), positions - periods * PERIOD


class _TieGroups:
    """Tracks a partially sorted ``order`` and the groups of indices (``places``) still tied."""

    def __init__(self, items: np.ndarray) -> None:
        self.order = items.copy()
        self._keep(np.arange(len(items)), np.arange(len(items)) == 0)

    def members(self) -> np.ndarray:
        return self.order[self.places]

    def refine(self, keys: np.ndarray) -> None:
        """Sort and split each group by its members' keys. Modifies ``keys`` in place."""
        key_changed = np.zeros(len(keys), bool)
        key_changed[1:] = (keys[1:] != keys[:-1]) & ~self._opens[1:]
        if not key_changed.any():
            return
        is_mixed = np.logical_or.reduceat(key_changed, self.starts)
        mixed_indices = np.flatnonzero(np.repeat(is_mixed, self.sizes))
        group_prefixes = np.repeat(self.starts[is_mixed], self.sizes[is_mixed]) << 32
        mixed_keys = keys[mixed_indices]
        if mixed_keys.itemsize > 4:
            permutation = np.argsort(mixed_keys)
            permutation = permutation[
                np.sort(group_prefixes[permutation] + np.arange(len(mixed_keys)))
                & 0xFFFFFFFF
            ]
        else:
            permutation = np.argsort(group_prefixes + mixed_keys)
        indices = self.places[mixed_indices]
        self.order[indices], keys[mixed_indices] = (
            self.order[indices[permutation]],
            mixed_keys[permutation],
        )
        self._opens[1:] |= keys[1:] != keys[:-1]
        self._keep(self.places, self._opens)

    def partition(self, signs: np.ndarray) -> None:
        """Like ``refine`` for keys of -1, 0 and 1, packing group, key and item into one sort key."""
        subgroup_ids = (
            np.repeat(3 * np.arange(len(self.starts)) + 1, self.sizes) + signs
        )
        packed = np.sort(subgroup_ids << 32 | self.members())
        self.order[self.places], subgroup_ids = packed & 0xFFFFFFFF, packed >> 32
        self._opens[1:] = subgroup_ids[1:] != subgroup_ids[:-1]
        self._keep(self.places, self._opens)

    def _keep(self, indices: np.ndarray, is_group_start: np.ndarray) -> None:
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        self.places, self._opens = indices.take(tied), is_group_start.take(tied)
        self.starts = np.flatnonzero(self._opens)
        self.sizes = np.diff(self.starts, append=len(self.places))
