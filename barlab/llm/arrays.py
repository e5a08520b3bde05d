"""NumPy helpers for the work inside tasks: hashing, bucketing and packing of integer arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit affects all others."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Random-looking odd multipliers that are the same on every machine."""
    return (
        mix64((np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) * GOLDEN_GAMMA)
        | 1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values begins."""
    begins = np.ones(len(ordered), bool)
    begins[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(begins)


def bucket_slices(hashes: np.ndarray, n_buckets: int) -> Iterator[tuple[int, slice]]:
    """Cut sorted hashes by equal ranges of their value, giving each occupied range's slice."""
    buckets = ((hashes >> 32) * np.uint64(n_buckets)) >> 32
    cuts = [*run_starts(buckets).tolist(), len(hashes)]
    for start, end in zip(cuts, cuts[1:]):
        yield int(buckets[start]), slice(start, end)


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, grouping bytes by significance so small or sorted ones shrink."""
    values = np.ascontiguousarray(values.astype("<u8", copy=False))
    n_planes = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8)[:, :n_planes]
    return bytes([n_planes]) + zstandard.compress(planes.T.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """The integers that ``pack`` was given."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for significance, plane in enumerate(planes):
        values[:, significance] = plane
    return values.ravel().view(np.dtype(dtype).newbyteorder("<"))
