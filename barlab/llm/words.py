"""Vectorized word and byte tokenization and hashing, without a Python object per token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlab.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    odd_constants,
    lengths_to_offsets,
    expand_ranges,
)

BATCH_BYTES = 4 << 20

# Each row counts as at least limit // _MAX_BATCH_ROWS, so batches of empty rows stay bounded.
_MAX_BATCH_ROWS = 10_000
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``limit`` bytes or list items in ``column``.

    Rows are never split, so the last row of a batch may take it over the limit.
    """
    pending, remaining = [], limit
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(np.maximum(sizes, limit // _MAX_BATCH_ROWS))
        start = 0
        while (end := int(np.searchsorted(offsets, offsets[start] + remaining))) <= len(
            batch
        ):
            last_slice = batch.slice(start, end - start)
            output_batch = (
                pa.concat_batches([*pending, last_slice]) if pending else last_slice
            )
            overflow = offsets[end] - offsets[start] - remaining
            pending = []
            remaining = limit - overflow % limit
            start = end
            yield output_batch
        if start < len(batch):
            pending.append(batch.slice(start))
            remaining -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def fold(texts: pa.Array) -> pa.Array:
    """Normalize texts for comparison by lowercasing and replacing punctuation with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " ")


def shingle_set(words: Sequence[bytes], width: int) -> set[bytes]:
    """Return the distinct ``width``-word shingles. Shorter input gives one, or none if empty."""
    if len(words) < width:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))


class WordTokens:
    """Word tokens for a batch of texts, indexed consecutively. Null texts have no tokens.

    Words are delimited by ASCII whitespace. Text ``i`` covers the word indices from
    ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array) -> None:
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        # Pad the buffer so ``hashes`` can read eight bytes from any offset in a word.
        self._data = np.full(offsets[-1] + 8, ord(" "), np.uint8)
        self._data[:-8] = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
        self._inside = (self._data != ord(" ")) & (self._data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(self._inside, prepend=False))
        self._starts = np.ascontiguousarray(edges[::2])
        self.sizes = edges[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.sizes)

    def strings(self) -> pa.LargeStringArray:
        """Return all words in order."""
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(self.sizes), self._data[self._inside])
        )
        return pa.LargeStringArray.from_buffers(len(self), *buffers)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in the index range ``[start, end)``, which must not be empty."""
        end_offset = self._starts[end - 1] + self.sizes[end - 1]
        return self._data[self._starts[start] : end_offset].tobytes().split()

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the text of each word range ``[start, end)``, preserving its whitespace."""
        end_offsets = self._starts[ends - 1] + self.sizes[ends - 1]
        return _iter_byte_slices(self._data, self._starts[starts], end_offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_limb(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            limb = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(limb) + remaining.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_limb(self._starts, self.sizes)
        long_words = np.flatnonzero(self.sizes > 8)
        n_extra_limbs = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_limbs)
        offsets = 8 * expand_ranges(np.ones_like(long_words), n_extra_limbs)
        extra_hashes = hash_limb(
            self._starts[word_indices] + offsets, self.sizes[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(n_extra_limbs)[:-1]
        )
        return hashes

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``width``-word shingle within a text, and the count per text.

        With ``keep_short``, a non-empty text with fewer words produces a single shingle.
        """
        padded_bounds = self.bounds + np.arange(len(self.bounds)) * (width - 1)
        padded = np.zeros(padded_bounds[-1] + width, np.uint64)
        padded[expand_ranges(padded_bounds[:-1], self.counts)] = self.hashes()
        sums = np.zeros(padded_bounds[-1], np.uint64)
        for shift, factor in enumerate(odd_constants(width, seed=1)):
            sums += padded[shift : shift + len(sums)] * factor
        counts = np.maximum(self.counts - width + 1, keep_short & (self.counts > 0))
        return mix64(sums[expand_ranges(padded_bounds[:-1], counts)]), counts


class ByteTokens:
    """Byte tokens for a batch of texts, indexed like ``WordTokens``. Null texts have no tokens."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        self.counts = pc.binary_length(texts).to_numpy()
        self.bounds = lengths_to_offsets(self.counts)
        joined = join_words(texts, np.array([0, len(texts)]), "")[0].as_buffer()
        # Pad the buffer so eight bytes can be read from any offset.
        padded = np.concatenate(
            [np.frombuffer(joined, np.uint8), np.zeros(8, np.uint8)]
        )
        self.data = padded[:-8]
        self._loads = np.ndarray(len(joined), "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.data)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return _iter_byte_slices(self.data, starts, ends)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(
        self, length: int, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Compute ``hashes_at`` for every full window starting in ``[start, stop)``.

        Windows may cross text boundaries.
        """
        stop = (
            len(self) - length + 1
            if stop is None
            else min(stop, len(self) - length + 1)
        )
        n_windows, (offsets, mask) = max(stop - start, 0), _get_uint64_layout(length)
        mixed = mix64(self._loads[start : start + n_windows + offsets[-1]] & mask)
        return _hash_limbs(
            (mixed[offset : offset + n_windows] for offset in offsets), length
        )

    def hashes_at(self, length: int, positions: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the ``length`` bytes at each position."""
        offsets, mask = _get_uint64_layout(length)
        return _hash_limbs(
            (mix64(self._loads[positions + offset] & mask) for offset in offsets),
            length,
        )

    def changes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return whether the ``length``-byte windows differ for each consecutive position pair."""
        all_windows = np.ndarray(
            len(self) - length + 1, f"V{length}", self.data, strides=(1,)
        )
        windows = all_windows[positions]
        return windows[1:] != windows[:-1]


def merge_ranges(
    tokens: WordTokens | ByteTokens, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent ranges per text, returning text indices, starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = tokens.text_of(starts)
    is_new_range = (starts > np.roll(max_ends, 1)) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    return [
        text_indices[is_new_range],
        starts[is_new_range],
        max_ends[np.roll(is_new_range, -1)],
    ]


def _get_uint64_layout(length: int) -> tuple[list[int], np.uint64]:
    """Return the offsets of the uint64 reads covering ``length`` bytes, and the valid-byte mask."""
    return [*range(0, length - 8, 8), max(length - 8, 0)], _LOW_BYTE_MASKS[
        min(length, 8)
    ]


def _hash_limbs(limbs: Iterable[np.ndarray], length: int) -> np.ndarray:
    acc = np.uint64(length)
    for limb, factor in zip(limbs, odd_constants(length // 8 + 1, seed=3)):
        acc = limb * factor + acc
    return acc * GOLDEN_GAMMA


def _iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return (
        data[start:end].tobytes() for start, end in zip(starts.tolist(), ends.tolist())
    )


def join_words(words: pa.Array, bounds: np.ndarray, separator: str = " ") -> pa.Array:
    """Join the words between each pair of consecutive bounds into one text."""
    word_lists = pa.LargeListArray.from_arrays(bounds, words)
    return pc.binary_join(word_lists, pa.scalar(separator, words.type))
