"""Co-locate potentially duplicated passages for comparison without shuffling the remaining text.

Texts are sequences of tokens (words or bytes), and a window is a fixed number of tokens. Equal
windows always have the same key. An exchange determines whether each key occurs in multiple
documents and finds its owner (the ``home`` column): the first segment containing it in the earliest
document. Adjacent windows with the same owner are merged into one excerpt, so a duplicated passage
is shuffled about once regardless of how many documents share it. Excerpts are then sharded by owner
and their text is compared within each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from barlab.llm.arrays import mix64, lengths_to_offsets, pack, unpack
from barlab.llm.blocks import Blocks
from barlab.llm.exchange import MESSAGE_SCHEMA, Columns, Exchange, resolve_replies
from barlab.llm.joins import broadcast_or_salted_join
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, deal, map_batches, map_groups
from barlab.llm.words import ByteTokens, WordTokens, rebatch_by_size, merge_ranges
from barlab.operators.frames import aggregate, with_expr_columns

SPANS_TYPE = "array<struct<start: long, end: long>>"

TextUnits = WordTokens | ByteTokens

# Excerpt roles. Peers must all be compared with each other; a copy only with its owner's sources.
_PEER, _SOURCE, _COPY = range(3)
_EXCERPTS_SCHEMA = (
    "home long, role int, doc_id long, block long, start long, size long, text binary"
)
_SALTS_PER_SHARD = 8


class WindowRuns(NamedTuple):
    """Runs of adjacent windows with the same key, stored as key, start token and window count."""

    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class SharedRuns(NamedTuple):
    """Runs shared across documents, with each key's owner and total window count."""

    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    holders: np.ndarray
    segments: np.ndarray
    totals: np.ndarray

    def where(self, chosen: np.ndarray) -> SharedRuns:
        return SharedRuns(*(column[chosen] for column in self))


class TextBlock:
    """A ``build_text_blocks`` row decoded in a task. Documents with a null id are never matched."""

    def __init__(
        self, row: dict, kind: type[TextUnits], segment_units: int = 1
    ) -> None:
        lengths = unpack(row["lengths"])
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(lengths), zstandard.decompress(row["texts"])),
        )
        self.units = kind(
            pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, *buffers])
        )
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self._ids = self.doc_ids.fill_null(0).to_numpy()
        self._is_named = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._whole_block = row["block"] - row["piece"]
        self._offset = row["offset"]
        self._segment_units = segment_units

    def claims(self, runs: WindowRuns) -> Columns:
        """Return the keys and value columns that this block sends to ``find_key_owners``."""
        runs = self._named(runs)
        text_idx, segments = self._places(runs.starts)
        return (
            runs.keys,
            self._ids[text_idx],
            segments,
            runs.counts,
            np.zeros_like(segments),
        )

    def homes(self, runs: WindowRuns, replies: pa.RecordBatch) -> SharedRuns:
        """Return the runs shared with another document, using replies from ``find_key_owners``."""
        runs = self._named(runs)
        resolved_runs = SharedRuns(*runs, *resolve_replies(runs.keys, replies, 3))
        return resolved_runs.where(resolved_runs.totals > 0)

    def peer_excerpts(self, shared_runs: SharedRuns, width: int) -> list[tuple]:
        """Build peer excerpts, for keys that unequal windows may share."""
        return self._excerpts(shared_runs, _PEER, width)

    def copy_excerpts(self, shared_runs: SharedRuns, width: int) -> list[tuple]:
        """Build source (owner) and copy excerpts, for keys that only equal windows share."""
        text_idx, segments = self._places(shared_runs.starts)
        is_later = self._ids[text_idx] != shared_runs.holders
        sources = shared_runs.where(~is_later & (segments == shared_runs.segments))
        sources = sources.where(np.sort(np.unique(sources.keys, return_index=True)[1]))
        copies = self._excerpts(shared_runs.where(is_later), _COPY, width)
        return self._excerpts(sources, _SOURCE, width) + copies

    def removal(self, spans: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return a mask of tokens to keep, plus each text's removed token count and merged spans.

        ``spans`` comes from ``compare_in_shards``. The merged spans have type ``SPANS_TYPE``.
        """
        bounds = self.units.bounds
        endpoints = (spans[name].to_numpy() for name in ("start", "end"))
        text_idx, starts, ends = merge_ranges(self.units, *endpoints)
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=bounds[-1]
        )
        offsets = np.searchsorted(text_idx, np.arange(len(bounds)))
        relative_spans = [starts - bounds[text_idx], ends - bounds[text_idx]]
        return (
            np.repeat(np.arange(len(lengths)) % 2 == 0, lengths),
            np.diff(lengths_to_offsets(ends - starts)[offsets]),
            pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(relative_spans, ["start", "end"])
            ),
        )

    def _named(self, runs: WindowRuns) -> WindowRuns:
        if self._is_named.all():
            return runs
        has_id = self._is_named[self.units.text_of(runs.starts)]
        return WindowRuns(*(column[has_id] for column in runs))

    def _places(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_idx = self.units.text_of(starts)
        return (
            text_idx,
            (self._offset + starts - self.units.bounds[text_idx])
            // self._segment_units,
        )

    def _excerpts(self, shared_runs: SharedRuns, role: int, width: int) -> list[tuple]:
        owners = mix64(
            mix64(shared_runs.holders.view(np.uint64))
            + shared_runs.segments.view(np.uint64)
        )
        text_idx, segments = self._places(shared_runs.starts)
        run_ends = shared_runs.starts + shared_runs.counts
        is_start = shared_runs.starts != np.roll(run_ends, 1)
        for column in (owners, text_idx, segments):
            is_start[1:] |= column[1:] != column[:-1]
        starts = shared_runs.starts[is_start]
        ends = run_ends[np.roll(is_start, -1)] + width - 1
        columns = (
            owners[is_start].view(np.int64),
            self._ids[text_idx[is_start]],
            self._offset + starts,
        )
        return [
            (owner, role, doc_id, self._whole_block, start, len(text), text)
            for owner, doc_id, start, text in zip(
                *(column.tolist() for column in columns),
                self.units.excerpts(starts, ends),
            )
        ]


def build_text_blocks(
    docs: DataFrame,
    kind: type[TextUnits],
    width: int,
    block_bytes: int,
    scratch: ScratchSpace,
) -> Blocks:
    """Pack all rows of ``docs`` into compressed blocks with ``piece`` 0. Null text becomes empty.

    Every window is in a block with a non-zero ``size``. A text larger than ``block_bytes`` is
    stored whole with size 0, followed by overlapping chunks that keep search memory bounded.
    """

    def pack_block(
        ids: list,
        texts: list[bytes],
        searchable: bool,
        chunk_idx: int = 0,
        offset: int = 0,
    ):
        lengths = np.array(list(map(len, texts)), np.int64)
        joined = b"".join(texts)
        packed = pack(lengths), zstandard.compress(joined, 1)
        return [(ids, *packed, searchable * len(joined), chunk_idx, offset)]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for batch in rebatch_by_size(batches, block_bytes):
            ids = batch["doc_id"].to_pylist()
            texts = batch["text"].to_pylist()
            if len(texts[-1]) <= block_bytes:
                yield pack_block(ids, texts, True)
                continue
            yield pack_block(ids[:-1], texts[:-1], True)
            yield pack_block(ids[-1:], texts[-1:], False)
            tokens = kind(batch["text"][-1:])
            stride = max(len(tokens) * block_bytes // len(texts[-1]), width)
            starts = np.arange(0, len(tokens) - width + 1, stride)
            chunks = tokens.excerpts(
                starts, np.minimum(starts + stride + width - 1, len(tokens))
            )
            for chunk_idx, (start, chunk) in enumerate(zip(starts.tolist(), chunks), 1):
                yield pack_block(ids[-1:], [chunk], True, chunk_idx, start)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(ifnull(string(text), '')) AS text"
    )
    schema = "doc_ids array<long>, lengths binary, texts binary, size long, piece long, offset long"
    return Blocks.store(map_batches(texts, pack_batches, schema), scratch)


def find_key_owners(
    blocks: Blocks,
    extract_keys: Callable[..., Columns],
    n_keys: float,
    scratch: ScratchSpace,
    *side_inputs: DataFrame,
) -> DataFrame:
    """Find the owner of each key from ``extract_keys``, returning replies for ``TextBlock.homes``."""
    exchange = Exchange.sized(blocks.rows.sparkSession, n_keys, _reduce_key_owners)

    def send_keys(row: dict, *side_batches: pa.RecordBatch) -> Output:
        return exchange.post(row["block"], *extract_keys(row, *side_batches))

    def mask_unshared(keys: np.ndarray, *columns: np.ndarray) -> Columns:
        *reply_columns, is_shared = columns
        return [column * is_shared for column in reply_columns]

    return exchange.reply(
        blocks.map(send_keys, MESSAGE_SCHEMA, *side_inputs), scratch, mask_unshared
    )


def compare_in_shards(
    blocks: Blocks,
    extract_excerpts: Callable[..., Output],
    find_duplicates: Callable[[pa.Array, np.ndarray], Columns],
    shard_bytes: int,
    scratch: ScratchSpace,
    *replies: DataFrame,
) -> DataFrame:
    """Return ``block``, ``start`` and ``end`` for token spans duplicated from an earlier document.

    ``extract_excerpts`` builds excerpts from a block and its ``replies``. ``find_duplicates`` takes
    a shard's texts and their ascending document ids, and returns the text index, start and end of
    each span to remove. To limit skew, copies of a hot owner are salted (the ``lane`` column) and
    its sources are replicated to every salt.
    """
    excerpts = scratch.store(blocks.map(extract_excerpts, _EXCERPTS_SCHEMA, *replies))
    scratch.discard(*replies)
    bytes_per_salt = f"greatest({shard_bytes // _SALTS_PER_SHARD}, max(size))"
    salt_counts = aggregate(
        excerpts.where(f"role = {_COPY}"),
        ["home"],
        n=f"ceil(sum(size) / {bytes_per_salt})",
    )
    hot_owners = scratch.store(salt_counts.where("n > 1"))
    non_peers = broadcast_or_salted_join(
        excerpts.where(f"role != {_PEER}"), hot_owners, ["home"], "block, start"
    )
    salts_expr = f"""if(role = {_COPY}, array(pmod(xxhash64(block, start), ifnull(n, 1))),
        sequence(0L, ifnull(n, 1) - 1))"""
    salted = with_expr_columns(non_peers, lane=f"explode({salts_expr})").drop("n")
    salted = salted.unionByName(
        with_expr_columns(excerpts.where(f"role = {_PEER}"), lane="0L")
    )

    def compare_shard(shard: pa.RecordBatch) -> Output:
        shard = shard.sort_by("doc_id")
        text_idx, starts, ends = find_duplicates(
            shard["text"], shard["doc_id"].to_numpy()
        )
        offsets = shard["start"].to_numpy()[text_idx]
        return {
            "block": shard["block"].take(text_idx),
            "start": offsets + starts,
            "end": offsets + ends,
        }

    n_shards = math.ceil(
        excerpts.selectExpr("coalesce(sum(size), 0)").first()[0] / shard_bytes
    )
    n_shards = max(n_shards, excerpts.sparkSession.sparkContext.defaultParallelism)
    sharded = with_expr_columns(
        salted, shard=f"int(pmod(xxhash64(home, lane), {n_shards}))"
    )
    partitioned = deal(sharded, "shard", n_shards)
    spans = scratch.store(
        map_groups(
            partitioned, ["shard"], compare_shard, "block long, start long, end long"
        )
    )
    scratch.discard(excerpts, hot_owners)
    return spans


def _reduce_key_owners(
    starts: np.ndarray,
    doc_ids: np.ndarray,
    segments: np.ndarray,
    counts: np.ndarray,
    is_shared: np.ndarray,
) -> Columns:
    owner_doc_ids = np.minimum.reduceat(doc_ids, starts)
    is_later = doc_ids != np.repeat(owner_doc_ids, np.diff(starts, append=len(doc_ids)))
    return (
        owner_doc_ids,
        np.minimum.reduceat(
            np.where(is_later, np.iinfo(np.int64).max, segments), starts
        ),
        np.add.reduceat(counts, starts),
        np.maximum.reduceat(is_shared | is_later, starts),
    )
