"""Aggregate by 64-bit key when a Spark row per key, such as per word in a corpus, is too expensive.

Each sender pre-aggregates locally and packs its sorted keys into one row per key range. With one
range per task, both senders and ranges would grow with the input, making the row count quadratic.
Each sender is therefore limited to ``FAN_OUT`` ranges. Larger inputs take multiple hops, as in a
butterfly network: a relay receives one range from a subset of senders, merges their values, and
partitions the range further. Every task handles about the same number of keys, and even the hottest
key reaches any one node only a few hundred times. Replies follow the reverse route in request
order, so they do not need to include keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barlab.llm.arrays import (
    bucket_slices,
    mix64,
    lengths_to_offsets,
    pack,
    run_starts,
    unpack,
)
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, deal, map_groups
from barlab.operators.frames import with_expr_columns

FAN_OUT = 256
KEYS_PER_NODE = 1_000_000
MESSAGE_SCHEMA = "receiver long, sender long, columns array<binary>, is_note boolean"

Columns = Sequence[np.ndarray]


def sums(starts: np.ndarray, *columns: np.ndarray) -> Columns:
    """Sum each column's values by key."""
    return [np.add.reduceat(column, starts) for column in columns]


@dataclass(frozen=True)
class Exchange:
    """Routing for one aggregation. Keys must be unsigned, with uniformly distributed high 32 bits.

    ``combine`` takes the start index of each key's run and the integer columns sorted by key. It is
    reapplied to partial aggregates, so it must be associative.
    """

    combine: Callable[..., Columns]
    fan_out: int
    n_hops: int

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        n_keys: float,
        combine: Callable[..., Columns] = sums,
        keys_per_node: int | None = None,
    ) -> Exchange:
        """Create an exchange for about ``n_keys`` input keys, minimizing hops and then fan-out.

        Small inputs get one node per core. The session's shuffle partition count is ignored: it is
        sized for the largest table, and each extra node costs a task, a file and a row per sender.
        """
        n_nodes = math.ceil(n_keys / (keys_per_node or KEYS_PER_NODE))
        n_nodes = max(n_nodes, min(spark.sparkContext.defaultParallelism, FAN_OUT))
        n_hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_nodes)
        return cls(
            combine,
            next(fan_out for fan_out in count(1) if fan_out**n_hops >= n_nodes),
            n_hops,
        )

    def post(self, sender: int, keys: np.ndarray, *columns: np.ndarray) -> Output:
        """Pre-aggregate a task's values by key and pack them into ``MESSAGE_SCHEMA`` rows."""
        salt = int(mix64(np.array([sender], np.uint64))[0])
        return self._split(1, sender, salt, *self._merge(keys, *columns)[:2])

    def reduce(
        self, messages: DataFrame, finalize: Callable[..., Output], schema: str
    ) -> DataFrame:
        """Apply ``finalize`` to each range's distinct keys and their aggregated columns."""

        def reduce_node(inbox: pa.RecordBatch) -> Output:
            keys, columns, _ = self._open(inbox)
            return finalize(keys, *columns)

        for hop in range(2, self.n_hops + 1):
            messages = self._at_nodes(messages, partial(self._relay, hop)).where(
                "NOT is_note"
            )
        return self._at_nodes(messages, reduce_node, schema)

    def reply(
        self,
        messages: DataFrame,
        scratch: ScratchSpace,
        finalize: Callable[..., Columns] | None = None,
    ) -> DataFrame:
        """Return materialized replies for ``resolve_replies``, keyed by original sender as ``block``.

        Replies hold the aggregated columns or, if ``finalize`` is given, its output for each
        range's keys and columns.
        """

        def reduce_node(inbox: pa.RecordBatch) -> Output:
            keys, columns, inverse_indices = self._open(inbox)
            return _build_replies(
                inbox,
                inverse_indices,
                finalize(keys, *columns) if finalize else columns,
            )

        hop_outputs = []
        for hop in range(2, self.n_hops + 1):
            hop_outputs.append(
                scratch.store(self._at_nodes(messages, partial(self._relay, hop)))
            )
            messages = hop_outputs[-1].where("NOT is_note")
        replies = self._at_nodes(messages, reduce_node)
        for hop_output in reversed(hop_outputs):
            replies = self._at_nodes(
                replies.union(hop_output.where("is_note")), _relay_replies
            )
        stored = scratch.store(
            replies.selectExpr("receiver AS block", "sender", "columns")
        )
        scratch.discard(*hop_outputs)
        return stored

    def _at_nodes(
        self,
        messages: DataFrame,
        func: Callable[[pa.RecordBatch], Output],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        partitioned = deal(
            with_expr_columns(messages, node="int(receiver)"),
            "node",
            self.fan_out**self.n_hops,
        )
        return map_groups(partitioned, ["node"], func, schema)

    def _merge(self, keys: np.ndarray, *columns: np.ndarray) -> tuple:
        """Return the sorted distinct keys, their aggregated columns, and the inverse indices."""
        order = np.argsort(keys)
        keys = keys[order]
        starts = run_starts(keys)
        inverse_indices = np.empty(len(keys), np.int64)
        inverse_indices[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(keys))
        )
        return (
            keys[starts],
            self.combine(starts, *(column[order] for column in columns)),
            inverse_indices,
        )

    def _open(self, inbox: pa.RecordBatch) -> tuple:
        """Unpack and ``_merge`` a node's messages, splitting the inverse indices by message."""
        (keys, *columns), sizes = _unpack_messages(inbox)
        keys, columns, inverse_indices = self._merge(keys.view(np.uint64), *columns)
        return keys, columns, np.split(inverse_indices, lengths_to_offsets(sizes)[1:-1])

    def _split(
        self, hop: int, sender: int, turn: int, keys: np.ndarray, columns: Columns
    ) -> list:
        """Partition keys and values into one message per key range.

        Every hop has the same node count. Later hops have narrower ranges and fewer nodes per range.
        """
        nodes_per_range, columns = self.fan_out ** (self.n_hops - hop), [keys, *columns]
        return [
            (
                bucket * nodes_per_range + turn % nodes_per_range,
                sender,
                [pack(col[rows]) for col in columns],
                False,
            )
            for bucket, rows in bucket_slices(keys, self.fan_out**hop)
        ]

    def _relay(self, hop: int, inbox: pa.RecordBatch) -> Output:
        """Return routing records (``is_note``) of each sender's key indices, and next-hop messages."""
        node, (keys, columns, inverse_indices) = inbox["receiver"][
            0
        ].as_py(), self._open(inbox)
        senders = inbox["sender"].to_pylist()
        routes = [
            (node, sender, [pack(indices)], True)
            for sender, indices in zip(senders, inverse_indices)
        ]
        return routes + self._split(hop, node, node, keys, columns)


def resolve_replies(
    keys: np.ndarray, replies: pa.RecordBatch, n_columns: int
) -> Columns:
    """Unpack a block's ``Exchange.reply`` rows into columns aligned with the keys it sent."""
    if not len(keys):
        return [np.zeros(0, np.int64)] * n_columns
    _, inverse_indices = np.unique(keys, return_inverse=True)
    return [
        column[inverse_indices]
        for column in _unpack_messages(replies.sort_by("sender"))[0]
    ]


def _unpack_messages(messages: pa.RecordBatch) -> tuple[Columns, list[int]]:
    """Return the messages' concatenated columns and the number of values in each message."""
    columns = []
    for packed in zip(*messages["columns"].to_pylist()):
        parts = list(map(unpack, packed))
        columns.append(np.concatenate(parts))
    return columns, list(map(len, parts))


def _build_replies(
    requests: pa.RecordBatch, inverse_indices: Columns, columns: Columns
) -> Output:
    node = requests["receiver"][0].as_py()
    return [
        (sender, node, [pack(column[indices]) for column in columns], False)
        for sender, indices in zip(requests["sender"].to_pylist(), inverse_indices)
    ]


def _relay_replies(inbox: pa.RecordBatch) -> Output:
    """Forward the replies a relay received back to its senders, using its routing records."""
    routes = inbox.filter(inbox["is_note"])
    replies = inbox.filter(pc.invert(inbox["is_note"]))
    inverse_indices = [unpack(packed) for (packed,) in routes["columns"].to_pylist()]
    return _build_replies(
        routes, inverse_indices, _unpack_messages(replies.sort_by("sender"))[0]
    )
