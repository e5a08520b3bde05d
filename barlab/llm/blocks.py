"""DataFrames in which each row packs a size-bounded block of input, for block-wise processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, deal, map_batches, map_groups
from barlab.operators.frames import with_expr_columns

# A block id holds the row number in these low bits and the source partition id above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class Blocks:
    """Materialized ``rows``, each with a unique ``block`` id, and their total ``size``."""

    rows: DataFrame
    size: int
    n_blocks: int
    n_makers: int

    @classmethod
    def store(cls, df: DataFrame, scratch: ScratchSpace) -> Blocks:
        """Assign block ids and materialize the rows. Ids are consecutive within a partition."""
        stored = scratch.store(
            with_expr_columns(df, block="monotonically_increasing_id()")
        )
        partition_count_expr = f"count_if(block % {1 << _ROW_BITS} = 0)"
        return cls(
            stored,
            *stored.selectExpr(
                "coalesce(sum(size), 0)", "count(*)", partition_count_expr
            ).first(),
        )

    def where(self, condition: str) -> Blocks:
        return replace(self, rows=self.rows.where(condition))

    def drop(self, *columns: str) -> Blocks:
        return replace(self, rows=self.rows.drop(*columns))

    def map(
        self, func: Callable[..., Output], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block as a dict, plus its matching rows from each side input.

        Side inputs are keyed by ``block`` and must be bounded per block. Only they cause a shuffle.
        """

        def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
            rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
            return (func(*row.to_pylist()) for row in rows)

        if not side_inputs:
            return map_batches(self.rows, map_partition, schema)
        n_sides = 1 + len(side_inputs)
        unioned = with_expr_columns(self.rows, side="0")
        for side, df in enumerate(side_inputs, 1):
            unioned = unioned.unionByName(
                with_expr_columns(df, side=str(side)), allowMissingColumns=True
            )

        def map_cogroup(rows: pa.RecordBatch) -> Output:
            block_row, *side_rows = (
                rows.filter(pc.equal(rows["side"], side)) for side in range(n_sides)
            )
            return func(*block_row.to_pylist(), *side_rows)

        # Blocks are few and large, so distribute them round-robin. Hashing would cause skew.
        round_robin_expr = (
            f"block DIV {1 << _ROW_BITS} + block % {1 << _ROW_BITS} * {self.n_makers}"
        )
        partitioned = deal(
            with_expr_columns(unioned, turn=f"int(({round_robin_expr}) % {2**31})"),
            "turn",
            self.n_blocks,
        )
        return map_groups(partitioned, ["turn", "block"], map_cogroup, schema)
