"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barlab.operators.frames import get_latest_by_key
from barlab.sources.workspace import Workspace

RowFilter = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table with one row per key, updated by commits numbered from 0.

    Each commit writes only its changed rows to its own folder and becomes visible once that folder
    is complete. Repeating a commit number is a no-op, which makes restarts safe. Reads deduplicate
    each key by highest ``precedence``, then by latest commit. To delete a row, callers commit a
    tombstone and filter it out.

    Every ``fan_in`` folders covering equally many commits are compacted into one, so readers open
    few folders and older rows are rewritten less often. Concurrent writers are not supported.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        fan_in: int = 8,
    ) -> None:
        self.workspace = workspace
        self.name = name
        self.keys = keys
        self.fan_in = fan_in
        self._order = [*precedence, "commit_no"]
        self._stored = StructType.fromDDL(f"{schema}, commit_no bigint")
        self.columns = self._stored.names[:-1]

    def _folder(self, first_commit: int, last_commit: int) -> str:
        return f"{self.name}/commits-{first_commit:08d}-{last_commit:08d}"

    def _spans(self) -> list[tuple[int, int]]:
        """Return commit ranges of complete folders not superseded by compaction, oldest first."""
        matches = (
            re.fullmatch(r"commits-(\d+)-(\d+)", name)
            for name in self.workspace.names(self.name)
        )
        all_spans = [(int(match[1]), int(match[2])) for match in matches if match]
        spans = []
        for first_commit, last_commit in sorted(
            all_spans, key=lambda span: (span[0], -span[1])
        ):
            is_superseded = spans and first_commit <= spans[-1][1]
            if not is_superseded and self.workspace.has(
                self._folder(first_commit, last_commit)
            ):
                spans.append((first_commit, last_commit))
        return spans

    def _scan(self, spans: Sequence[tuple[int, int]]) -> DataFrame:
        if not spans:
            null_exprs = [f"NULL AS {name}" for name in self._stored.names]
            return (
                self.workspace.spark.range(0)
                .selectExpr(*null_exprs)
                .limit(0)
                .to(self._stored)
            )
        return self.workspace.read(
            *(self._folder(*span) for span in spans), schema=self._stored
        )

    def _rows(
        self, spans: Sequence[tuple[int, int]], key_filter: RowFilter | None = None
    ) -> DataFrame:
        df = key_filter(self._scan(spans)) if key_filter else self._scan(spans)
        return get_latest_by_key(df, self.keys, self._order) if len(spans) > 1 else df

    def next_number(self) -> int:
        spans = self._spans()
        return spans[-1][1] + 1 if spans else 0

    def read(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Return the current row for each key, applying ``key_filter`` before deduplication."""
        return self._rows(self._spans(), key_filter).selectExpr(*self.columns)

    def stored_keys(self) -> DataFrame:
        """Return the keys without a shuffle, for semi and anti joins. May contain duplicates."""
        return self._scan(self._spans()).selectExpr(*self.keys)

    def last_changes(self) -> DataFrame:
        """Return the rows upserted by the latest commit."""
        spans = self._spans()[-1:]
        last_commit = spans[0][1] if spans else 0
        return (
            self._rows(spans)
            .where(f"commit_no = {last_commit}")
            .selectExpr(*self.columns)
        )

    def commit(self, df: DataFrame, commit_no: int) -> bool:
        """Upsert ``df``, whose keys must be unique. Return False if already committed."""
        if commit_no < self.next_number():
            return False
        versioned = df.selectExpr(*self.columns, f"{commit_no}L AS commit_no").to(
            self._stored
        )
        self.workspace.write(self._folder(commit_no, commit_no), versioned)
        self._fold(commit_no)
        return True

    def _fold(self, last_commit: int) -> None:
        num_commits = 1
        while (last_commit + 1) % (num_commits * self.fan_in) == 0:
            num_commits *= self.fan_in
        if num_commits == 1:
            return
        spans = self._spans()
        first_commit = last_commit + 1 - num_commits
        # Cleanup from the previous compaction is deferred until now so active readers can finish.
        active_folders = {self._folder(*span) for span in spans}
        for name in self.workspace.names(self.name):
            if f"{self.name}/{name}" not in active_folders:
                self.workspace.discard(f"{self.name}/{name}")
        compacted = self._rows([span for span in spans if span[0] >= first_commit])
        self.workspace.write(self._folder(first_commit, last_commit), compacted)
