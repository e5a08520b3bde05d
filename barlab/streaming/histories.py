"""Track each symbol's close history incrementally, at a cost proportional to the batch size.

Each symbol has one small state row: the versions of its last few days, which are still open to
updates, the settled closes in the job's lookback window before them, and the smoothed state of all
earlier closes. That is enough to process new bars and updates to open days. A late version of a
settled day is compared with a log of all closes, and the symbol is replayed from the log only if
the close changed. Corrections of any age are fully applied, and resends cost only the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from barlab.functions.indicators import SMOOTHED_STATE_TYPE, update_smoothed_state
from barlab.operators.bars import DAY, VERSION_COLUMNS, select_close_versions
from barlab.operators.frames import (
    aggregate,
    cached,
    with_expr_columns,
    get_latest_by_key,
)
from barlab.operators.skew import build_symbol_filter
from barlab.settings import StudyConfig
from barlab.sources.keyed_table import KeyedTable
from barlab.sources.workspace import Workspace

OPEN_DAYS = 10

# One version of a daily bar. The close is null if the version is invalid.
_VERSION_SCHEMA = (
    "trade_date date, loaded_at timestamp_ntz, bar_id bigint, close_price double"
)
# ``restated`` flags a newer version of a settled day that leaves the close unchanged.
_CLOSES_SCHEMA = f"symbol string, {_VERSION_SCHEMA}, restated boolean"
_STATE_SCHEMA = f"""symbol string, settled_through date, smoothed {SMOOTHED_STATE_TYPE},
    lead_in array<struct<trade_date date, close_price double>>, open array<struct<{_VERSION_SCHEMA}>>"""


class HistoryStore:
    """Manage a streaming job's close log (``closes``) and per-symbol state (``carried``).

    ``lead_in`` is a SQL expression over the ``settled`` array that gives the lookback length: the
    number of trailing settled bars the job needs before any new ones.
    """

    def __init__(self, workspace: Workspace, lead_in: str, study: StudyConfig) -> None:
        self.lead_in, self.study = lead_in, study
        self.closes = KeyedTable(
            workspace, "closes", _CLOSES_SCHEMA, DAY, VERSION_COLUMNS
        )
        self.carried = KeyedTable(workspace, "carried", _STATE_SCHEMA, ["symbol"])

    @contextmanager
    def advance(self, loads: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Ingest a batch and yield a DataFrame with one row per potentially changed symbol.

        ``bars`` is the tail of the symbol's history, and ``smoothed`` is the state before it.
        Bars up to ``unchanged_through`` are unchanged. ``smoothed`` and ``unchanged_through`` are
        null when ``bars`` is the full history. Reprocessing a batch after a restart gives equally
        valid rows.
        """
        with self._take_in(loads, batch_id) as changed, cached(changed) as histories:
            self.carried.commit(self._carry(histories), batch_id)
            yield histories.select("symbol", "unchanged_through", "smoothed", "bars")

    def advance_to_ends(self, loads: DataFrame, batch_id: int) -> DataFrame:
        """Like ``advance``, but return only each history's tail, even after an old correction.

        ``bars`` holds only the lookback bars and open days. ``smoothed`` covers all earlier bars.
        """
        with self._take_in(loads, batch_id) as histories:
            self.carried.commit(self._carry(histories), batch_id)
        updated_state = self.carried.last_changes()
        return updated_state.selectExpr(
            "symbol", "smoothed", f"{_append_to_lead_in('open')} AS bars"
        )

    @contextmanager
    def _take_in(self, loads: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Commit a batch's versions to the log and yield the histories they extend or correct."""
        with cached(
            get_latest_by_key(select_close_versions(loads), DAY, VERSION_COLUMNS)
        ) as versions:
            state = self.carried.read(build_symbol_filter(versions))
            late_versions = versions.join(state, "symbol").where(
                "trade_date <= settled_through"
            )
            with cached(late_versions.select(*DAY)) as late_keys:
                self.closes.commit(self._without_resends(versions, late_keys), batch_id)
        updates = self.closes.last_changes().where("restated IS NOT TRUE")
        with cached(
            _collect_by_symbol(updates).join(state, "symbol", "left")
        ) as updates_with_state:
            yield self._histories(updates_with_state)

    def _without_resends(self, versions: DataFrame, late_keys: DataFrame) -> DataFrame:
        """Drop versions of settled days that are no newer than the logged version.

        Restated versions are kept because they must supersede older versions that arrive later.
        """
        date_range = late_keys.selectExpr(
            "string(min(trade_date))", "string(max(trade_date))"
        ).first()
        if date_range[0] is None:
            return with_expr_columns(versions, restated="false")
        symbol_filter = build_symbol_filter(late_keys)
        in_date_range = (
            f"trade_date BETWEEN DATE '{date_range[0]}' AND DATE '{date_range[1]}'"
        )
        version_expr = f"struct({', '.join(VERSION_COLUMNS)})"
        logged_versions = self.closes.read(
            lambda df: symbol_filter(df.where(in_date_range)).join(
                late_keys, DAY, "left_semi"
            )
        ).selectExpr(*DAY, f"{version_expr} AS old_version", "close_price AS old_close")
        joined = versions.join(logged_versions, DAY, "left")
        newer_versions = joined.where(
            f"old_version IS NULL OR {version_expr} > old_version"
        )
        return with_expr_columns(
            newer_versions,
            restated="old_version IS NOT NULL AND close_price <=> old_close",
        )

    def _histories(self, updates_with_state: DataFrame) -> DataFrame:
        needs_replay = "coalesce(versions[0].trade_date <= settled_through, false)"
        histories = with_expr_columns(
            updates_with_state.where(f"NOT {needs_replay}"),
            versions="sort_array(concat(coalesce(open, array()), versions))",
        ).selectExpr(
            "symbol",
            "settled_through AS unchanged_through",
            "smoothed",
            "lead_in",
            """filter(versions, (version, j) ->
                NOT version.trade_date <=> get(versions, j + 1).trade_date) AS versions""",
        )
        corrected_symbols = updates_with_state.where(needs_replay).select("symbol")
        if not corrected_symbols.isEmpty():
            replayed = _collect_by_symbol(
                self.closes.read(build_symbol_filter(corrected_symbols))
            )
            replayed = replayed.join(corrected_symbols, "symbol", "left_semi")
            histories = histories.unionByName(replayed, allowMissingColumns=True)
        return with_expr_columns(histories, bars=_append_to_lead_in("versions"))

    def _carry(self, histories: DataFrame) -> DataFrame:
        num_newly_settled = f"greatest(size(versions) - {OPEN_DAYS}, 0)"
        last_settled_date = f"get(versions, {num_newly_settled} - 1).trade_date"
        df = with_expr_columns(
            histories,
            settled_through=f"coalesce({last_settled_date}, unchanged_through)",
        )
        df = with_expr_columns(
            df, settled="filter(bars, bar -> bar.trade_date <= settled_through)"
        )
        df = with_expr_columns(
            df, n_folded=f"greatest(size(settled) - ({self.lead_in}), 0)"
        )
        return with_expr_columns(
            df,
            smoothed=update_smoothed_state(
                "smoothed", "slice(settled, 1, n_folded)", self.study
            ),
            lead_in="slice(settled, n_folded + 1, size(settled))",
            open=f"slice(versions, {num_newly_settled} + 1, {OPEN_DAYS})",
        )


def explode_bars(histories: DataFrame) -> DataFrame:
    """Explode each history's ``bars`` into one row per bar, as the batch operators expect."""
    return histories.selectExpr("symbol", "inline(bars)")


def _append_to_lead_in(versions_col: str) -> str:
    """Build a SQL expression that appends the valid bars in ``versions_col`` to ``lead_in``."""
    valid_bars_expr = f"""transform(filter({versions_col}, version -> version.close_price IS NOT NULL),
        bar -> struct(bar.trade_date AS trade_date, bar.close_price AS close_price))"""
    return f"concat(coalesce(lead_in, array()), {valid_bars_expr})"


def _collect_by_symbol(closes: DataFrame) -> DataFrame:
    """Collect each symbol's versions into an array sorted by date.

    The input has one version per day, so the array size is bounded by the number of trading days.
    """
    version_expr = "struct(trade_date, loaded_at, bar_id, close_price)"
    return aggregate(
        closes, ["symbol"], versions=f"sort_array(collect_list({version_expr}))"
    )
