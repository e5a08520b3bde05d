"""Versioned releases of each symbol's strategy, and their performance while in effect."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, element_at, lit

from barlab.operators import bars, holdout
from barlab.operators.backtest import Rule, apply_trading_rules
from barlab.operators.bars import DAY
from barlab.operators.frames import (
    InvalidInputError,
    aggregate,
    cached,
    with_expr_columns,
)
from barlab.operators.indicators import build_features
from barlab.operators.search import PAIR_COLUMNS
from barlab.operators.series import pack, unpack
from barlab.settings import HISTORY_START, DEFAULT_STUDY, StudyConfig
from barlab.sources.workspace import Workspace, count_matches

_RELEASE_PARAM_COLUMNS = ["cut_date", "start_date", "rsi_limit"]
_RELEASE_SCHEMA = "release_no int, cut_date date, start_date date, rsi_limit double"
_PAIRS_SCHEMA = (
    f"symbol string, short_w int, long_w int, sharpe double, {_RELEASE_SCHEMA}"
)
_SETTINGS_SCHEMA = f"{_RELEASE_SCHEMA}, study string"


@dataclass(frozen=True)
class Release:
    """The settings used both to create a release and to evaluate it."""

    number: int
    cut_date: date
    start_date: date
    study: StudyConfig


class ReleaseStore:
    """An append-only store with ``pairs`` and ``settings`` tables under ``releases/<number>``.

    The settings are written last, and completing that write commits the release. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._workspace = Workspace(spark, folder)

    def releases(self) -> list[Release]:
        """Return the committed releases in the order they took effect."""
        tables = [
            f"releases/{name}/settings" for name in self._workspace.names("releases")
        ]
        tables = list(filter(self._workspace.has, tables))
        rows = (
            self._workspace.read(*tables, schema=_SETTINGS_SCHEMA).collect()
            if tables
            else []
        )
        return [
            Release(*row[:3], StudyConfig.from_json(row.study)) for row in sorted(rows)
        ]

    def pairs(self, *releases: Release) -> DataFrame:
        """Read each symbol's pair, training score and release parameters for ``releases``."""
        tables = (_release_table_path(release, "pairs") for release in releases)
        return self._workspace.read(*tables, schema=_PAIRS_SCHEMA)

    def fix(
        self,
        closes: DataFrame,
        cutoff_date: date,
        start_date: date = HISTORY_START,
        study: StudyConfig = DEFAULT_STUDY,
    ) -> DataFrame:
        """Create a release that takes effect on ``cutoff_date`` and return its pairs.

        Pairs are selected on the training split of the features in ``[start_date, cutoff_date)``.
        The call is idempotent: an existing release is returned as is, even if the bars have changed.
        A new release needs a later cutoff than all stored ones, or it would alter their track record.
        """
        stored_releases = self.releases()
        study = StudyConfig.from_json(study.to_json())
        for release in stored_releases:
            if release == Release(release.number, cutoff_date, start_date, study):
                return self.pairs(release)
        if stored_releases and cutoff_date <= stored_releases[-1].cut_date:
            raise InvalidInputError(
                f"a new release needs a cut day after {stored_releases[-1].cut_date}"
            )

        release = Release(len(stored_releases) + 1, cutoff_date, start_date, study)
        values = release.number, cutoff_date, start_date, float(study.rsi_limit)
        release_columns = dict(
            zip(["release_no", *_RELEASE_PARAM_COLUMNS], map(lit, values))
        )
        pre_cutoff_closes = bars.filter_since(closes, start_date).where(
            col("trade_date") < cutoff_date
        )
        scores = holdout.compute_grid_scores(
            holdout.split_rows(pre_cutoff_closes, study), study
        )
        pairs = holdout.best_pairs(scores, study).withColumns(release_columns)
        self._workspace.write(_release_table_path(release, "pairs"), pairs)
        single_row_df = closes.sparkSession.range(1, numPartitions=1).drop("id")
        settings = single_row_df.withColumns(
            release_columns | {"study": lit(study.to_json())}
        )
        self._workspace.write(_release_table_path(release, "settings"), settings)
        return self.pairs(release)


def report_releases(closes: DataFrame, folder: str, output: str) -> DataFrame:
    """Write a ``report`` of total returns per release and symbol over each effective period.

    A release is in effect from its cutoff until the next release's cutoff, even for symbols missing
    from the next release. All settings come from the store in ``folder``; no grid search is run.
    Moving averages and positions carry over the cutoff, using the release's own feature rows and
    RSI limit.
    """
    if not count_matches(closes.sparkSession, f"{folder}/releases/*/settings/_SUCCESS"):
        raise InvalidInputError(f"{folder} holds no complete release")
    store = ReleaseStore(closes.sparkSession, folder)
    releases = store.releases()
    end_dates = [*(release.cut_date for release in releases[1:]), None]
    # Releases that differ only in cutoff, grid and RSI limit are backtested on the same feature rows.
    release_groups = defaultdict(list)
    for release in releases:
        shared_config = replace(
            release.study, grid=DEFAULT_STUDY.grid, rsi_limit=DEFAULT_STUDY.rsi_limit
        )
        release_groups[release.start_date, shared_config].append(release)

    with cached(
        bars.partition_closes_by_symbol(
            bars.filter_since(closes, min(start for start, _ in release_groups))
        )
    ) as histories:
        group_reports = [
            _backtest_release_pairs(
                bars.filter_since(histories, start),
                store.pairs(*group),
                end_dates,
                study,
            )
            for (start, study), group in release_groups.items()
        ]
        report = reduce(DataFrame.unionByName, group_reports)
        return Workspace(closes.sparkSession, output).write("report", report)


def _release_table_path(release: Release, name: str) -> str:
    return f"releases/{release.number:06d}/{name}"


def _backtest_release_pairs(
    closes: DataFrame,
    pairs: DataFrame,
    end_dates: Sequence[date | None],
    study: StudyConfig,
) -> DataFrame:
    """Backtest each stored pair on its symbol's series, up to its release's end date."""
    series = pack(
        build_features(closes, study).select(*DAY, "close_price", "ret", "rsi")
    )
    end_date = element_at(
        array(*(lit(day).cast("date") for day in end_dates)), col("release_no")
    )
    release_params = pairs.withColumn("end_date", end_date).hint("shuffle_hash")
    days_before_end = (
        "filter(days, day -> end_date IS NULL OR day.trade_date < end_date)"
    )
    default_windows = study.default_pair.lengths
    daily_returns = apply_trading_rules(
        unpack(
            with_expr_columns(
                series.join(release_params, "symbol"), days=days_before_end
            ),
            *PAIR_COLUMNS,
            *default_windows,
        ),
        default=Rule(*default_windows),
        optimized=Rule(*PAIR_COLUMNS),
        optimized_rsi=Rule(*PAIR_COLUMNS, "rsi_limit"),
    )
    post_cutoff_returns = with_expr_columns(
        daily_returns.where("trade_date >= cut_date"), benchmark_ret="ret"
    )
    group_keys = ["release_no", "symbol", *_RELEASE_PARAM_COLUMNS, *PAIR_COLUMNS]
    return aggregate(
        post_cutoff_returns,
        group_keys,
        n_days="count(*)",
        **holdout.compounded(holdout.RULE_RETURN_COLUMNS),
    )
