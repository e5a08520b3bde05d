"""The command line: list and run named queries, batch jobs and streams."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs import holdout, in_sample, ingestion, models
from barlab.jobs.best_pairs import BestPairTable
from barlab.jobs.forward import FixedStrategies, fix_strategies
from barlab.jobs.releases import ReleaseStore, report_releases
from barlab.model import tuning
from barlab.operators import bars, dataset, quotes
from barlab.operators.frames import InvalidInputError
from barlab.operators.holdout import split_rows
from barlab.plans import inputs
from barlab.plans.catalog import QUERIES
from barlab.session import build_session
from barlab.settings import (
    BREADTH_PERCENTS,
    CUTOFF_DATE,
    HISTORY_START,
    RUN_DATE,
    DEFAULT_STUDY,
    StudyConfig,
    TrainingConfig,
)
from barlab.sources.csv_files import read_price_folder
from barlab.sources.tables import read_table, table_path
from barlab.sources.workspace import Workspace, count_matches
from barlab.streaming.job import FILES_PER_BATCH, StreamJob
from barlab.streaming.monitor import LoadMonitor
from barlab.streaming.paper_trading import PaperTrading
from barlab.streaming.signals import CrossoverAlerts, LatestIndicators, ModelSignals
from barlab.streaming.stores import BarStore, PriceFileStore

_GRID_OPTIONS = ("shorts", "longs")
_TRAINING_OPTIONS = ("lookback", "hidden", "steps", "learning_rate")


class RunContext(argparse.Namespace):
    """Parsed options for one CLI invocation, with lazy access to the inputs they specify."""

    spark: SparkSession

    @cached_property
    def study(self) -> StudyConfig:
        """The default study config with command-line overrides applied."""
        param_grid = self.given(_TRAINING_OPTIONS)
        if self.name != "search-settings" and any(
            len(values) > 1 for values in param_grid.values()
        ):
            raise InvalidInputError(
                "only search-settings takes several values of a training setting"
            )
        grid = replace(DEFAULT_STUDY.grid, **self.given(_GRID_OPTIONS))
        training = TrainingConfig(
            **{name: values[0] for name, values in param_grid.items()}
        )
        return StudyConfig(grid, training=training, **self.given(["rsi_limit"]))

    def given(self, names: Iterable[str]) -> dict:
        """Return the options in ``names`` that were passed on the command line."""
        return {name: value for name, value in vars(self).items() if name in names}

    @property
    def start(self) -> date:
        return vars(self).get("first_day", HISTORY_START)

    @property
    def cut_day(self) -> date:
        return vars(self).get("first_unseen_day", CUTOFF_DATE)

    def table(self, name: str) -> DataFrame:
        return self._chosen(read_table(self.spark, self.data, name))

    def _chosen(self, df: DataFrame) -> DataFrame:
        return df.where(df["symbol"].isin(self.symbols)) if self.symbols else df

    def loads(self) -> DataFrame:
        return self.table("daily_bars")

    def closes(self) -> DataFrame:
        return bars.get_valid_closes(self.loads())

    def vendor(self) -> tuple[DataFrame, DataFrame]:
        downloads, frames = inputs.vendor(self.spark, self.data)
        return (
            quotes.mask_other_tickers(downloads, self.symbols)
            if self.symbols
            else downloads
        ), frames

    def vendor_if_any(self) -> tuple[DataFrame | None, DataFrame | None]:
        has_downloads = count_matches(self.spark, table_path(self.data, "downloads"))
        return self.vendor() if has_downloads else (None, None)

    def files(self) -> DataFrame:
        if self.csv_folder:
            return self._chosen(read_price_folder(self.spark, self.csv_folder))
        return self.table("price_files")

    def watchlist(self) -> DataFrame:
        if self.symbols:
            return self.spark.createDataFrame(zip(self.symbols), "symbol string")
        return self.table("instruments")

    def split_rows(self) -> DataFrame:
        return split_rows(bars.filter_since(self.closes(), self.start), self.study)

    def fixed_folder(self) -> str:
        if not self.fixed:
            raise InvalidInputError(
                "name the output of fix-strategies or fix-release with --fixed"
            )
        if self.given(
            [
                *_GRID_OPTIONS,
                *_TRAINING_OPTIONS,
                "rsi_limit",
                "first_day",
                "first_unseen_day",
            ]
        ):
            raise InvalidInputError(
                f"{self.name} takes no settings; it uses those stored in --fixed"
            )
        return self.fixed

    def fixed_strategies(self) -> FixedStrategies:
        return FixedStrategies(self.spark, self.fixed_folder())


def _refresh_best_pairs(run: RunContext) -> DataFrame:
    table = BestPairTable(run.spark, run.output, run.run_day, run.study)
    table.refresh(run.loads())
    return table.read()


def _study_sentiment(run: RunContext) -> DataFrame:
    closes = inputs.closes(run.spark, run.data)
    instruments = read_table(run.spark, run.data, "instruments")
    return in_sample.study_sentiment(
        closes,
        instruments,
        run.output,
        run.min_breadth,
        run.run_day,
        run.study,
        run.symbols,
    )


def _search_hyperparameters(run: RunContext) -> DataFrame:
    param_grid = run.given(_TRAINING_OPTIONS)
    *early_stops, steps = sorted(
        param_grid.get("steps", (*tuning.EARLY_STOPS, TrainingConfig.steps))
    )
    candidates = tuning.combinations(
        param_grid.get("lookback", tuning.LOOKBACKS),
        param_grid.get("hidden", tuning.HIDDEN_SIZES),
        steps,
        param_grid.get("learning_rate", tuning.LEARNING_RATES),
    )
    return models.search_settings(
        run.split_rows(), run.output, candidates, early_stops, run.study
    )


def _build_model_signals_job(run: RunContext) -> StreamJob:
    scalers = dataset.fit_scalers(run.split_rows())
    network = inputs.network(run.spark, run.data)
    return ModelSignals(run.spark, run.output, scalers, network, run.start, run.study)


JOBS: dict[str, Callable[[RunContext], DataFrame]] = {
    "ingest-quotes": lambda run: ingestion.ingest_quotes(*run.vendor(), run.output),
    "refresh-price-files": lambda run: ingestion.refresh_price_files(
        *run.vendor(), run.output
    ),
    "load-price-files": lambda run: ingestion.load_price_files(
        run.files(), run.output, run.start
    ),
    "clean-bars": lambda run: ingestion.store_clean_bars(run.loads(), run.output),
    "merge-bars": lambda run: ingestion.merge_vendor_bars(
        run.loads(), *run.vendor(), run.output
    ),
    "export": lambda run: ingestion.export_bar_files(
        bars.get_valid_bars(run.loads()), run.output
    ),
    "in-sample-study": lambda run: in_sample.run_study(
        run.files(), *run.vendor_if_any(), run.output, run.run_day, run.study
    ),
    "watchlist-study": lambda run: in_sample.study_watchlist(
        run.files(), run.watchlist(), run.output, run.run_day, run.study
    ),
    "sentiment-study": _study_sentiment,
    "download-and-study": lambda run: in_sample.download_and_study(
        *run.vendor(), run.output, run.run_day, run.study
    ),
    "holdout-study": lambda run: holdout.run_study(
        run.files(), run.output, run.start, run.study
    ),
    "heatmaps": lambda run: holdout.write_heatmaps(
        run.closes(), run.output, run.run_day, run.start, run.study
    ),
    "refresh-best-pairs": _refresh_best_pairs,
    "train": lambda run: models.train_and_forecast(
        run.split_rows(), run.output, run.study
    ),
    "train-pooled": lambda run: models.train_pooled(
        run.split_rows(), run.output, run.study, start=run.start
    ),
    "search-settings": _search_hyperparameters,
    "fix-strategies": lambda run: fix_strategies(
        run.closes(), run.output, run.cut_day, run.start, run.study
    ),
    "score": lambda run: run.fixed_strategies().score(run.closes(), run.output),
    "forward-test": lambda run: run.fixed_strategies().report(run.closes(), run.output),
    "fix-release": lambda run: ReleaseStore(run.spark, run.output).fix(
        run.closes(), run.cut_day, run.start, run.study
    ),
    "release-record": lambda run: report_releases(
        run.closes(), run.fixed_folder(), run.output
    ),
}

# These jobs resume from their previous output, which contains only the symbols selected at the time.
_RESUMABLE_JOBS = {
    "download-and-study",
    "merge-bars",
    "refresh-best-pairs",
    "train-pooled",
}

STREAMS: dict[str, Callable[[RunContext], StreamJob]] = {
    "bar-store": lambda run: BarStore(run.spark, run.output),
    "price-files": lambda run: PriceFileStore(run.spark, run.output, run.start),
    "indicators": lambda run: LatestIndicators(run.spark, run.output),
    "crossovers": lambda run: CrossoverAlerts(run.spark, run.output),
    "paper-trading": lambda run: PaperTrading(run.spark, run.output),
    "model-signals": _build_model_signals_job,
    "load-monitor": lambda run: LoadMonitor(
        run.spark, run.output, run.table("instruments")
    ),
}


def _add_date_option(
    parser: argparse.ArgumentParser,
    option: str,
    default: date,
    help_text: str,
    **kwargs: str,
) -> None:
    options = {"default": default, "help": f"{help_text}; default: {default}", **kwargs}
    parser.add_argument(option, type=date.fromisoformat, metavar="DAY", **options)


def _add_study_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "study settings",
        "search-settings takes several values of the last four, and tries every combination",
        argument_default=argparse.SUPPRESS,
    )
    rsi_help = f"RSI from which the gate is shut; default: {DEFAULT_STUDY.rsi_limit}"
    group.add_argument("--rsi-limit", type=float, metavar="N", help=rsi_help)
    for option, arg_type, default, help_text in (
        (
            "--shorts",
            int,
            list(DEFAULT_STUDY.grid.shorts),
            "short window lengths to search",
        ),
        (
            "--longs",
            int,
            list(DEFAULT_STUDY.grid.longs),
            "long window lengths to search",
        ),
        (
            "--lookback",
            int,
            TrainingConfig.lookback,
            "rows in a sample of the classifier",
        ),
        ("--hidden", int, TrainingConfig.hidden, "units in each of its layers"),
        ("--steps", int, TrainingConfig.steps, "training steps"),
        (
            "--learning-rate",
            float,
            TrainingConfig.learning_rate,
            "size of a training step",
        ),
    ):
        description = f"{help_text}; default: {default}"
        group.add_argument(
            option, type=arg_type, nargs="+", metavar="N", help=description
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barlab", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the named queries")
    query = subparsers.add_parser(
        "query", help="show a named query's result, or store it"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    job = subparsers.add_parser("job", help="run a batch job into an output folder")
    job.add_argument("name", choices=JOBS)
    job.add_argument(
        "--csv-folder", help="CSV files to use instead of the price_files table"
    )
    _add_date_option(
        job, "--run-day", RUN_DATE, "day from which the in-sample study looks back"
    )
    cutoff_help = "first day that fix-strategies or fix-release does not see"
    _add_date_option(
        job,
        "--cut-day",
        CUTOFF_DATE,
        cutoff_help,
        dest="first_unseen_day",
        default=argparse.SUPPRESS,
    )
    job.add_argument("--fixed", help="output of those two, for the jobs that apply it")
    job.add_argument(
        "--min-breadth",
        type=int,
        nargs="+",
        default=BREADTH_PERCENTS,
        metavar="PERCENT",
        help=f"least shares of rising symbols for sentiment-study; default: {BREADTH_PERCENTS}",
    )
    job.add_argument("--symbols", nargs="+", metavar="SYMBOL", help="default: all")
    _add_study_options(job)
    stream = subparsers.add_parser(
        "stream", help="keep a table current from landing Parquet files"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--landing", required=True, help="folder to watch")
    stream.add_argument(
        "--every", help="interval such as '5 minutes'; default: catch up and stop"
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    stream.set_defaults(symbols=None)
    start_help = "first day of the hold-out study's history"
    for subparser in (job, stream):
        _add_date_option(
            subparser,
            "--start",
            HISTORY_START,
            start_help,
            dest="first_day",
            default=argparse.SUPPRESS,
        )
    for command in (query, job, stream):
        command.add_argument("--data", default=".", help="folder with the input tables")
        command.add_argument(
            "--output", required=command is not query, help="folder for results"
        )
    return parser


def _execute(run: RunContext) -> DataFrame:
    if run.command == "job":
        if run.name in _RESUMABLE_JOBS:
            Workspace(run.spark, run.output).bind_to(
                sorted(run.symbols or ()), topic="symbols"
            )
        return JOBS[run.name](run)
    if run.command == "stream":
        job = STREAMS[run.name](run)
        job.start(
            job.watch(run.landing, run.files_per_batch), run.every
        ).awaitTermination()
        return job.result()
    result = QUERIES[run.name](run.spark, run.data)
    return (
        Workspace(run.spark, run.output).write(run.name, result)
        if run.output
        else result
    )


def main(argv: Sequence[str] | None = None) -> None:
    run = _build_parser().parse_args(argv, RunContext())
    if run.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<25}{query.__doc__}")
        return
    run.spark = SparkSession.getActiveSession() or build_session()
    try:
        _execute(run).show()
    except (ValueError, FileExistsError) as exc:
        raise SystemExit(f"barlab: {exc}") from exc
