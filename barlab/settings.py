"""Study constants and the configuration classes used to override the defaults."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta

# Date settings: the default run date, the in-sample lookback in days, the start of the hold-out
# study, the start of a forward test, and the default range for download requests with missing
# bounds.
RUN_DATE = date(2025, 11, 17)
STUDY_DAYS = 1825
HISTORY_START = date(2020, 1, 1)
CUTOFF_DATE = date(2025, 1, 1)
DOWNLOAD_RANGE = (date(2020, 1, 1), date(2025, 11, 17))

# The classifier's features, in input order.
FEATURES = ("ret", "rsi", "macd", "volatility")

# Placeholder values for series that publish no volume or no starting level.
NOMINAL_VOLUME = 1_000_000
BASE_LEVEL = 100.0

# Averages within TREND_TOLERANCE (relative) are treated as equal, as are scores or levels within
# TOLERANCE. Otherwise floating-point noise would trigger trades on flat prices and break ties.
TREND_TOLERANCE = 1e-12
TOLERANCE = 1e-9

# Decimal places of the reported in-sample metrics. The in-sample search ranks the rounded values.
REPORT_DECIMALS = 4


def get_study_start_date(
    run_date: date = RUN_DATE, lookback_days: int = STUDY_DAYS
) -> date:
    """Return the start date of an in-sample study run on ``run_date``."""
    return run_date - timedelta(days=lookback_days)


@dataclass(frozen=True)
class WindowPair:
    """Short and long window lengths of a moving-average strategy, in bars."""

    short: int
    long: int

    def __post_init__(self) -> None:
        if not 1 <= self.short < self.long:
            raise ValueError(f"windows must satisfy 1 <= short < long, got {self}")

    @property
    def lengths(self) -> list[int]:
        return [self.short, self.long]


@dataclass(frozen=True)
class ParameterGrid:
    """Candidate short and long window lengths for a grid search, each in ascending order."""

    shorts: Sequence[int]
    longs: Sequence[int]

    def __post_init__(self) -> None:
        for lengths in (self.shorts, self.longs):
            if not lengths or lengths[0] < 1 or list(lengths) != sorted(set(lengths)):
                raise ValueError(
                    f"lengths must be positive and ascending, got {list(lengths)}"
                )
        if not self.pairs:
            raise ValueError("a grid needs at least one pair with short < long")

    @property
    def pairs(self) -> list[WindowPair]:
        """All window pairs with ``short < long``."""
        return [
            WindowPair(short, long)
            for long in self.longs
            for short in self.shorts
            if short < long
        ]

    @property
    def lengths(self) -> list[int]:
        return sorted({*self.shorts, *self.longs})


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters of the price direction classifier."""

    lookback: int = 60
    hidden: int = 64
    steps: int = 50
    learning_rate: float = 0.001
    dropout: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.lookback, self.hidden, self.steps) < 1 or not 0 <= self.dropout < 1:
            raise ValueError(
                f"sizes must be positive and dropout in [0, 1), got {self}"
            )


@dataclass(frozen=True)
class StudyConfig:
    """All parameters that affect a study's result. Lengths are in bars, not calendar days."""

    grid: ParameterGrid = ParameterGrid(
        shorts=range(5, 41, 5), longs=range(30, 101, 10)
    )
    default_pair: WindowPair = WindowPair(20, 60)
    rsi_period: int = 14
    rsi_limit: float = 75
    macd_spans: tuple[int, int] = (12, 26)
    volatility_window: int = 20
    periods_per_year: int = 252
    train_share: float = 0.8
    training: TrainingConfig = TrainingConfig()

    def __post_init__(self) -> None:
        if min(self.rsi_period, *self.macd_spans, self.volatility_window) < 2:
            raise ValueError("indicator lengths must be at least 2")
        if not 0 < self.train_share < 1:
            raise ValueError(
                f"train_share must lie between 0 and 1, got {self.train_share}"
            )

    def to_json(self) -> str:
        """Serialize the config to JSON, for storage alongside the artifacts fitted with it."""
        return json.dumps(asdict(self), default=list)

    @classmethod
    def from_json(cls, text: str) -> StudyConfig:
        """Deserialize a config written by ``to_json``."""
        values = json.loads(text)
        for name, field_type in {
            "grid": ParameterGrid,
            "default_pair": WindowPair,
            "training": TrainingConfig,
        }.items():
            values[name] = field_type(**values[name])
        return cls(**values | {"macd_spans": tuple(values["macd_spans"])})


DEFAULT_STUDY = StudyConfig()

# Fine-grained searches: every integer pair in the grid's ranges, and the RSI thresholds to sweep.
DENSE_GRID = ParameterGrid(shorts=range(5, 41), longs=range(30, 101))
RSI_LIMITS = (60, 65, 70, 75, 80, 85, 90)

# Stop-loss levels to sweep, as a percentage of the entry price. The last one never triggers.
STOP_PERCENTS = (5, 10, 20, 100)

# Market breadth is the share of symbols closing above their BREADTH_WINDOW-bar moving average.
# BREADTH_PERCENTS lists the minimum breadth thresholds to sweep. The first disables the filter.
BREADTH_WINDOW = 60
BREADTH_PERCENTS = (0, 30, 50)

# Default releases, each as (cutoff date, history start date, RSI threshold).
RELEASES = (
    (date(2023, 1, 1), date(2020, 1, 1), 75),
    (date(2024, 1, 1), date(2020, 1, 1), 60),
    (date(2025, 1, 1), date(2022, 1, 1), 70),
)

# The default price file refresh applies the downloads requested at or after this timestamp.
REFRESH_TIMESTAMP = datetime(2025, 11, 21)
