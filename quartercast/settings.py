"""Business rules, key columns and column groups shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import product

# All thresholds are exclusive: a value must be strictly greater to qualify.
MIN_ACTIVE_DAYS = (
    700  # days with a sale before a company is eligible for windows and a model
)
MIN_BACKLOG = 10  # missing windows before a refresh computes them
MIN_OBSERVATIONS = 10  # compared quarters before a company is eligible for a forecast
ALERT_DEVIATION_THRESHOLD = 3  # deviation from the prediction, in multiples of the test error, before an alert fires

# Public email and billing domains that do not identify a company. Used when no table provides them.
PUBLIC_DOMAINS = (
    "aol.com",
    "att.net",
    "bill.com",
    "comcast.net",
    "earthlink.net",
    "gmail.com",
    "hotmail.com",
    "icloud.com",
    "linkedin.com",
    "live.com",
    "mac.com",
    "me.com",
    "msn.com",
    "outlook.com",
    "sbcglobal.net",
    "verizon.net",
    "yahoo.com",
)

TRAIN_FRACTION = 0.67
SEED = 7
VERSION_FORMAT = "%m_%d_%Y"

WINDOW_KEY = ["company", "window_start", "window_end"]
HYPERPARAMETER_COLUMNS = ["look_back", "epochs", "batch_size"]
TRIAL_KEY = ["company", *HYPERPARAMETER_COLUMNS]
VERSIONED_TRIAL_KEY = ["model_version", *TRIAL_KEY]
SAMPLE_COUNT_COLUMNS = ["train_samples", "test_samples"]
SCORE_COLUMNS = ["train_rmse", "test_rmse"]
WEIGHT_COLUMNS = ["kernel", "bias", "dense_w", "dense_b"]


@dataclass(frozen=True)
class Calendar:
    """Trailing windows that end every `step_days` from `anchor` through `as_of`.

    A window starts `width_days` before its end and excludes both boundary dates,
    so the default quarter covers 90 days. Window 0 ends on the anchor date.
    """

    as_of: date
    anchor: date = date(2010, 9, 1)
    step_days: int = 7
    width_days: int = 91

    def __post_init__(self) -> None:
        if self.step_days < 1 or self.width_days < 1:
            raise ValueError("step_days and width_days must be positive")

    @property
    def window_count(self) -> int:
        return max(0, (self.as_of - self.anchor).days // self.step_days + 1)


@dataclass(frozen=True)
class SearchGrid:
    """The hyperparameter grid searched for each company."""

    look_backs: tuple[int, ...] = (5, 15, 25)
    epochs: tuple[int, ...] = (50, 100)
    batch_sizes: tuple[int, ...] = (10, 30, 50, 100)

    def __post_init__(self) -> None:
        for values in (self.look_backs, self.epochs, self.batch_sizes):
            if not values or min(values) < 1 or len(set(values)) < len(values):
                raise ValueError(
                    f"a grid axis needs distinct positive values, got {values}"
                )

    @property
    def combinations(self) -> list[tuple[int, int, int]]:
        return list(product(self.look_backs, self.epochs, self.batch_sizes))


DEFAULT_GRID = SearchGrid()


def format_model_version(run_date: date) -> str:
    """Format a run date as a model version (MM_DD_YYYY)."""
    return run_date.strftime(VERSION_FORMAT)
