"""Job settings and their defaults.

Settings are immutable. ``Settings.override`` returns a modified copy, so an experiment cannot leak
into the next run.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

from riskloom.schema import LABEL, SCORE, UNKNOWN

NUMERIC_STRATEGIES = ("median", "mean", "zero")
TEXT_STRATEGIES = ("constant", "mode")

# Early stopping metrics and their direction: 1 if higher is better, -1 if lower is better.
STOPPING_METRICS = {"average_precision": 1, "log_loss": -1}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class ColumnSettings:
    """Names of the label and model score columns in the tables."""

    label: str = LABEL
    score: str = SCORE

    def __post_init__(self) -> None:
        for name in ("label", "score"):
            object.__setattr__(self, name, getattr(self, name).lower())
        _require(self.label != self.score, "label and score must be different columns")

    @property
    def renamed(self) -> dict[str, str]:
        """Mapping from internal column names to configured names, for those that differ."""
        return {
            internal: configured
            for internal, configured in ((LABEL, self.label), (SCORE, self.score))
            if internal != configured
        }


@dataclass(frozen=True)
class CleaningSettings:
    """Imputation strategies for missing values, and the columns to drop."""

    numeric_strategy: str = "median"
    text_strategy: str = "constant"
    fill_text: str = UNKNOWN
    drop_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for strategy, choices in (
            (self.numeric_strategy, NUMERIC_STRATEGIES),
            (self.text_strategy, TEXT_STRATEGIES),
        ):
            _require(
                strategy in choices,
                f"unknown fill strategy {strategy!r}; choose from {', '.join(choices)}",
            )
        _require(
            not isinstance(self.drop_columns, str),
            "drop_columns must be a list of names",
        )
        object.__setattr__(
            self, "drop_columns", tuple(name.lower() for name in self.drop_columns)
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Flags that enable the optional feature groups. Amount and frequency features are always derived."""

    time: bool = True
    email: bool = True
    card: bool = True


@dataclass(frozen=True)
class SplitSettings:
    validation_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            0 < self.validation_share < 1, "validation_share must lie between 0 and 1"
        )


@dataclass(frozen=True)
class OversamplingSettings:
    """SMOTE settings. ``ratio`` is the target ratio of fraud to legitimate rows; 0 disables oversampling."""

    ratio: float = 0.1
    neighbors: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 <= self.ratio <= 1, "ratio must lie between 0 and 1")
        _require(self.neighbors >= 1, "neighbors must be at least 1")


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the gradient-boosted trees.

    ``min_leaf_weight`` is a sum of Hessians of the weighted loss, not a row count. ``l1`` and ``l2``
    regularise leaf values. ``subsample`` and ``colsample`` are the fractions of rows and features
    sampled per tree. Training stops early after ``patience`` trees with no improvement in ``stopping_metric``.
    """

    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    min_leaf_weight: float = 5.0
    fraud_weight: float = 10.0
    l1: float = 0.1
    l2: float = 1.0
    seed: int = 42
    patience: int = 30
    max_bins: int = 32
    stopping_metric: str = "average_precision"

    def __post_init__(self) -> None:
        for name in ("n_estimators", "max_depth", "patience", "fraud_weight"):
            _require(getattr(self, name) > 0, f"{name} must be positive")
        for name in ("learning_rate", "subsample", "colsample"):
            _require(
                0 < getattr(self, name) <= 1, f"{name} must be above 0 and at most 1"
            )
        for name in ("min_leaf_weight", "l1", "l2"):
            _require(getattr(self, name) >= 0, f"{name} must not be negative")
        _require(2 <= self.max_bins <= 2**15, "max_bins must lie between 2 and 32768")
        choices = ", ".join(STOPPING_METRICS)
        _require(
            self.stopping_metric in STOPPING_METRICS,
            f"unknown stopping_metric; choose from {choices}",
        )


@dataclass(frozen=True)
class DecisionSettings:
    """``threshold`` is the fraud score cutoff. ``min_gain`` is the average precision gain required to deploy."""

    threshold: float = 0.5
    min_gain: float = 0.005


@dataclass(frozen=True)
class DriftSettings:
    """Thresholds for column drift detection.

    Baselines with up to ``small_baseline`` values use a significance test. Larger ones use a distance
    metric, because any difference would be significant. A numeric column with more than
    ``max_categories`` distinct values is treated as continuous.
    """

    small_baseline: int = 1000
    max_categories: int = 5
    min_distance: float = 0.1
    significance: float = 0.05
    dataset_share: float = 0.5


@dataclass(frozen=True)
class Settings:
    columns: ColumnSettings = ColumnSettings()
    cleaning: CleaningSettings = CleaningSettings()
    features: FeatureSettings = FeatureSettings()
    split: SplitSettings = SplitSettings()
    oversampling: OversamplingSettings = OversamplingSettings()
    boosting: BoostingSettings = BoostingSettings()
    decision: DecisionSettings = DecisionSettings()
    drift: DriftSettings = DriftSettings()

    def override(self, **sections: Mapping[str, Any]) -> "Settings":
        """Return a copy with the given values overridden, e.g. ``override(boosting={"max_depth": 3})``."""
        updated_sections = {}
        for section, values in sections.items():
            _require(
                section in {field.name for field in fields(self)},
                f"unknown settings section {section!r}",
            )
            current = getattr(self, section)
            unknown_keys = sorted(
                set(values) - {field.name for field in fields(current)}
            )
            _require(
                not unknown_keys,
                f"unknown settings in {section}: {', '.join(unknown_keys)}",
            )
            updated_sections[section] = replace(current, **values)
        return replace(self, **updated_sections)

    def to_dict(self) -> dict[str, dict[str, Any]]:
        return asdict(self)

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        return cls().override(**tomllib.loads(text))
