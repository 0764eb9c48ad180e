"""Hyperparameters of the boosted trees."""

from dataclasses import asdict, dataclass, replace

from riskloom.runtime.files import Location
from riskloom.sources.versions import VersionStore


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for a single model.

    ``rounds`` is an upper limit. With early stopping, a classifier stops after ``patience`` rounds
    without a better validation AUC and logs its AUCs every ``report_every`` rounds. A split must
    reduce its node's residual variance by at least ``min_split_gain``.
    """

    rounds: int
    learning_rate: float
    max_depth: int
    row_fraction: float
    feature_fraction: float
    min_leaf_rows: int = 40
    min_split_gain: float = 0.0
    patience: int = 200
    report_every: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rounds, self.patience, self.report_every) < 1:
            raise ValueError("rounds, patience and report_every must be at least 1")


@dataclass(frozen=True)
class Training:
    """The settings of every model that a run may fit."""

    classifier: Boosting
    imputer: Boosting

    def with_classifier(self, **overrides: float) -> "Training":
        """Return a copy with the given classifier hyperparameters overridden."""
        return replace(self, classifier=replace(self.classifier, **overrides))

    def limited_to(self, rounds: int) -> "Training":
        """Return a copy with classifier rounds set to ``rounds`` and imputer rounds capped at it."""
        imputer = replace(self.imputer, rounds=min(rounds, self.imputer.rounds))
        return replace(self.with_classifier(rounds=rounds), imputer=imputer)

    def save(self, target: Location) -> None:
        """Save the settings as a new version under ``target``."""
        with VersionStore(target).publish() as version:
            version.write_settings(asdict(self))

    @classmethod
    def load(cls, target: Location) -> "Training":
        """Load the latest settings version under ``target``."""
        config = VersionStore(target).current("training settings").settings()
        return cls(**{model: Boosting(**params) for model, params in config.items()})


# Tuned values for the default classifier and for the regressor that imputes missing scores. Spark
# grows trees level-wise, so the depths correspond to about 32 and 64 leaves.
FULL_TRAINING = Training(
    classifier=Boosting(
        rounds=10_000,
        learning_rate=0.02,
        max_depth=5,
        row_fraction=0.8715623,
        feature_fraction=0.9497036,
    ),
    imputer=Boosting(
        rounds=100,
        learning_rate=0.05,
        max_depth=6,
        row_fraction=0.6143,
        feature_fraction=0.6453,
        seed=3,
    ),
)
