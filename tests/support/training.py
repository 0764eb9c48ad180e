"""Training config with few boosting rounds to keep the tests fast."""

from dataclasses import replace

from riskloom.models.settings import FULL_TRAINING, Training

FAST_TRAINING_CONFIG = Training(
    replace(FULL_TRAINING.classifier, rounds=8),
    replace(FULL_TRAINING.imputer, rounds=2),
)
