"""Gradient-boosted trees on Spark ML: fitting, early stopping, validation and imputation."""
