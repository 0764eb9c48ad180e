"""Feature engineering and model validation for credit scoring, on Spark."""

__version__ = "0.1.0"
