"""Domain-agnostic DataFrame operators: aggregations, encoders, splits and metrics."""
