"""Feature matrices for model training, built by joining feature groups."""
