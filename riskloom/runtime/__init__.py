"""Cluster runtime utilities: shared storage, intermediate tables and concurrent job submission."""
