"""Data ingestion and storage: tables, CSV files, checkpoints and feature stores."""
