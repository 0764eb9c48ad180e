"""Features derived from the application tables."""
