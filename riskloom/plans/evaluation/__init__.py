"""Dataset splits and ranking metrics for applications."""
