"""Categorical, group and target encoding jobs."""
