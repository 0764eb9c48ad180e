"""Prepare text corpora for training language models.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a string
``text``. Null text is treated as empty, empty input produces empty output, and an output column
replaces an input column of the same name.
"""
