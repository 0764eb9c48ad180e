"""Structured Streaming jobs that keep the lender's tables, features and scores up to date.

No job uses a watermark, because credit history stays relevant however late it arrives. Each job
stores its checkpoint, state and output in one folder, and resumes with exactly-once semantics.
"""
