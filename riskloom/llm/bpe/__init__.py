"""Byte-level BPE: exact encoding with prefix tables, decoding, and incremental re-encoding."""
