"""Detect licences by the digest of their canonical form.

Loosely following the SPDX matching guidelines, normalisation ignores case, whitespace, punctuation,
comment markers, list markers, copyright lines and spelling variants. Any other edit changes the
digest, so a modified licence never matches the original. Each paragraph and line is looked up in
addition to the full text, to detect headers and one-line notices.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)

from riskloom.llm.common.arrays import offsets_to_run_ids, run_offsets
from riskloom.llm.common.rows import doc_id, text_hash, text_or_empty
from riskloom.llm.common.tasks import Columns, map_slices
from riskloom.llm.common.texts import Texts, as_strings, byte_lookup_table, flatten
from riskloom.llm.license_texts import LONG_TEXT_DIGESTS, iter_license_texts
from riskloom.operators.joins import Lookup, attach
from riskloom.runtime.local import local_frame

# Equivalent spellings, as they appear after removing whitespace and all punctuation except "&".
SPELLING_EQUIVALENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LEADING_NON_ALNUM = r"^[^\pL\pN]*"
_COPYRIGHT_LINE = (
    rf"{_LEADING_NON_ALNUM}(copyright\s*:?\s*(\(c\)|©|\d|[<\[{{])|©|\(c\)\s*\d)"
)
_ITEM = r"(\d{1,2}|[a-z]|[ivx]{2,4})"
_LIST_MARKER = rf"{_LEADING_NON_ALNUM}{_ITEM}[.)]\s+(\S)"
# Rewrapping can move a marker such as "(ii)" to or from a line start, so strip it everywhere.
_INLINE_MARKER = rf"(^|\s)\({_ITEM}\)"
_NON_ASCII_SYMBOL = r"[^\x00-\x7F\pL\pN]"
_ALLOWED_ASCII = byte_lookup_table(f"{string.ascii_lowercase}{string.digits}&".encode())
_STRIPPED_ASCII = byte_lookup_table(bytes(range(128))) & ~_ALLOWED_ASCII


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue, which callers may extend.

    Each row has a ``license_id`` and either a ``text`` or its ``canonical_sha256``.
    """
    rows = [(license_id, text, None) for license_id, text in iter_license_texts()]
    rows += [(license_id, None, digest) for license_id, digest in LONG_TEXT_DIGESTS]
    return local_frame(
        spark, rows, "license_id string, text string, canonical_sha256 string"
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Find the known licence texts and notices in each document.

    ``license_id`` is the full-text match, or null, and ``canonical_sha256`` is the full-text digest.
    ``matches`` lists the ``line`` (1-based), ``scope`` and ``license_id`` of every matching part.
    Duplicate rows produce one result, and empty text never matches. If catalogue entries share a
    canonical form, the smallest identifier is used; null identifiers, texts and digests are ignored.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    keyed_docs = docs.select(
        struct(doc_id(), text_hash()).alias("key"), text_or_empty()
    )
    part_digests = _canonical_digests(keyed_docs, ["text", "paragraph", "line"])
    is_full_text = col("scope") == "text"
    is_match = col("license_id").isNotNull()
    matches = collect_set(when(is_match, struct("line", "scope", "license_id")))
    return (
        attach(part_digests, Lookup.compute(_catalogue_digests(catalogue), ["digest"]))
        .where(is_full_text | is_match)
        .groupBy("key")
        .agg(
            F.max(when(is_full_text, col("license_id"))).alias("license_id"),
            F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
            sort_array(matches).alias("matches"),
        )
        .select("key.doc_id", "license_id", "canonical_sha256", "matches")
    )


def _catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Map each catalogue ``digest``, precomputed or derived from text, to its ``license_id``."""
    entries = catalogue.selectExpr("license_id AS key", "text").dropna()
    digests = (
        _canonical_digests(entries, ["text"])
        .where("length > 0")
        .select("key", "digest")
    )
    if "canonical_sha256" in catalogue.columns:
        digests = digests.union(
            catalogue.select("license_id", "canonical_sha256").dropna()
        )
    return digests.groupBy("digest").agg(F.min("key").alias("license_id"))


def _canonical_digests(texts: DataFrame, scopes: list[str]) -> DataFrame:
    """Return the ``key``, ``digest`` and ``length`` of each normalised text part in ``scopes``."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, scope string, line long, form string"
    parts = map_slices(
        texts, partial(_canonical_parts, scopes=scopes), schema, sized_by="text"
    )
    digest_columns = {"digest": sha2("form", 256), "length": octet_length("form")}
    return parts.withColumns(digest_columns).drop("form")


def _canonical_parts(batch: pa.RecordBatch, scopes: list[str]) -> Columns:
    """Normalise lines once, then slice the parts for every scope from the same buffer."""
    lines, text_offsets = flatten(pc.split_pattern(pc.utf8_lower(batch["text"]), "\n"))
    normalised = _normalise_lines(lines)
    row_ids = offsets_to_run_ids(text_offsets)
    bounds = {
        "text": text_offsets,
        "paragraph": run_offsets(row_ids, normalised.lengths > 0),
        "line": np.arange(len(lines) + 1),
    }
    tables = []
    parent_lengths = np.full(len(lines), -1)
    for scope in scopes:
        parts = Texts(normalised.data, normalised.offsets[bounds[scope]])
        starts = bounds[scope][:-1]
        # Skip parts that span their entire parent, since they would only duplicate its match.
        mask = (parts.lengths != parent_lengths[starts]) & (
            (parts.lengths > 0) | (scope == "text")
        )
        parent_lengths = np.repeat(parts.lengths, np.diff(bounds[scope]))
        starts = starts[mask]
        columns = {
            "key": batch["key"].take(row_ids[starts]),
            "scope": pa.repeat(scope, len(starts)),
            "line": starts - text_offsets[row_ids[starts]] + 1,
            "form": _normalise_spelling(as_strings(parts.to_arrow().filter(mask))),
        }
        tables.append(pa.table(columns))
    table = pa.concat_tables(tables)
    return dict(zip(table.column_names, table.columns))


def _normalise_lines(lines: pa.Array) -> Texts:
    lines = pc.if_else(pc.match_substring_regex(lines, _COPYRIGHT_LINE), "", lines)
    lines = pc.replace_substring_regex(lines, _INLINE_MARKER, " ")
    lines = pc.replace_substring_regex(lines, _LIST_MARKER, r"\2")
    cleaned = Texts.of(pc.replace_substring_regex(lines, _NON_ASCII_SYMBOL, ""))
    return cleaned.without(_STRIPPED_ASCII[cleaned.data])


def _normalise_spelling(texts: pa.Array) -> pa.Array:
    has_variant = pc.match_substring_regex(texts, "|".join(SPELLING_EQUIVALENTS))
    normalised = texts.filter(has_variant)
    for variant, canonical in SPELLING_EQUIVALENTS.items():
        normalised = pc.replace_substring(normalised, variant, canonical)
    return pc.replace_with_mask(texts, has_variant, normalised)
