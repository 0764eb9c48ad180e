"""Find and remove byte spans that duplicate an earlier document.

A byte is repeated if a ``window``-byte substring of its text that contains it also occurs in a
document with a smaller id. Windows are matched against the original input, so the first occurrence
is always kept, as are repeats within one document. Rows that share an id are not deduplicated
against each other. A row with a null id is left unchanged and never counts as an earlier document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    length,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    unhex,
    when,
    zip_with,
)

from riskloom.llm.common.rows import (
    ROW,
    TEXT_HASH,
    doc_id,
    text_hash,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from riskloom.llm.common.tasks import materialize, materialize_and_clean_up
from riskloom.llm.repeats.doubling import find_duplicate_windows
from riskloom.llm.repeats.screening import find_candidate_windows
from riskloom.llm.repeats.segments import split_into_segments
from riskloom.operators.joins import Lookup, attach

WINDOW_BYTES = 50

_WINDOW_RANGE = range(8, 65_537)
_ROW_KEY = ["doc_id", TEXT_HASH]


def find_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Add the columns ``repeats`` (maximal spans of repeated bytes) and ``remaining`` (the rest).

    Each span has a ``start`` and an exclusive ``end``, as UTF-8 byte offsets into the text.
    """
    spans = zip_with(
        "starts", "ends", lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    remaining = _text_outside_spans(whole_characters=False).cast("binary")
    annotated = _with_spans(docs, window).withColumns(
        {"repeats": spans, "remaining": remaining}
    )
    return unwrap_row(annotated, "repeats", "remaining")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove characters containing a repeated byte from ``text``; drop rows that become empty."""
    annotated = _with_spans(docs, window).withColumn("touched", size("starts") > 0)
    text = when(col("touched"), _text_outside_spans(whole_characters=True)).otherwise(
        col("text")
    )
    return unwrap_row(
        annotated.withColumn("text", text).where("NOT touched OR text != ''"), "text"
    )


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    if window not in _WINDOW_RANGE:
        raise ValueError(
            f"a window has {_WINDOW_RANGE[0]} to {_WINDOW_RANGE[-1]} bytes"
        )
    docs_with_id = docs.where("doc_id IS NOT NULL").select(
        doc_id(), text_hash(), text_or_empty()
    )
    spans = materialize_and_clean_up(
        docs.sparkSession, lambda: _repeated_spans(docs_with_id, window)
    )
    rows = wrap_row(docs, doc_id=doc_id(), text_hash=text_hash())
    empty_array = array().cast("array<long>")
    span_cols = {name: coalesce(name, empty_array) for name in ("starts", "ends")}
    return rows.join(spans, _ROW_KEY, "left").withColumns(
        {**span_cols, "text": col(ROW)["text"]}
    )


def _repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    digest = unhex(sha2("content", 256)).alias("digest")
    occurrences = materialize(
        split_into_segments(docs, find_candidate_windows(docs, window), window)
    )
    segments = materialize(
        occurrences.groupBy("content")
        .agg(F.min("doc_id").alias("owner"), F.min("likeness").alias("likeness"))
        .orderBy("likeness", "owner")
        .select("content", "owner", monotonically_increasing_id().alias("segment"))
    )
    duplicates = materialize_and_clean_up(
        docs.sparkSession, lambda: find_duplicate_windows(segments, window)
    )
    segment_spans = segments.select("segment", "owner", digest).join(
        duplicates, "segment", "left"
    )
    occurrence_spans = attach(
        occurrences.select(
            *_ROW_KEY, "start", length("content").alias("length"), digest
        ),
        Lookup.compute(segment_spans.drop("segment"), ["digest"]),
    )
    # Every window of a segment occurs in its owner, so later documents drop the whole segment.
    spans = occurrence_spans.selectExpr(
        *_ROW_KEY,
        "start",
        "inline(if(doc_id > owner, array(struct(0L AS starts, bigint(length) AS ends)),"
        " arrays_zip(starts, ends)))",
    )
    agg_exprs = [
        f"sort_array(collect_list(start + {name})) AS {name}"
        for name in ("starts", "ends")
    ]
    return materialize(spans.groupBy(*_ROW_KEY).agg(*map(expr, agg_exprs))).selectExpr(
        *_ROW_KEY,
        "filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)) AS starts",
        "filter(ends, (stop, i) -> coalesce(stop < get(starts, i + 1), true)) AS ends",
    )


def _text_outside_spans(whole_characters: bool) -> Column:
    """Concatenate the parts of ``text`` that fall outside the spans."""

    def align_offset(offset: str, step: int) -> str:
        if not whole_characters:
            return offset
        is_continuation_byte = (
            "substring(bytes, int(place + 1), 1) BETWEEN X'80' AND X'BF'"
        )
        advance = f"(place, turn) -> if({is_continuation_byte}, place + {step}, place)"
        return f"aggregate(array(1, 2, 3), {offset}, {advance})"

    part_starts = (
        f"concat(array(0L), transform(ends, edge -> {align_offset('edge', 1)}))"
    )
    part_ends = f"concat(transform(starts, edge -> {align_offset('edge', -1)}), array(bigint(length(bytes))))"
    extract_part = (
        "(begin, stop) -> string(substring(bytes, int(begin + 1), int(stop - begin)))"
    )
    joined = f"concat_ws('', zip_with({part_starts}, {part_ends}, {extract_part}))"
    # Bind the text as a lambda argument so it is converted to bytes once, not once per span.
    return expr(f"transform(array(binary(coalesce(text, ''))), bytes -> {joined})[0]")
