"""Rule-based quality filtering at the document and host level.

All documents from a host with a high failure rate are dropped. Each host's rate is shrunk towards
a beta prior fitted on all hosts, so a few bad pages do not get a small host filtered out.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    try_parse_url,
    when,
)

from riskloom.llm.common.arrays import dense_ranks, offsets_to_run_ids, run_sums
from riskloom.llm.common.rows import ROW, unwrap_row, text_or_empty, wrap_row
from riskloom.llm.common.tasks import Columns, make_arrow_udf, materialize
from riskloom.llm.common.texts import (
    Texts,
    byte_lookup_table,
    flatten,
    dictionary_encode,
    split_words,
)
from riskloom.operators.joins import Lookup, attach

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Each rule is a SQL predicate on the metrics that is true when a document fails.
BASE_RULES = {
    "short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
EXTENDED_RULES = {
    "symbols": "100 * n_symbols > 30 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
}

REPEAT_WINDOW_WORDS = 5

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
# Bounds on the prior's effective sample size, in documents. Without the upper bound, hosts
# with coincidentally similar rates would produce a prior that overwhelms any observed data.
_PRIOR_WEIGHT_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, with a ``mean`` and effective sample size ``weight``."""

    mean: float
    weight: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit the prior to the overdispersion of ``failures / documents`` by method of moments."""
        n_hosts, n_docs, n_failures, sum_sq_docs, weighted_sq_rates = (
            host_stats.selectExpr(
                "count(*)",
                "sum(documents)",
                "sum(failures)",
                "sum(pow(documents, 2))",
                "sum(pow(failures, 2) / documents)",
            ).first()
        )
        min_weight, max_weight = _PRIOR_WEIGHT_RANGE
        mean = n_failures / n_docs if n_hosts else 0.0
        if n_hosts < 2 or n_docs == n_hosts or mean in (0, 1):
            return cls(mean, min_weight)
        chi_square = (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_square - (n_hosts - 1)) / (
            n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
        )
        weight = 1 / correlation - 1 if correlation > 0 else max_weight
        return cls(mean, min(max(weight, min_weight), max_weight))

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.weight) / (documents + self.weight)


def url_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    *,
    carry: Sequence[str] | None = None,
    rules: Mapping[str, str] = EXTENDED_RULES,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the ``carry`` columns (all by default) with quality metrics and filter results.

    ``base_failed`` flags any ``BASE_RULES`` failure; ``failed_rules`` lists the failures from both
    ``BASE_RULES`` and ``rules``. A row is ``kept`` if it passes every rule and its smoothed
    ``host_failure_rate`` is at most ``max_host_failure_rate``. Null hosts skip the host check.
    Every row counts towards its host's rate, including duplicates. An empty text has all-zero
    metrics and fails the ``short`` rule.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics_udf = make_arrow_udf(docs.sparkSession, _compute_metrics, schema)
    host = col(host) if isinstance(host, str) else host
    wrapped_df = wrap_row(
        docs, host=host, measures=metrics_udf(text_or_empty())
    ).select(ROW, "host", "measures.*")
    if carry is not None:
        wrapped_df = wrapped_df.withColumn(
            ROW, struct(*(col(ROW)[name].alias(name) for name in carry))
        )
    metrics_df = materialize(wrapped_df).withColumns(
        {
            "base_failed": size(_failed_rule_names(BASE_RULES)) > 0,
            "failed_rules": _failed_rule_names({**BASE_RULES, **rules}),
        }
    )
    rates_df = host_failure_rates(metrics_df).select("host", "host_failure_rate")
    host_passes = coalesce(col("host_failure_rate") <= max_host_failure_rate, lit(True))
    evaluated_df = attach(metrics_df, Lookup.compute(rates_df, ["host"])).withColumn(
        "kept", (size("failed_rules") == 0) & host_passes
    )
    return unwrap_row(
        evaluated_df,
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "failed_rules",
        "host_failure_rate",
    )


def filter_by_quality(docs: DataFrame, host: Column | str = "source") -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    host = col(host) if isinstance(host, str) else host
    evaluated_df = evaluate_quality(
        wrap_row(docs, text=col("text"), host=host), "host", carry=[ROW]
    )
    return unwrap_row(evaluated_df.where("kept"))


def host_failure_rates(metrics_df: DataFrame) -> DataFrame:
    """Compute the document count, failure count and smoothed failure rate for each ``host``."""
    failures = count_if(size("failed_rules") > 0).alias("failures")
    host_stats = materialize(
        metrics_df.where("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("documents"), failures)
    )
    rate = BetaPrior.fit(host_stats).shrink(col("failures"), col("documents"))
    return host_stats.withColumn("host_failure_rate", rate)


def _failed_rule_names(rules: Mapping[str, str]) -> Column:
    return array_compact(array(*(when(expr(sql), name) for name, sql in rules.items())))


def _compute_metrics(texts: pa.Array) -> Columns:
    words, offsets = split_words(texts)
    distinct, word_ids = dictionary_encode(words)
    word_bytes = Texts.of(distinct)
    n_lines, n_dup_lines = _count_lines(texts)
    return {
        "n_words": np.diff(offsets),
        "word_chars": run_sums(pc.utf8_length(distinct).to_numpy()[word_ids], offsets),
        "n_symbols": run_sums(
            word_bytes.count(_SYMBOLS[word_bytes.data])[word_ids], offsets
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": run_sums(_repeated_window_mask(word_ids, offsets), offsets),
        "n_lines": n_lines,
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines, offsets = flatten(pc.split_pattern(texts, "\n"))
    non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    distinct, line_ids = dictionary_encode(lines)
    doc_line_keys, _ = dense_ranks(
        (offsets_to_run_ids(offsets) * len(distinct) + line_ids)[non_blank]
    )
    counts = run_sums(non_blank, offsets)
    return counts, counts - np.bincount(
        doc_line_keys // len(distinct), minlength=len(texts)
    )


def _repeated_window_mask(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same document.

    Windows are extended one word at a time and pruned once they are unique in their document.
    """
    doc_indexes = offsets_to_run_ids(offsets)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW_WORDS <= offsets[doc_indexes + 1]
    )
    group_ids = doc_indexes[starts]
    vocab_size = word_ids.max(initial=0) + 1
    for step in range(REPEAT_WINDOW_WORDS):
        _, group_ids = dense_ranks(group_ids * vocab_size + word_ids[starts + step])
        repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[repeated]
        group_ids = group_ids[repeated]
    mask = np.zeros(len(word_ids), bool)
    for step in range(REPEAT_WINDOW_WORDS):
        mask[starts + step] = True
    return mask
