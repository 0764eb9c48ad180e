"""Quality metrics match a reference, and hosts are filtered by their smoothed failure rates."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.llm.quality import (
    BetaPrior,
    filter_by_quality,
    evaluate_quality,
    url_host,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, split_words
from tests.support.comparison import assert_rows

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def reference_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    covered = {start + offset for start in repeat_starts for offset in range(5)}
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
        len(lines),
        len(words) < 10 or 100 * len(covered) > 20 * len(words),
    )


def test_quality_metrics_match_reference(frame):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "é# ", "\n", "\r\n", " \n"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(0, 100_000, vocabulary=15)]
    docs = frame(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    actual = evaluate_quality(docs, carry=["doc_id"]).drop("kept", "failed_rules")
    expected = [
        (doc_id, *reference_measures(text), None) for doc_id, text in enumerate(texts)
    ]
    assert_rows(actual, expected)


def test_drops_clean_pages_only_from_large_low_quality_hosts(frame):
    def make_pages(host, n_clean, n_junk):
        return [(None, generate_text(seed, 30), host) for seed in range(n_clean)] + [
            (1, "x", host)
        ] * n_junk

    rows = [row for i in range(30) for row in make_pages(f"good{i}", 18, i % 4)]
    rows += (
        make_pages("farm", 10, 30) + make_pages("small", 1, 2) + make_pages(None, 1, 20)
    )
    counts_by_host = dict(
        filter_by_quality(frame(rows, DOCS_WITH_SOURCE_SCHEMA))
        .groupBy("source")
        .count()
        .collect()
    )
    assert counts_by_host == {f"good{i}": 18 for i in range(30)} | {"small": 1, None: 1}


def test_prior_fit_recovers_beta_parameters(frame):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = frame(
        zip(sizes.tolist(), failures.tolist()), "documents long, failures long"
    )
    prior = BetaPrior.fit(hosts)
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.1)


def test_filter_preserves_conflicting_columns_and_drops_symbol_heavy_text(frame):
    schema = (
        f"{DOCS_WITH_SOURCE_SCHEMA}, kept string, host int, row int, n_words string"
    )
    clean_row = (1, generate_text(0, 20), "a", "mine", 1, 2, "mine")
    symbol_heavy_row = (
        2,
        generate_text(1, 20).replace(" ", " | "),
        "b",
        "mine",
        1,
        2,
        "mine",
    )
    assert_rows(
        filter_by_quality(frame([clean_row, clean_row, symbol_heavy_row], schema)),
        [clean_row, clean_row],
    )


def test_empty_input_returns_no_rows(frame):
    assert evaluate_quality(frame([], DOCS_WITH_SOURCE_SCHEMA)).count() == 0


def test_extracts_host_from_url(frame):
    urls = frame([("https://WWW.Example.org/a",), ("no url",), (None,)], "url string")
    assert_rows(urls.select(url_host(col("url"))), [("example.org",), (None,), (None,)])
