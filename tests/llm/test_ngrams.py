"""The compressed, sharded trie matches a dictionary-based n-gram model, up to quantisation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.ngrams import elias_fano, vocabulary
from riskloom.llm.ngrams.model import NgramModel
from riskloom.llm.ngrams.trie import dequantise, quantise
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    split_words,
)
from tests.support.comparison import assert_rows

END = None
SMALL_INTS = st.integers(0, 60)


class ReferenceModel:
    def __init__(self, texts, order, discounts, round_fn=lambda value: value):
        self.order = order
        self.discounts = discounts
        self.rounded = round_fn
        self.after = defaultdict(Counter)
        for contexts, word in (event for text in texts for event in self.events(text)):
            for context in [(), *contexts]:
                self.after[context][word] += 1
        self.total = self.after[()].total() + 0.5 * (len(self.after[()]) + 1)

    def events(self, text):
        tokens = (END, *split_words(ascii_lower(text)), END)
        for pos in range(1, len(tokens)):
            lengths = range(1, min(pos + 1, self.order))
            yield [tokens[pos - length : pos] for length in lengths], tokens[pos]

    def chance(self, contexts, word):
        prob = (self.after[()][word] + 0.5) / self.total
        prob = self.rounded(prob) if word in self.after[()] else prob
        for context, discount in zip(contexts, self.discounts):
            if counts := self.after.get(context):
                discounted = (
                    self.rounded((counts[word] - discount) / counts.total())
                    if word in counts
                    else 0
                )
                prob = (
                    discounted
                    + self.rounded(discount * len(counts) / counts.total()) * prob
                )
        return prob

    def score(self, text):
        events = list(self.events(text))
        counts = [self.after[()][word] for _, word in events]
        unigram_score = sum(math.log10((count + 0.5) / self.total) for count in counts)
        score = sum(math.log10(self.chance(*event)) for event in events)
        return len(events), sum(map(bool, counts)), unigram_score, score


def one_byte(value):
    return float(dequantise(quantise(np.array(value))))


@given(st.lists(SMALL_INTS | st.integers(0, 2**45), min_size=1), st.lists(SMALL_INTS))
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values, targets = np.sort(values), np.array(
        [*values, *extra_targets, max(values) + 1]
    )
    encoded = elias_fano.EliasFano(np.frombuffer(elias_fano.encode(values), np.uint8))
    indexes, is_match = encoded.successor(targets)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert indexes.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_encoded_size_and_quantisation_error_are_bounded():
    values = np.arange(10_000) * 100
    assert 8 * len(elias_fano.encode(values)) < len(values) * (2 + math.log2(100))
    probs = np.logspace(-9, 0, 1000)
    assert dequantise(quantise(probs)) == pytest.approx(probs, rel=0.11)


@pytest.mark.parametrize(("order", "tokens_per_shard"), [(3, 300), (4, 10**6)])
def test_scores_match_reference_model_regardless_of_sharding(
    frame, folder, monkeypatch, order, tokens_per_shard
):
    monkeypatch.setattr(vocabulary, "_WORDS_PER_BUCKET", tokens_per_shard // 3)
    rng = random.Random(0)
    phrase_pools = (
        ["of the"] * 9 + generate_text(seed, 9, 60).split() for seed in range(90)
    )
    skewed = [" ".join(rng.choices(pool, k=40)) for pool in phrase_pools]
    train_texts = [*EDGE_CASE_TEXTS[:-1], *skewed[:70], skewed[0]]
    model = NgramModel.fit(
        frame(enumerate(train_texts), DOCS_SCHEMA), folder, order, tokens_per_shard
    )
    assert (len(model.borders) > 8) == (tokens_per_shard == 300)

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *skewed, generate_text(99, 5000, 90)]),
        (None, skewed[1]),
        (None, skewed[1]),
    ]
    reference = ReferenceModel(train_texts, order, model.discounts, one_byte)
    docs = frame([(*row, "own") for row in rows], f"{DOCS_SCHEMA}, block string")
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert_rows(NgramModel.load(folder).score(docs), expected)

    unquantised = ReferenceModel(train_texts, order, model.discounts)
    probs = (
        unquantised.chance([("the",), ("of", "the")], word)
        for word in [*unquantised.after[()], "new"]
    )
    assert sum(probs) == pytest.approx(1)


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(frame):
    model = NgramModel.fit(frame([], DOCS_SCHEMA))
    scores = model.score(frame([(1, "a b"), (2, None)], DOCS_SCHEMA))
    assert_rows(scores, [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)])
    assert model.score(frame([], DOCS_SCHEMA)).count() == 0
