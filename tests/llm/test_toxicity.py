"""The classifier chain is accurate on held-out documents and feeds categories to later links."""

import random

import pytest

from riskloom.llm.toxicity import ClassifierChain
from riskloom.sources.tables import Tables
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, medium_dir
):
    tables = Tables(spark, medium_dir)
    docs = tables["documents"]
    labels = tables["labels"]
    chain = ClassifierChain.fit(docs, labels.where("doc_id % 5 != 0"), ["toxic"])
    scored = chain.score(docs.join(labels.where("doc_id % 5 = 0"), "doc_id"))
    predictions = scored.selectExpr("toxic", "int(toxic_probability > 0.5) AS flagged")
    flag_rates = dict(predictions.groupBy("toxic").avg("flagged").collect())
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01, flag_rates


def test_later_links_use_informative_categories_without_overfitting_noise(
    frame, folder
):
    # Synthetic data: insults use one of ten words, and the "noise" label is assigned at random.
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(600):
        insult = int(rng.random() < 0.3)
        noise = rng.randrange(2)
        docs.append(
            (doc_id, generate_text(doc_id, 40) + f" Grr{rng.randrange(10)}!" * insult)
        )
        labels.append((doc_id, noise, insult, noise if doc_id % 2 else insult))
    labels_df = frame(labels, "doc_id long, noise int, insult int, toxic int")
    chain = ClassifierChain.fit(
        frame(docs, DOCS_SCHEMA), labels_df, ["noise", "insult", "toxic"], folds=2
    )
    noise_weight, insult_weight = chain.links[-1].earlier_weights
    assert insult_weight > 0 and noise_weight < 0.5

    chain.save(folder / "chain.json")
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), "you GRR7", "you GRR7"]
    unseen_docs = frame(
        [(None, text, "own") for text in texts], f"{DOCS_SCHEMA}, margins string"
    )
    scored = ClassifierChain.load(folder / "chain.json").score(unseen_docs).collect()
    assert [row.text for row in scored if row.insult_probability > 0.5] == [
        "you GRR7"
    ] * 2
    assert all(
        0 <= row.toxic_probability <= 1 and row.margins == "own" for row in scored
    )


def test_links_with_fewer_than_two_classes_predict_smoothed_base_rate(frame):
    docs = frame([(1, "a"), (1, "b"), (2, None), (None, "c")], DOCS_SCHEMA)
    rows = [(1, 0, None), (1, 0, None), (2, 0, None), (None, 1, 1), (3, 1, 1)]
    chain = ClassifierChain.fit(
        docs, frame(rows, "doc_id long, a int, b int"), ["a", "b"]
    )
    assert chain.score(docs).first()[2:] == pytest.approx((0.5 / 3, 0.5))
    assert chain.score(frame([], DOCS_SCHEMA)).count() == 0
    assert ClassifierChain.fit(docs, frame([], "doc_id long, a int"), ["a"]).terms == []
