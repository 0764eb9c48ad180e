"""A logistic regression classifier chain for multi-label toxicity classification.

Each classifier uses term features and the probabilities predicted by the preceding classifiers.
It is trained on out-of-fold probabilities to avoid label leakage. Terms are lowercased words plus
their prefixes and suffixes, which generalise to inflected forms.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sqrt,
    unwrap_udt,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from riskloom.functions.sql import quote
from riskloom.llm.common import arrays
from riskloom.llm.common.rows import (
    doc_id,
    text_hash,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from riskloom.llm.common.tasks import Columns, make_arrow_udf, materialize
from riskloom.llm.common.texts import dictionary_encode, split_words
from riskloom.runtime.concurrency import map_concurrently
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import scratch_scope

# Maximum number of labelled rows used for training, sampled by a hash of the document ID.
MAX_TRAINING_ROWS = 20_000
FOLDS = 3
TERMS_PER_CLASSIFIER = 300
AFFIX_LENGTHS = (3, 5)

_ELASTIC_NET_PARAMS = {
    "regParam": 0.002,
    "elasticNetParam": 0.8,
    "maxIter": 50,
    "tol": 1e-4,
}
_MIN_TERM_DOCUMENTS = 2
# Added to a text's word count, so that one word does not dominate a very short text.
_LENGTH_PRIOR = 50
_NO_FOLD = -1
_ROWS_PER_FIT_TASK = 10_000


@dataclass(frozen=True)
class CategoryClassifier:
    """A linear model for one category, using term features and earlier classifiers' outputs."""

    category: str
    intercept: float
    term_weights: Sequence[float]
    earlier_weights: Sequence[float]

    def probability(
        self, term_margin: Column, earlier_probs: Sequence[Column]
    ) -> Column:
        """Return the category probability from the weighted term sum and earlier probabilities."""
        inputs = zip(earlier_probs, self.earlier_weights, strict=True)
        margin = sum(
            (prob * weight for prob, weight in inputs), term_margin + self.intercept
        )
        return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class ClassifierChain:
    """Classifiers in prediction order (``links``) and their shared vocabulary (``terms``)."""

    terms: Sequence[str]
    links: Sequence[CategoryClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_rows: int = MAX_TRAINING_ROWS,
        folds: int = FOLDS,
    ) -> "ClassifierChain":
        """Fit the chain on ``labels``, which has a ``doc_id`` and a 0/1 column per category.

        A null label excludes the row from that category's classifier only, and duplicate labels
        resolve to their maximum. Rows with a null ID are ignored. Duplicate texts share a fold. A
        classifier trained on fewer than two classes predicts the smoothed class prior.
        """
        if folds < 2 or not categories:
            raise ValueError("a chain needs a category and at least two folds")
        spark = docs.sparkSession
        # The last classifier's output is not used as a feature, so it needs no out-of-fold models.
        holdout_folds = [[_NO_FOLD, *range(folds)]] * (len(categories) - 1) + [
            [_NO_FOLD]
        ]
        with scratch_scope():
            sample = _training_sample(docs, labels, categories, max_rows, folds)
            selected_terms = _select_top_terms(sample, holdout_folds)
            terms = sorted(set().union(*selected_terms.values()))
            train_df = materialize(
                sample.withColumn("vector", _feature_vectors(sample, terms)).drop(
                    "text"
                )
            )
            train_df, classifiers = (
                train_df.coalesce(1 + max_rows // _ROWS_PER_FIT_TASK),
                [],
            )
            for position, category in enumerate(categories):
                fit_fold = partial(
                    _fit_category_classifier,
                    train_df,
                    category,
                    position,
                    terms,
                    selected_terms,
                )
                classifier, *fold_classifiers = map_concurrently(
                    spark, fit_fold, holdout_folds[position]
                )
                classifiers.append(classifier)
                if fold_classifiers:
                    train_df = train_df.withColumn(
                        _chance(position),
                        _predict_out_of_fold(fold_classifiers, position),
                    )
        return cls(terms, classifiers)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full text, adding a ``{category}_probability`` column per classifier."""
        weights = np.array([classifier.term_weights for classifier in self.links])
        compute_margins = partial(_margins, terms=self.terms, weights=weights)
        margins_udf = make_arrow_udf(
            docs.sparkSession, compute_margins, "margins array<double>"
        )
        scored = wrap_row(docs, margins=margins_udf(text_or_empty())["margins"])
        output_cols = []
        for position, classifier in enumerate(self.links):
            earlier_probs = [col(quote(name)) for name in output_cols]
            output_cols.append(f"{classifier.category}_probability")
            prob = classifier.probability(col("margins")[position], earlier_probs)
            scored = scored.withColumn(output_cols[-1], prob)
        return unwrap_row(scored, *output_cols)

    def save(self, file: Location) -> None:
        """Write the chain to a new JSON file."""
        file.create(json.dumps(asdict(self)))

    @classmethod
    def load(cls, file: Location) -> "ClassifierChain":
        """Load a chain from a JSON file written by ``save``."""
        data = json.loads(file.read_text())
        return cls(
            data["terms"], [CategoryClassifier(**params) for params in data["links"]]
        )


def _label(place: int) -> str:
    return f"label_{place}"


def _chance(place: int) -> str:
    return f"chance_{place}"


def _training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    folds: int,
) -> DataFrame:
    label_aggs = [
        F.max((col(quote(name)).cast("double") > 0).cast("int")).alias(_label(position))
        for position, name in enumerate(categories)
    ]
    sampled_labels = (
        labels.groupBy(doc_id())
        .agg(*label_aggs)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select(doc_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        labelled_docs.groupBy(*sampled_labels.columns)
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod(text_hash(), folds).cast("int"))
    )


def _select_top_terms(
    sample: DataFrame, holdout_folds: Sequence[Sequence[int]]
) -> dict[tuple[int, int], list[str]]:
    """Select top terms per classifier and holdout fold by label correlation in the other folds."""
    fit_keys = [
        (position, fold)
        for position, folds in enumerate(holdout_folds)
        for fold in folds
    ]
    count_aggs = [
        expr(
            f"double(count_if(fold != {fold} AND {_label(position)} = {label})) AS n{label}_{fit_index}"
        )
        for fit_index, (position, fold) in enumerate(fit_keys)
        for label in (0, 1)
    ]
    distinct_terms_udf = make_arrow_udf(
        sample.sparkSession, _distinct_terms, "terms array<string>"
    )
    doc_terms = sample.withColumn("term", explode(distinct_terms_udf("text")["terms"]))
    term_counts = materialize(doc_terms.groupBy("term").agg(*count_aggs))
    totals = sample.agg(*count_aggs).first()

    def select_terms(fit_index: int) -> list[str]:
        neg_col, pos_col = (f"n{label}_{fit_index}" for label in (0, 1))
        scaled_covariance = (
            col(pos_col) * totals[neg_col] - col(neg_col) * totals[pos_col]
        )
        doc_freq = col(pos_col) + col(neg_col)
        correlation = scaled_covariance / sqrt(
            doc_freq * (totals[pos_col] + totals[neg_col] - doc_freq)
        )
        candidates = term_counts.where(
            (scaled_covariance > 0) & (doc_freq >= _MIN_TERM_DOCUMENTS)
        )
        return [
            row.term
            for row in candidates.orderBy(-correlation, "term").take(
                TERMS_PER_CLASSIFIER
            )
        ]

    return dict(
        zip(
            fit_keys,
            map_concurrently(sample.sparkSession, select_terms, range(len(fit_keys))),
        )
    )


def _fit_category_classifier(
    rows: DataFrame,
    category: str,
    place: int,
    terms: Sequence[str],
    chosen: dict[tuple[int, int], list[str]],
    fold: int,
) -> CategoryClassifier:
    label_col = _label(place)
    weights = np.zeros(len(terms))
    train_df = rows.where(f"fold != {fold} AND {label_col} IS NOT NULL")
    negatives, positives = train_df.agg(
        *(count_if(col(label_col) == n) for n in (0, 1))
    ).first()
    term_indices = [terms.index(term) for term in chosen[place, fold]]
    input_cols = [_chance(position) for position in range(place)]
    if not (negatives and positives and (term_indices or input_cols)):
        odds = (positives + 0.5) / (negatives + 0.5)
        return CategoryClassifier(
            category, float(np.log(odds)), weights.tolist(), [0.0] * place
        )
    if term_indices:
        slicer = VectorSlicer(inputCol="vector", outputCol="own", indices=term_indices)
        train_df = slicer.transform(train_df)
        input_cols = [*input_cols, "own"]
    train_df = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(labelCol=label_col, **_ELASTIC_NET_PARAMS).fit(train_df)
    earlier_weights, weights[term_indices] = np.split(
        model.coefficients.toArray(), [place]
    )
    return CategoryClassifier(
        category, model.intercept, weights.tolist(), earlier_weights.tolist()
    )


def _predict_out_of_fold(
    fold_classifiers: Sequence[CategoryClassifier], place: int
) -> Column:
    """Predict each row's probability with the classifier trained without that row's fold."""
    vector = unwrap_udt("vector")
    earlier_probs = [col(_chance(position)) for position in range(place)]

    def predict_probability(classifier: CategoryClassifier) -> Column:
        weights = from_json(lit(json.dumps(classifier.term_weights)), "array<double>")
        products = zip_with(
            vector["indices"], vector["values"], lambda i, x: weights[i] * x
        )
        return classifier.probability(
            aggregate(products, lit(0.0), lambda acc, x: acc + x), earlier_probs
        )

    return array(*map(predict_probability, fold_classifiers))[col("fold")]


def _feature_vectors(sample: DataFrame, terms: Sequence[str]) -> Column:
    def build_sparse_vectors(texts: pa.Array) -> Columns:
        offsets, term_indices, values = _term_values(texts, terms)
        fields = {
            "type": np.zeros(len(texts), np.int8),
            "size": np.full(len(texts), len(terms)),
            "indices": pa.LargeListArray.from_arrays(offsets, term_indices),
            "values": pa.LargeListArray.from_arrays(offsets, values),
        }
        return {
            "vector": pa.StructArray.from_arrays(list(fields.values()), list(fields))
        }

    schema = StructType().add("vector", VectorUDT())
    return make_arrow_udf(sample.sparkSession, build_sparse_vectors, schema)("text")[
        "vector"
    ]


def _margins(texts: pa.Array, terms: Sequence[str], weights: np.ndarray) -> Columns:
    offsets, term_indices, values = _term_values(texts, terms)
    margins = [
        arrays.run_sums(term_weights[term_indices] * values, offsets)
        for term_weights in weights
    ]
    return {"margins": np.column_stack(margins).tolist()}


def _distinct_terms(texts: pa.Array) -> Columns:
    row_ids, word_ids, _, variants = _word_counts(texts)
    vocabulary, term_ids = dictionary_encode(pa.concat_arrays(variants))
    term_ids = term_ids.reshape(len(variants), -1)[:, word_ids]
    packed_keys = arrays.sorted_union((row_ids << 32 | term_ids).ravel())
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return {
        "terms": pa.LargeListArray.from_arrays(
            offsets, vocabulary.take(packed_keys % 2**32)
        )
    }


def _term_values(texts: pa.Array, terms: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return the document-term matrix for ``terms`` in CSR form: offsets, indices and values.

    Each word contributes ``sqrt(count / smoothed text length)`` to each of its terms.
    """
    row_ids, word_ids, counts, variants = _word_counts(texts)
    lengths = np.bincount(row_ids, counts, len(texts)) + _LENGTH_PRIOR
    vocab_indices = pc.index_in(
        pa.concat_arrays(variants), pa.array(terms, pa.large_string())
    )
    term_ids = (
        vocab_indices.fill_null(-1).to_numpy().reshape(len(variants), -1)[:, word_ids]
    )
    variant_ids, matches = np.nonzero(term_ids >= 0)
    packed_keys, ranks = arrays.dense_ranks(
        row_ids[matches] << 32 | term_ids[variant_ids, matches]
    )
    values = np.bincount(ranks, np.sqrt(counts[matches] / lengths[row_ids[matches]]))
    return (
        np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1)),
        packed_keys % 2**32,
        values,
    )


def _word_counts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[pa.Array]]:
    """Count words per text, returning row IDs, word IDs, counts and the word and affix arrays."""
    tokens, offsets = split_words(texts)
    distinct_tokens, token_ids = dictionary_encode(tokens)
    words, token_to_word = dictionary_encode(
        pc.utf8_trim(pc.utf8_lower(distinct_tokens), string.punctuation)
    )
    packed_keys = np.sort(
        arrays.offsets_to_run_ids(offsets) << 32 | token_to_word[token_ids]
    )
    run_offsets = arrays.run_offsets(packed_keys)
    variants, dash, separator = [words], *(
        pa.scalar(literal, words.type) for literal in ("-", "")
    )
    for length in AFFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        suffixes = pc.utf8_slice_codeunits(words, -length)
        variants.append(pc.binary_join_element_wise(prefixes, dash, separator))
        variants.append(pc.binary_join_element_wise(dash, suffixes, separator))
    return (
        packed_keys[run_offsets[:-1]] >> 32,
        packed_keys[run_offsets[:-1]] % 2**32,
        np.diff(run_offsets),
        variants,
    )
