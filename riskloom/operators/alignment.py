"""Align the schemas of the train and test sets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import quote
from riskloom.operators.columns import numeric_columns
from riskloom.operators.one_hot import Vocabulary, fit_vocabulary
from riskloom.runtime.concurrency import map_concurrently
from riskloom.runtime.local import local_frame

_REPORT_SCHEMA = (
    "column_name string, kind string, category string,"
    " in_train boolean, in_test boolean, kept boolean"
)


@dataclass(frozen=True)
class AlignmentResult:
    """Encoded DataFrames with aligned columns, and a report of the columns found in either."""

    train: DataFrame
    test: DataFrame
    report: DataFrame


def align_columns(
    train_df: DataFrame, test_df: DataFrame, label: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Select the common columns in ``train_df`` order. Only the train set keeps the label."""
    test_cols = set(test_df.columns) - {label}
    output_cols = [
        name for name in train_df.columns if name in test_cols or name == label
    ]
    return (
        train_df.selectExpr(*map(quote, output_cols)),
        test_df.selectExpr(*(quote(name) for name in output_cols if name != label)),
    )


def encode_and_align(
    train_df: DataFrame, test_df: DataFrame, label: str | None = None
) -> AlignmentResult:
    """One-hot encode the categories found in both DataFrames, then select the common columns."""
    spark = train_df.sparkSession
    train_vocab, test_vocab = map_concurrently(
        spark, fit_vocabulary, [train_df, test_df]
    )
    shared_vocab = train_vocab.shared_with(test_vocab)
    aligned_train, aligned_test = align_columns(
        shared_vocab.encode(train_df), shared_vocab.encode(test_df), label
    )

    train_cols = _encoded_column_names(train_df, train_vocab)
    test_cols = _encoded_column_names(test_df, test_vocab)
    output_cols = set(aligned_train.columns)
    report_rows = (
        (
            *source,
            source in train_cols,
            source in test_cols,
            train_cols.get(source) in output_cols,
        )
        for source in train_cols | test_cols
    )
    return AlignmentResult(
        aligned_train, aligned_test, local_frame(spark, report_rows, _REPORT_SCHEMA)
    )


def _encoded_column_names(
    df: DataFrame, vocabulary: Vocabulary
) -> dict[tuple[str, str, str | None], str]:
    """Map each (source column, kind, category) to its encoded column name."""
    encoded_names = {(name, "numeric", None): name for name in numeric_columns(df)}
    for level in vocabulary.levels:
        kind = "missing" if level.category is None else "value"
        encoded_names[level.column, kind, level.category] = level.name
    return encoded_names
