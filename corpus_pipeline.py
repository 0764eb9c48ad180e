"""Filter, deduplicate and pack raw documents into training sequences in five stages.

Each stage reduces the work for the next, reads full texts of any length and returns no rows for
empty input. All but the last preserve the input columns, including extra columns of any name.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from riskloom.llm import packing
from riskloom.llm.common.tasks import materialize_and_clean_up
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.quality import filter_by_quality
from riskloom.llm.queries import TOKENIZER_FILE, tokenizer_file
from riskloom.llm.repeats.removal import remove_repeated_spans
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.sources.tables import Tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source whose documents mostly fail.

    Null and empty texts are dropped as too short. Rows with a null source are evaluated on text
    alone. IDs are ignored, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, host="source")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest ID.

    Null text is treated as empty, and non-null IDs take precedence over null IDs. Duplicate rows
    are reduced to one.
    """
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Texts with no words, including nulls, are near-duplicates of each other. Null IDs rank last,
    ties on ID are broken by a hash of the text, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that occur in an earlier document and drop documents with no text left.

    ``n_chars`` is recomputed. Null and empty texts, and rows with a null ID, pass through.
    Rows that share an ID are not deduplicated against each other.
    """
    return remove_repeated_spans(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and split documents, then assign each piece and its token IDs to a sequence.

    Null or empty text encodes to just the end token. Duplicate rows and null IDs are packed
    normally. ``doc_id`` is the only input column retained.
    """
    pieces = packing.tokenize_and_split(docs, tokenizer_file(spark, TOKENIZER_FILE))
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")), packing.estimate_shard_count(docs)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = Tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds the table of documents")
    parser.add_argument("output", help="the new Parquet folder for the sequences")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, options.data_dir)).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
