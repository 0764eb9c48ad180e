"""Queries that run each corpus operator on a data directory, with large outputs hashed."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, crc32, expr, lit, lower, lpad, sha2

from riskloom.llm import exact_dedup, licenses, packing, quality, simhash
from riskloom.llm.bpe import codec
from riskloom.llm.ngrams.model import NgramModel
from riskloom.llm.repeats.removal import find_repeats
from riskloom.llm.toxicity import ClassifierChain
from riskloom.llm.warc import archives, captures
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import resolve_work_folder
from riskloom.sources.tables import Tables

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> Location:
    """Return a vocabulary file's location in ``folder`` (default: the local ``TOKENIZER_DIR``)."""
    return (
        Location(
            spark, folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        )
        / name
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    encoding = codec.Encoding.read(tokenizer_file(spark, RANKS_FILE, tokenizer_dir))
    return codec.round_trip(_read_documents(spark, data_dir), encoding).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files in ``archives``, read them back and return one row per capture."""
    archive_dir = resolve_work_folder(spark, work_dir) / "archives"
    warc_files = archives.write_archives(Tables(spark, data_dir)["pages"], archive_dir)
    captures_df = captures.assemble_captures(
        archives.read_records(warc_files).drop("payload")
    )
    page_id = f"fields['{archives.PAGE_ID_FIELD}']"
    return captures.resolve_revisits(captures_df).selectExpr(
        f"bigint(metadata[0].{page_id}) AS page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "coalesce(original.response, response).payload_sha256 AS payload_digest",
        "response.record_type",
        f"bigint(original.metadata[0].{page_id}) AS refers_to",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_copies(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's junk probability, then its toxicity from that and its words."""
    docs = _read_documents(spark, data_dir)
    labels = Tables(spark, data_dir)["labels"].selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    scored = ClassifierChain.fit(docs, labels, ["junk", "toxic"]).score(docs)
    return scored.selectExpr(
        "doc_id",
        "toxic_probability > 0.5 AS toxic",
        "toxic_probability",
        "junk_probability",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on an 80% split."""
    docs = _read_documents(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 5 <=> 1")
    model = NgramModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return quality.evaluate_quality(
        _read_documents(spark, data_dir), carry=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier document and hash the remainder."""
    return find_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(repeats)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    docs = _read_documents(spark, data_dir)
    chunks = packing.tokenize_and_split(
        docs, tokenizer_file(spark, TOKENIZER_FILE, tokenizer_dir)
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_sequences(checksummed, packing.estimate_shard_count(docs))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match, if any, and all paragraph or line matches."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "canonical_sha256",
        "license_id",
        "bigint(size(matches)) AS n_matches",
        "array_join(array_sort(array_distinct(matches.license_id)), ',') AS stated_licenses",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return exact_dedup.find_copies(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["documents"]
