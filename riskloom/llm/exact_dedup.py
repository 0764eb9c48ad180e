"""Exact deduplication against a persistent index of text digests. Requires no Python workers.

Texts are duplicates if they are identical after lowercasing ASCII letters.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, sha2, struct, unhex

from riskloom.llm.common.rows import (
    TEXT_HASH,
    ascii_lower,
    doc_id,
    select_rows_by_key,
    text_hash,
    text_or_empty,
)
from riskloom.llm.common.tasks import materialize, materialize_and_clean_up
from riskloom.operators.joins import Lookup, attach
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import create_scratch_folder
from riskloom.sources.bucketing import read_bucketed, write_bucketed
from riskloom.sources.versions import Version, VersionStore

DIGEST = "digest"

_BUCKETS_FILE = "buckets"
_MERGED = "merged"


@dataclass(frozen=True)
class DigestIndex:
    """An index from each digest seen to its representative row, bucketed and sorted by digest.

    Each append writes a new segment that becomes visible only once complete. All segments use the
    same bucketing, so each batch is shuffled once and the index is never shuffled.
    """

    root: Location
    buckets: int

    @classmethod
    def open(cls, root: Location, buckets: int | None = None) -> "DigestIndex":
        """Open the index, or create it with ``buckets`` (default: one per shuffle partition)."""
        buckets_file = root / _BUCKETS_FILE
        if not buckets_file.exists():
            buckets_file.create(
                str(buckets or root.spark.conf.get("spark.sql.shuffle.partitions"))
            )
        return cls(root, int(buckets_file.read_text()))

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not indexed, via one sort-merge anti-join per segment."""
        for segment in self._segments():
            entries = entries.join(
                segment.select(DIGEST).hint("merge"), DIGEST, "left_anti"
            )
        return entries

    def append(self, digests: DataFrame) -> DataFrame:
        """Append and return unseen ``text_digests`` rows, keeping the largest id per digest."""
        max_row = F.max(struct("doc_id", TEXT_HASH)).alias("largest")
        entries = digests.groupBy(DIGEST).agg(max_row).select(DIGEST, "largest.*")
        return self._publish(self.unseen(entries))

    def entries(self) -> DataFrame:
        """Return all index entries. Requires at least one prior append."""
        return reduce(DataFrame.unionByName, self._segments())

    def merge_segments(self) -> None:
        """Compact all segments into one, so that later batches need only a single join."""
        self._publish(self.entries(), _MERGED)

    def _segments(self) -> list[DataFrame]:
        segments = []
        for version in VersionStore(self.root).newest_first():
            segments.append(self._read(version))
            if version.label == _MERGED:
                break
        return segments

    def _publish(self, entries: DataFrame, label: str = "") -> DataFrame:
        with VersionStore(self.root).publish(label) as version:
            version.write_schema(entries.schema)
            write_bucketed(entries, version.data, DIGEST, self.buckets)
        return self._read(version)

    def _read(self, version: Version) -> DataFrame:
        return read_bucketed(version.data, version.schema(), DIGEST, self.buckets)


def text_digests(docs: DataFrame) -> DataFrame:
    """Return each row's key columns and the SHA-256 ``digest`` of its normalised text."""
    digest = unhex(sha2(ascii_lower(text_or_empty()), 256))
    return docs.select(doc_id(), text_hash(), digest.alias(DIGEST))


def find_copies(
    docs: DataFrame, index: DigestIndex | None = None, batches: int = 2
) -> DataFrame:
    """Add ``docs`` to ``index`` (a new index by default) and flag which rows to keep.

    Returns ``doc_id``, ``keep_id`` (the representative row for the text), ``group_size`` (the
    number of rows in ``docs`` with that text), ``kept`` and ``text_sha256``. Already indexed rows
    are kept; for new texts the largest id is kept, with nulls ordered lowest. Identical rows get
    the same result. Rerunning on the same documents is idempotent.

    Rows are indexed in ``batches`` id ranges, in descending order, to bound the size of each sort.
    """

    def assign_representatives() -> DataFrame:
        digests = materialize(text_digests(docs))
        keep_ids = _append_to_index(digests, index, batches).selectExpr(
            DIGEST, "doc_id AS keep_id"
        )
        group_sizes = digests.groupBy(DIGEST).agg(count("*").alias("group_size"))
        return attach(
            digests, Lookup.compute(group_sizes.join(keep_ids, DIGEST), [DIGEST])
        )

    return materialize_and_clean_up(docs.sparkSession, assign_representatives).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex(DIGEST)).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, batches: int = 2
) -> DataFrame:
    """Return one copy of each row that ``find_copies`` keeps, with all its original columns."""

    def find_keys_to_keep() -> DataFrame:
        digests = materialize(text_digests(docs))
        entries = _append_to_index(digests, index, batches)
        return entries.join(
            digests.select(DIGEST).distinct(), DIGEST, "left_semi"
        ).drop(DIGEST)

    return select_rows_by_key(
        docs, materialize_and_clean_up(docs.sparkSession, find_keys_to_keep)
    )


def _append_to_index(
    digests: DataFrame, index: DigestIndex | None, batches: int
) -> DataFrame:
    """Append all digests and return the index's entries."""
    index = index or DigestIndex.open(
        create_scratch_folder(digests.sparkSession, "digests")
    )
    batch_col = _batch_number(digests, batches)
    for batch_number in range(batches):
        index.append(digests.where(batch_col == batch_number))
    return index.entries()


def _batch_number(digests: DataFrame, batches: int) -> Column:
    """Assign batches by id: 0 for the largest ids, ``batches - 1`` for the smallest and nulls."""
    if batches < 1:
        raise ValueError("batches must be at least 1")
    probabilities = [i / batches for i in range(1, batches)]
    quantiles = (
        digests.approxQuantile("doc_id", probabilities, 0.01) if probabilities else []
    )
    is_below = (
        coalesce(col("doc_id") < lit(q), lit(True)).cast("int") for q in quantiles
    )
    return sum(is_below, lit(0))
