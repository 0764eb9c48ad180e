"""Group near-duplicate documents using SimHash fingerprints and pivot-based filtering.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances
to any pivot differ by at most ``d``. Pairs are pruned by their largest such difference, and the
remaining candidates are verified. To bound the bucket size a task handles, Spark first buckets
fingerprints by bit masks: a near-duplicate pair matches on at least one of any ``d + 1`` disjoint
masks.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.common.arrays import (
    offsets_to_run_ids,
    splitmix64_hash,
    sort_with_order,
)
from riskloom.llm.common.components import connected_components
from riskloom.llm.common.rows import (
    TEXT_HASH,
    ascii_lower,
    doc_id,
    select_rows_by_key,
    text_hash,
    text_or_empty,
)
from riskloom.llm.common.tasks import (
    Columns,
    map_slices,
    materialize,
    materialize_and_clean_up,
)
from riskloom.llm.common.texts import flatten
from riskloom.operators.joins import Lookup, attach

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# A bucket with more distinct fingerprints than this is split further; none are dropped.
MAX_BUCKET_SIZE = 1024
NUM_PIVOTS = 32

_PIVOT_BATCH_SIZE = 8
_WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_KEY = ["mask", "masked"]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each row's ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return concat_ws(
                " ", *(get(words, start + step) for step in range(shingle_words))
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(starts, lambda start: xxhash64(build_shingle(start)))
        return when(size(words) > 0, hashes)

    # Bind the words as a lambda argument so the text is split once regardless of plan rewrites.
    words = array(regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD), 0))
    hashed = docs.select(
        doc_id(), text_hash(), transform(words, hash_shingles)[0].alias("hashes")
    )
    schema = f"doc_id long, {TEXT_HASH} long, fingerprint long"
    return map_slices(hashed, _majority_vote_bits, schema, sized_by="hashes")


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Rows are connected if
    their fingerprints differ in at most ``max_distance`` bits. Texts without words have
    fingerprint 0 and are connected like any other. Duplicate rows are all returned. Rows with null
    ids are connected too, but ``component_id`` is null only if the component has no other id.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest id."""
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .select("first.*")
        .distinct()
    )
    return select_rows_by_key(docs, canonical_keys)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct fingerprints.

    The edges yield the same connected components as the full set of near-duplicate pairs. Each
    bucket emits at most one edge per member, regardless of how many of its pairs match.
    """
    if max_distance < 0 or cell_size < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 or more, and cell_size at least 2 to that power"
        )
    buckets = (
        _bucket_fingerprints(fingerprints, max_distance, cell_size)
        .groupBy(*_BUCKET_KEY)
        .agg(collect_list("fingerprint").alias("members"))
        .where(size("members") > 1)
        .select("members")
    )
    search = partial(_search_buckets, max_distance=max_distance)
    return map_slices(
        buckets, search, "left long, right long", "members", slice_bytes=1 << 20
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each row with ``first``, the key of its component's canonical row."""

    def label_rows() -> DataFrame:
        rows = materialize(compute_fingerprints(docs, shingle_words))
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", TEXT_HASH)
        nodes = materialize(
            rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(find_near_duplicate_edges(nodes, max_distance))
        nodes_with_root = materialize(
            nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
                "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
            )
        )
        canonical_keys = Lookup.compute(
            nodes_with_root.groupBy("root").agg(F.min("first").alias("first")), ["root"]
        )
        labels = attach(nodes_with_root.drop("first"), canonical_keys).drop("root")
        return attach(rows.drop(TEXT_HASH), Lookup.compute(labels, ["fingerprint"]))

    return materialize_and_clean_up(docs.sparkSession, label_rows)


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that every near-duplicate pair shares one.

    All fingerprints start in one bucket. An oversized bucket is split by dividing the bits in which
    its members differ into ``max_distance + 1`` masks and rebucketing each member once per mask.
    """
    masked = expr("fingerprint & mask")
    varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying")
    finer_masks = f"""
        transform(sequence(0, {max_distance}), part -> aggregate(
            filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1),
                   (bit, place) -> place % {max_distance + 1} = part),
            mask, (bits, bit) -> bits | shiftleft(1L, bit))) AS finer_masks
    """
    members = fingerprints.selectExpr("fingerprint", "0L AS mask")
    finalized = []
    while True:
        members = members.withColumn("masked", masked)
        sizes = members.groupBy(*_BUCKET_KEY).agg(
            count("*").alias("size"), varying_bits
        )
        splits = sizes.where(col("size") > cell_size).selectExpr(
            *_BUCKET_KEY, finer_masks
        )
        oversized = Lookup.compute(splits, _BUCKET_KEY)
        if oversized.table.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        joined = attach(members, oversized)
        finalized.append(joined.where("finer_masks IS NULL").drop("finer_masks"))
        members = materialize(
            joined.selectExpr("fingerprint", "explode(finer_masks) AS mask").distinct()
        )


def _majority_vote_bits(rows: pa.RecordBatch) -> Columns:
    hashes, offsets = flatten(rows["hashes"])
    hash_bytes = hashes.to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bins = offsets_to_run_ids(offsets) * 256
    bit_counts = [
        np.bincount(bins + column, minlength=256 * len(rows)).reshape(-1, 256)
        @ byte_to_bits
        for column in hash_bytes.T
    ]
    is_majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    fingerprints = (
        np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()
    )
    return {
        "doc_id": rows["doc_id"],
        TEXT_HASH: rows[TEXT_HASH],
        "fingerprint": fingerprints,
    }


def _search_buckets(cells: pa.RecordBatch, max_distance: int) -> Columns:
    """Find near-duplicate edges in a batch of buckets, sorting each by first-pivot distance."""
    members, offsets = flatten(cells["members"])
    hashes = members.to_numpy().view(np.uint64)
    pivots = splitmix64_hash(np.arange(1, NUM_PIVOTS + 1)).view(np.uint64)
    distances = np.bitwise_count(pivots[:, None] ^ hashes).astype(np.int8)
    sorted_keys, order = sort_with_order(
        offsets_to_run_ids(offsets) * 256 + distances[0]
    )
    hashes = hashes[order]
    distances = distances[:, order]
    band_ends = np.searchsorted(sorted_keys, sorted_keys + max_distance, "right")

    nodes = np.arange(len(hashes))
    parents, active, gap = nodes.copy(), nodes, 1
    while len(active := active[active + gap < band_ends[active]]):
        candidates = active
        for table in np.split(distances, NUM_PIVOTS // _PIVOT_BATCH_SIZE):
            candidates = candidates[
                np.abs(table[:, candidates] - table[:, candidates + gap]).max(axis=0)
                <= max_distance
            ]
        candidates = candidates[
            np.bitwise_count(hashes[candidates] ^ hashes[candidates + gap])
            <= max_distance
        ]
        _union_sets(parents, candidates, candidates + gap)
        gap += 1
    roots = _find_roots(parents, nodes)
    non_root = roots != nodes
    return {
        "left": hashes[non_root].view(np.int64),
        "right": hashes[roots[non_root]].view(np.int64),
    }


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], nodes):
        parents[nodes] = grandparents
        nodes = grandparents
    return nodes
