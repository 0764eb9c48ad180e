"""Group records into captures by following ``WARC-Concurrent-To`` links across archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from riskloom.llm.common.components import connected_components
from riskloom.llm.common.rows import ROW, wrap_row
from riskloom.llm.common.tasks import materialize
from riskloom.operators.joins import Lookup, attach, matching

RESPONSE_TYPES = ("response", "revisit", "resource")
# Captures with more records than this are split across multiple rows; no records are dropped.
RECORDS_PER_ROW = 1000

# Crawlers link a record to the response, or to a request that is linked to the response.
_MAX_PROPAGATION_HOPS = 2


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Return a row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``requests`` and ``metadata`` are arrays, and each nested record has all columns of ``records``.
    A capture is a response, revisit or resource plus the records transitively linked to it in
    either direction. A record within two hops of several responses is assigned to the nearest;
    for ties or more distant records, the smallest ID is used. Connected records with no response
    form a capture with a null ``response``. Records without an ID are keyed by a content hash.
    Records are deduplicated, and only ``warcinfo`` records are filtered out.

    ``part`` is 0 unless a capture has more than ``records_per_row`` records. Such captures are
    hash-partitioned into parts of roughly that size, with the response in part 0.
    """
    key = coalesce("record_id", sha2(to_json(struct("*")), 256))
    record_type = col(f"{ROW}.record_type")
    keyed_records = materialize(
        wrap_row(records, key=key).where(~record_type.eqNullSafe("warcinfo"))
    )
    is_response = coalesce(record_type.isin(*RESPONSE_TYPES), lit(False))
    is_request = record_type.eqNullSafe("request")

    assignments = _split_large_captures(
        _assign_capture_ids(keyed_records, is_response), records_per_row
    )
    return (
        keyed_records.dropDuplicates(["key"])
        .join(assignments, "key", "left")
        .fillna(0, ["part"])
        .groupBy(coalesce("capture_id", "key").alias("capture_id"), "part")
        .agg(
            first(when(is_response, col(ROW)), ignorenulls=True).alias("response"),
            _sorted_records(is_request).alias("requests"),
            _sorted_records(~is_request & ~is_response).alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the ``original`` capture for each revisit; null for non-revisits or if it is missing."""
    keyed_captures = materialize(captures).withColumn(
        "original_id", col("response.refers_to")
    )
    candidates = keyed_captures.where("part = 0").select(
        col("capture_id").alias("original_id"),
        struct(*captures.columns).alias("original"),
    )
    referenced_ids = Lookup.compute(
        keyed_captures.select("original_id").dropna().distinct(), ["original_id"]
    )
    originals = Lookup.compute(matching(candidates, referenced_ids), ["original_id"])
    return attach(keyed_captures, originals).drop("original_id")


def _assign_capture_ids(keyed_records: DataFrame, is_response: Column) -> DataFrame:
    """Assign a ``capture_id`` to every ``key`` that is a response or an endpoint of an edge."""
    references = keyed_records.select(
        "key", explode(f"{ROW}.concurrent_to").alias("other")
    ).dropna()
    # An ID that only appears as a link target may have no record, so it is not marked as seen.
    edges = references.selectExpr(
        "stack(2, key, other, true, other, key, false) AS (key, other, seen)"
    )
    response_keys = keyed_records.where(is_response).select("key").distinct()
    assignments = response_keys.selectExpr("key", "key AS capture_id", "true AS seen")
    record_count = keyed_records.count()
    for _ in range(_MAX_PROPAGATION_HOPS):
        frontier = _unassigned_links(edges, assignments).where("capture_id IS NOT NULL")
        assignments = materialize(assignments.unionByName(_min_capture_ids(frontier)))
        if assignments.where("seen").count() == record_count:
            return assignments.drop("seen")
    return assignments.drop("seen").unionByName(
        _assign_remaining_components(materialize(_unassigned_links(edges, assignments)))
    )


def _unassigned_links(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the edges of unassigned keys, with the neighbour's ``capture_id`` if it has one."""
    neighbours = assignments.selectExpr("key AS other", "capture_id")
    return edges.join(assignments.select("key"), "key", "left_anti").join(
        neighbours, "other", "left"
    )


def _min_capture_ids(edges: DataFrame) -> DataFrame:
    min_capture_id = F.min("capture_id").alias("capture_id")
    return edges.groupBy("key").agg(min_capture_id, bool_or("seen").alias("seen"))


def _assign_remaining_components(unassigned_edges: DataFrame) -> DataFrame:
    """Assign each remaining connected component to an adjacent capture, or else to a new one."""
    internal_edges = unassigned_edges.where("capture_id IS NULL").selectExpr(
        "key AS left", "other AS right"
    )
    roots = connected_components(internal_edges).withColumnRenamed("node", "key")
    keys_with_roots = _min_capture_ids(unassigned_edges).join(roots, "key", "left")
    components = materialize(
        keys_with_roots.withColumn("root", coalesce("root", "key"))
    )
    capture_id = expr(
        "coalesce(min(capture_id), min(if(seen, key, NULL))) AS capture_id"
    )
    capture_ids_by_root = Lookup.compute(
        components.groupBy("root").agg(capture_id), ["root"]
    )
    return attach(components.select("key", "root"), capture_ids_by_root).drop("root")


def _split_large_captures(assignments: DataFrame, records_per_row: int) -> DataFrame:
    """Assign a ``part`` to each key of an oversized capture, except the capture ID itself."""
    num_parts = ceil(count("*") / records_per_row).alias("parts")
    oversized_captures = (
        assignments.groupBy("capture_id").agg(num_parts).where("parts > 1")
    )
    return attach(
        assignments, Lookup.compute(oversized_captures, ["capture_id"])
    ).selectExpr(
        "key",
        "capture_id",
        "if(key != capture_id, pmod(xxhash64(key), parts), NULL) AS part",
    )


def _sorted_records(condition: Column) -> Column:
    entries = collect_list(when(condition, struct("key", ROW)))
    sorted_entries = array_sort(
        entries, lambda a, b: when(a.key < b.key, -1).otherwise(1)
    )
    return sorted_entries.getField(ROW)
