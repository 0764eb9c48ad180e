"""Pages round-trip through WARC archives, and linked records are grouped into captures."""

import gzip
import io
from itertools import pairwise
from pathlib import Path

import pytest

from riskloom.llm.warc.archives import list_archives, read_records, write_archives
from riskloom.llm.warc.captures import assemble_captures, resolve_revisits
from riskloom.llm.warc.records import format_record, parse_records
from tests.llm.corpus import generate_text
from tests.support.comparison import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
LINKED_RECORDS_SCHEMA = (
    "record_type string, record_id string, concurrent_to array<string>"
)


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(frame, folder):
    # Synthetic pages: one payload mimics a WARC record and one URL mimics a WARC header.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    duplicate_html = "é" * 50
    rows = [
        (9, "u", duplicate_html),
        (3, "u", duplicate_html),
        (None, "u", duplicate_html),
        *[(4, None, None)] * 2,
    ]
    rows += [
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (7, "a\r\nWARC-Type: revisit", fake_record),
    ]
    rows += [(8, "u", "long " * 1_000_000)]
    pages = frame(
        [(*row, "own") for row in rows], f"{PAGES_SCHEMA}, digest string"
    ).coalesce(1)
    archives = write_archives(pages, folder, archive_bytes=2000)
    assert archives.count() == list_archives(folder).count() > 1

    captures = resolve_revisits(assemble_captures(read_records(list_archives(folder))))
    actual = captures.selectExpr(
        "bigint(metadata[0].fields['page-id'])",
        "string(coalesce(original.response, response).payload)",
        "bigint(original.metadata[0].fields['page-id'])",
        "response.record_type",
        "size(requests)",
    )
    revisits = {9: (3, "revisit"), None: (3, "revisit")}
    expected = {
        (n, html or "", *revisits.get(n, (None, "response")), 1) for n, _, html in rows
    }
    assert_rows(actual, expected)


def test_links_resolve_bidirectionally_through_requests_and_across_archives(folder):
    def make_record(record_type, record_id, *links):
        record = format_record(
            {"WARC-Type": record_type, "warc-record-id": record_id},
            generate_text(0, 5).encode(),
        )
        link_headers = "".join(
            f"WARC-Concurrent-To:\r\n {link}\r\n" for link in links
        ).encode()
        return record.replace(b"Content-Length", link_headers + b"Content-Length")

    entries_a = [("warcinfo", "i"), ("request", "q1", "r1"), ("request", "q2")]
    entries_a += [
        ("response", "r2", "q2"),
        ("metadata", "m2", "q2"),
        ("request", "lost", "absent"),
    ]
    entries_b = [
        ("response", "r1"),
        ("metadata", "m1", "r2", "r1"),
        ("metadata", "m0", "r1"),
    ]
    entries_b += [("revisit", "r3"), ("metadata", None, "r3"), entries_a[1]]
    Path(folder.path, "a.warc").write_bytes(
        b"".join(make_record(*entry) for entry in entries_a)
    )
    gzip_members = (gzip.compress(make_record(*entry)) for entry in entries_b)
    Path(folder.path, "b.warc.gz").write_bytes(b"".join(gzip_members))

    captures = assemble_captures(read_records(list_archives(folder)))
    actual = captures.select(
        "response.record_id", "requests.record_id", "metadata.record_id"
    )
    expected = [
        ("r1", ["q1"], ["m0", "m1"]),
        ("r2", ["q2"], ["m2"]),
        ("r3", [], [None]),
    ]
    assert_rows(actual, [*expected, (None, ["lost"], [])])


def test_dangling_link_does_not_stop_traversal(frame):
    rows = [
        ("response", "r", ["absent"]),
        ("request", "q", ["r"]),
        ("metadata", "m", ["q"]),
    ]
    captures = assemble_captures(frame(rows, LINKED_RECORDS_SCHEMA))
    actual = captures.select("capture_id", "requests.record_id", "metadata.record_id")
    assert_rows(actual, [("r", ["q"], ["m"])])


def test_groups_long_chains_and_orphaned_records_into_captures(frame):
    chain = [f"m{i}" for i in range(7)]
    rows = [
        ("metadata", record_id, [prev_id])
        for prev_id, record_id in pairwise(["r", *chain])
    ]
    rows += [("response", "r", None), ("request", "y", ["absent", None])]
    rows += [("metadata", "x", ["absent"]), ("request", "alone", [None])]
    captures = assemble_captures(frame(rows, LINKED_RECORDS_SCHEMA))
    actual = captures.select("capture_id", "requests.record_id", "metadata.record_id")
    assert_rows(
        actual, [("r", [], chain), ("x", ["y"], ["x"]), ("alone", ["alone"], [])]
    )


def test_oversized_capture_is_split_across_rows(frame):
    record_ids = [f"m{i}" for i in range(299)]
    rows = [("metadata", record_id, ["hub"], None) for record_id in record_ids]
    rows += [("response", "hub", [], None), ("revisit", "again", [], "hub")]
    captures = assemble_captures(
        frame(rows, f"{LINKED_RECORDS_SCHEMA}, refers_to string"), records_per_row=50
    )
    resolved = resolve_revisits(captures)
    parts = resolved.where("capture_id = 'hub'").orderBy("part").collect()
    assert [row.response is not None for row in parts] == [True, *[False] * 5]
    assert sorted(
        record.record_id for row in parts for record in row.metadata
    ) == sorted(record_ids)
    assert max(len(row.metadata) for row in parts) < 75
    revisits = resolved.where("capture_id = 'again'")
    assert_rows(revisits.select("part", "original.response.record_id"), [(0, "hub")])


@pytest.mark.parametrize(
    "damaged", [b"<html>", format_record({}, b"01234")[:-6], b"WARC/1.0\r\n"]
)
def test_rejects_corrupt_records(damaged):
    with pytest.raises(ValueError, match="expected a WARC record|cut short"):
        list(parse_records(io.BytesIO(damaged)))


def test_empty_input_produces_no_archives_or_captures(frame, folder):
    archives = write_archives(frame([], PAGES_SCHEMA), folder)
    assert archives.count() == assemble_captures(read_records(archives)).count() == 0
