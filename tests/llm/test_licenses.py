"""Test that licences match regardless of formatting, but not when their terms are modified."""

import textwrap
from pathlib import Path

import pytest

from riskloom.llm.license_texts import TEXTS
from riskloom.llm.licenses import scan_licenses
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support.comparison import assert_rows
from tests.support.plans import get_physical_plan

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
LONG_LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic-1.0-Perl": "Artistic",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2-only": "GFDL-1.2",
    "GFDL-1.3-only": "GFDL-1.3",
    "GPL-1.0-only": "GPL-1",
    "GPL-2.0-only": "GPL-2",
    "GPL-3.0-only": "GPL-3",
    "LGPL-2.0-only": "LGPL-2",
    "LGPL-2.1-only": "LGPL-2.1",
    "LGPL-3.0-only": "LGPL-3",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}

# The copyright holders are fictitious.
MIT_FILE = (
    "The MIT License (MIT)\r\n\r\nCopyright © 2020 A. Person\r\n"
    + textwrap.fill(
        TEXTS["MIT"]
        .replace('"', "“")
        .replace("sublicense", "Sub-Licence")
        .replace(" and ", " & "),
        50,
    )
)
BSD_COMMENT = textwrap.indent(
    "Copyright (c) 1999, Some Firm\nAll rights reserved.\n"
    + TEXTS["BSD-3-Clause"]
    .replace("1.", "(a)")
    .replace("2.", "*")
    .replace(" holder ", "\nowner "),
    "// ",
)


def test_full_text_match_ignores_formatting_but_not_modified_terms(frame):
    matching_texts = [MIT_FILE, BSD_COMMENT, *TEXTS.values()]
    non_matching_texts = [
        TEXTS["MIT"].replace("without restriction", "with restriction"),
        *EDGE_CASE_TEXTS,
    ]
    result_df = scan_licenses(
        frame(enumerate(matching_texts + non_matching_texts), DOCS_SCHEMA)
    )
    assert "BroadcastHashJoin" in get_physical_plan(result_df)
    expected = enumerate(
        ["MIT", "BSD-3-Clause", *TEXTS, *[None] * len(non_matching_texts)]
    )
    assert_rows(result_df.select("doc_id", "license_id"), expected)


@pytest.mark.skipif(not SYSTEM_LICENSES.is_dir(), reason="needs Debian's licence texts")
def test_long_licenses_are_matched_by_digest(frame):
    cases = []
    for license_id, file_name in LONG_LICENSE_FILES.items():
        text = (SYSTEM_LICENSES / file_name).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (text, license_id),
            (textwrap.indent(terms.upper(), "# "), license_id),
        ]
        cases += [(text.replace(" not ", " ", 1), None)]
    apache_paragraphs = (
        (SYSTEM_LICENSES / "Apache-2.0")
        .read_text()
        .partition("APPENDIX")[0]
        .split("\n\n")
    )
    for width in (40, 61, 5000):
        cases += [
            (
                "\n\n".join(
                    textwrap.fill(paragraph, width) for paragraph in apache_paragraphs
                ),
                "Apache-2.0",
            )
        ]
    result_df = scan_licenses(frame(enumerate(text for text, _ in cases), DOCS_SCHEMA))
    assert_rows(
        result_df.select("doc_id", "license_id"),
        enumerate(expected_id for _, expected_id in cases),
    )


def test_catalogue_accepts_reported_digest_instead_of_text(frame):
    report_df = scan_licenses(frame([(1, "Ours alone.")], DOCS_SCHEMA))
    catalogue = report_df.selectExpr(
        "'A' AS license_id", "string(NULL) AS text", "canonical_sha256"
    )
    result_df = scan_licenses(
        frame([(1, "OURS\nALONE"), (2, "Yours")], DOCS_SCHEMA), catalogue
    )
    assert_rows(result_df.select("doc_id", "license_id"), [(1, "A"), (2, None)])


def test_detects_headers_and_notices_inside_documents(frame):
    source_code = textwrap.indent(TEXTS["MPL-2.0"], "# ") + "\nprint(1)\n"
    article = f"{generate_text(0, 100_000)}\nLICENCED under CC BY-NC 4.0!\nNot released under MIT."
    rows = [
        (1, source_code, "own"),
        (None, article, "own"),
        (None, article, None),
        (2, None, "own"),
    ]
    result_df = scan_licenses(frame(rows, f"{DOCS_SCHEMA}, key string"))
    expected = [(1, 2, "paragraph", "MPL-2.0"), (None, 2, "line", "CC-BY-NC-4.0")]
    assert_rows(result_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_custom_catalogue_allows_duplicate_and_incomplete_entries(frame):
    entries = [
        ("B", "Ours alone."),
        ("A", "ours, alone"),
        ("C", "..."),
        (None, "x"),
        ("D", None),
    ]
    catalogue = frame(entries, "license_id string, text string")
    result_df = scan_licenses(
        frame([(1, "OURS\nALONE"), (2, ""), (3, "x")], DOCS_SCHEMA), catalogue
    )
    assert_rows(
        result_df.select("doc_id", "license_id"), [(1, "A"), (2, None), (3, None)]
    )
    assert scan_licenses(frame([], DOCS_SCHEMA), catalogue).count() == 0
