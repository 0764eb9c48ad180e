from math import inf

import pytest

from riskloom.sources.csv_lines import (
    RecordLayout,
    infer_schemas,
    ingest,
    parse_records,
    read_lines,
)
from tests.support.comparison import assert_rows
from tests.support.plans import configured

LAYOUT = RecordLayout(
    "id bigint, note string, days int, amount double", required=["id"]
)
LINES_DDL = "line_id bigint, file_id bigint, line_text string"

# Synthetic test data, including the malformed lines.
VALID_LINES = {
    "1,plain,-5,5.": (1, "plain", -5, 5.0),
    '+2,"a,""b""",007,.5e+2': (2, 'a,"b"', 7, 50.0),
    '"3", NA,"",-inf': (3, " NA", None, -inf),
    '4,"NULL",nan,N/A': (4, None, None, None),
    '5,"' + 'x""' * 20_000 + '",2147483647,1e999': (5, 'x"' * 20_000, 2**31 - 1, inf),
}
MALFORMED_LINES = {
    "1,short,2": "shape",
    "1,long,2,3,": "shape",
    '1,"unclosed,2,3': "shape",
    '1,in"side,2,3': "shape",
    '1,"a"b,2,3': "shape",
    " ": "shape",
    "1,x,2147483648,3": "type",
    "1,x,2.0,3": "type",
    "1,x, 2,3": "type",
    "1,x,٢,3": "type",
    "1,x,2,+inf": "type",
    "1,x,2,3d": "type",
    "1,x,2,3\n": "type",
    ",x,two,3": "type",
    "NA,x,2,3": "id",
}


def test_each_line_is_parsed_independently(frame):
    lines = ["id,note,days,amount", "", *VALID_LINES, *MALFORMED_LINES]
    parsed_df = parse_records(
        frame([(i, 1, line) for i, line in enumerate(lines)], LINES_DDL), LAYOUT
    )
    assert_rows(
        parsed_df.select("line_text", "reason", "id", "note", "days", "amount"),
        [(line, None, *values) for line, values in VALID_LINES.items()]
        + [
            (line, reason, None, None, None, None)
            for line, reason in MALFORMED_LINES.items()
        ],
    )


def test_ingest_loads_valid_records_and_quarantines_malformed_lines(
    spark, folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(
        b'id,note,days,amount\r\n1,"open,2,3\r\n2,ok,3,4\r\n'
    )
    (input_dir / "b.csv").write_bytes(b"id,note,days,amount\n\n2,ok,3,4\n")
    ingested = ingest(read_lines(spark, str(input_dir)), LAYOUT, folder / "out")
    assert_rows(
        ingested.records.select("id", "note", "days", "amount"), [(2, "ok", 3, 4.0)] * 2
    )
    (quarantined_row,) = ingested.quarantine.collect()
    assert (quarantined_row.line_text, quarantined_row.reason) == (
        '1,"open,2,3',
        "shape",
    )
    assert quarantined_row.file_path.endswith("a.csv")


@pytest.mark.parametrize("split_bytes", ["2048", "128m"])
def test_line_numbering_is_independent_of_partitioning(spark, tmp_path, split_bytes):
    line_numbers = []
    for file_index in range(20):
        line_numbers += (
            file_line_numbers := range(1, 3000 if file_index == 7 else file_index + 2)
        )
        (tmp_path / f"{file_index:02d}.csv").write_text(
            "\n".join(map(str, file_line_numbers))
        )
    with configured(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        lines_df = read_lines(spark, str(tmp_path)).select(
            "line_id", "line_no", "line_text"
        )
    assert_rows(
        lines_df,
        [(line_id, n, str(n)) for line_id, n in enumerate(line_numbers, start=1)],
    )


def test_schema_is_inferred_per_file_from_well_formed_records(frame):
    files = {
        1: ["a,b,c,d", '1,1,1,"NA"', "-2,,x,", "broken,line", "", f"3,{2**63},1,null"],
        2: ["only, header"],
    }
    rows = [
        (10 * file_id + i, file_id, line)
        for file_id in files
        for i, line in enumerate(files[file_id])
    ]
    assert_rows(
        infer_schemas(frame(reversed(rows), LINES_DDL)),
        [
            (1, 1, "a", "bigint", 3, 0),
            (1, 2, "b", "double", 3, 1),
            (1, 3, "c", "string", 3, 0),
            (1, 4, "d", "double", 3, 3),
            (2, 1, "only", "double", 0, 0),
            (2, 2, " header", "double", 0, 0),
        ],
    )
