import csv
from math import inf

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from riskloom.sources.tables import Tables, read_csv
from tests.support.comparison import assert_rows
from tests.support.plans import configured

# Synthetic test data: characters that CSV readers and writers treat specially.
ADVERSARIAL_TEXT = st.none() | st.text(alphabet=',"\\\n\r\t #\0\ufeffaé', max_size=6)
ROWS = st.tuples(
    ADVERSARIAL_TEXT, st.none() | st.floats(allow_nan=False), ADVERSARIAL_TEXT
)


def test_csv_schema_is_applied_by_name_and_extra_columns_are_inferred(spark, tmp_path):
    (tmp_path / "POS_Loans.csv").write_text(
        'NOTE,ID,AMOUNT,WHOLE,GAPPY,MIXED\n"a,\nb",1,inf,5,,1\nNA,2,N/A,-6,7,x\n'
    )
    schemas = {"pos_loans": "id int, amount double, note string"}
    loans_df = Tables(spark, str(tmp_path), schemas)["pos_loans"]
    assert dict(loans_df.dtypes) == {
        "note": "string",
        "id": "int",
        "amount": "double",
        "whole": "bigint",
        "gappy": "double",
        "mixed": "string",
    }
    assert_rows(
        loans_df, [("a,\nb", 1, inf, 5, None, "1"), (None, 2, None, -6, 7.0, "x")]
    )


def test_numeric_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "loans.csv").write_text("\n".join(["id", *map(str, range(2000))]))
    with configured(spark, "spark.sql.files.maxPartitionBytes", "2048"):
        loans_df = read_csv(spark, str(tmp_path), "id int")
        assert loans_df.rdd.getNumPartitions() > 1
        assert_rows(loans_df, zip(range(2000)))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "breaks", [[], ["a\nb", '"\n\n1,"', "\r", "x\r\ny", "id,note\n" * 900]]
)
def test_large_file_with_strings_is_split_across_partitions(
    spark, tmp_path, ending, breaks
):
    # Synthetic test data: field values that resemble CSV syntax.
    notes = ["plain", 'say "hi"', "a,b", " é ", "\\", '"', "#", *breaks]
    rows = [(i, notes[i % len(notes)] if i < 60 else "x") for i in range(2000)]
    with (tmp_path / "notes.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("id", "note"), *rows, (), rows[0]]
        )
    with configured(spark, "spark.sql.files.maxPartitionBytes", "2048"):
        notes_df = read_csv(spark, str(tmp_path), "id int, note string")
        assert max(notes_df.rdd.glom().map(len).collect()) < len(rows) / 4
        assert sorted(notes_df.collect()) == sorted([*rows, rows[0]])


@pytest.mark.parametrize(
    "line", ['7,5" nail', '7,5"x6"', '7,"open', " ", "7", "7,a,b", "7,a\rb"]
)
def test_malformed_lines_parse_identically_when_file_is_split(spark, tmp_path, line):
    # Synthetic test data: one malformed line among valid lines.
    valid_lines = [f"{i},x" for i in range(500)]
    (tmp_path / "notes.csv").write_text(
        "\n".join(["id,note", *valid_lines, line, *valid_lines]), newline=""
    )
    unsplit_rows = read_csv(spark, str(tmp_path), "id string, note string").collect()
    with configured(spark, "spark.sql.files.maxPartitionBytes", "2048"):
        assert_rows(
            read_csv(spark, str(tmp_path), "id string, note string"), unsplit_rows
        )


def test_null_markers_for_string_columns_are_configurable(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\nNA,NA\n2,""\n3,\n4,?\n')
    notes_df = read_csv(spark, str(tmp_path), "id int, note string", missing_text=["?"])
    assert_rows(notes_df, [(None, "NA"), (2, ""), (3, None), (4, None)])


def test_max_rows_parses_only_first_records_and_materialises_them(spark, tmp_path):
    (tmp_path / "loans.csv").write_text("id\n9\n8\nnever read\n")
    loans_df = Tables(spark, str(tmp_path), {"loans": "id int"}, max_rows=2)["loans"]
    assert_rows(loans_df, [(9,), (8,)])
    assert all(file.endswith(".parquet") for file in loans_df.inputFiles())


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "loans.csv").write_text("id\nseven\n")
    with pytest.raises(Exception, match="id is not a valid int: seven"):
        read_csv(spark, str(tmp_path), "id int").collect()


def test_tables_apply_row_limit_and_raise_on_missing_table(spark, tiny_dir):
    assert Tables(spark, tiny_dir, max_rows=5)["bureau"].count() == 5
    with pytest.raises(FileNotFoundError, match="no absent.parquet"):
        Tables(spark, tiny_dir)["absent"]
