"""Each stage of the corpus pipeline removes only the content it targets."""

import pytest

import corpus_pipeline
from riskloom.llm.common.tasks import materialize
from tests.llm.corpus import generate_text
from tests.llm.test_simhash import plain_fingerprint
from tests.support.comparison import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "row key host kept measures text_hash digest fingerprint starts ids piece length".split()


@pytest.fixture(scope="module")
def odd_rows():
    texts = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 40)),
        *[(3, generate_text(2, 40))] * 2,
    ]
    texts += [
        (4, generate_text(3, 40)),
        (4, generate_text(4, 40)),
        (5, generate_text(5, 50_000)),
    ]
    return [
        (doc_id, text, None, None, _length(text), *CONFLICTING_COLUMNS)
        for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def odd_docs(frame, odd_rows):
    return frame(
        odd_rows,
        ", ".join(
            [DOCUMENTS_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
        ),
    )


def _length(text):
    return None if text is None else len(text)


def test_each_stage_removes_only_targeted_content(spark, frame):
    long_text = generate_text(1, 3000)
    passage = generate_text(2, 60)
    unique_text = generate_text(3, 40)
    near_duplicate = f"{long_text} postscript"
    assert (
        (plain_fingerprint(long_text) ^ plain_fingerprint(near_duplicate)) % 2**64
    ).bit_count() <= 3
    texts = [
        None,
        "too short",
        generate_text(4, 50),
        generate_text(4, 50).upper(),
        long_text,
        near_duplicate,
    ]
    texts += [
        f"{passage}\n{generate_text(5, 200)}",
        f"{unique_text}\t{passage}",
        passage,
    ]
    rows = [
        (doc_id, text, None, "a", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs = frame([*rows, rows[3]], DOCUMENTS_SCHEMA)

    *filters, (_, pack) = corpus_pipeline.STAGES
    ids_by_stage, schema = [], docs.dtypes
    for _, stage in filters:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == schema
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        [2, 3, 3, 4, 5, 6, 7, 8],
        [*range(3, 9)],
        [3, 4, 6, 7, 8],
        [3, 4, 6, 7],
    ]
    retained = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert retained == {
        **{doc_id: rows[doc_id][1::3] for doc_id in (3, 4, 6)},
        7: (f"{unique_text}\t", len(unique_text) + 1),
    }
    assert {piece.doc_id for piece in pack(spark, docs, "unused").collect()} == set(
        retained
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [2, 3, 4, 5, 6, 7]),
        ("exact_dedup", [1, 2, 3, 5, 6, 7]),
        ("simhash_near_dedup", [0, 2, 3, 5, 6, 7]),
        ("suffix_array_dedup", range(8)),
    ],
)
def test_filters_handle_edge_case_rows_and_conflicting_columns(
    spark, odd_rows, odd_docs, name, staying
):
    filtered = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "unused")
    assert filtered.dtypes == odd_docs.dtypes
    assert_rows(filtered, [odd_rows[i] for i in staying])


def test_packing_handles_edge_case_rows_and_conflicting_columns(spark, odd_docs):
    pieces = corpus_pipeline.best_fit_packing(spark, odd_docs, "unused").collect()
    assert sum(piece.piece == 0 for piece in pieces) == odd_docs.count()
    assert [piece.ids for piece in pieces if piece.doc_id in (1, 2)] == [bytes(4)] * 2
    assert all(piece.offset + piece.length <= 2048 for piece in pieces)


def test_empty_corpus_returns_no_sequences(spark, frame, tmp_path):
    frame([], DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
