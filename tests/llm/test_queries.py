"""Full-table queries match SQL, the tokenizer libraries and Python reference implementations."""

import hashlib
import math
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.bpe.codec import Encoding
from riskloom.plans.equivalent_sql import equivalent_sql
from tests.llm.test_bpe import to_tiktoken_encoding
from tests.llm.test_ngrams import ReferenceModel
from tests.llm.test_quality import reference_measures
from tests.llm.test_repeats import reference_repeats
from tests.llm.test_simhash import plain_fingerprint
from tests.support.comparison import assert_matches_sql, assert_rows
from tests.support.odd_tables import read_rows


@pytest.fixture(scope="module")
def texts(tiny_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(tiny_dir, "documents")}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", [queries.exact_copies, queries.archived_pages])
def test_query_matches_sql_with_duplicates_and_nulls(spark, tiny_dir, tmp_path, query):
    for name, column in {"documents": "text", "pages": "html"}.items():
        table = pd.read_parquet(Path(tiny_dir) / f"{name}.parquet")
        table.loc[3::7, column], table.loc[::11, column] = table[column][20], None
        table.to_parquet(tmp_path / f"{name}.parquet")
    assert_matches_sql(
        query(spark, str(tmp_path)), equivalent_sql(query), str(tmp_path)
    )


def test_bpe_round_trip(spark, tiny_dir, texts):
    tiktoken = to_tiktoken_encoding(
        Encoding.read(queries.tokenizer_file(spark, queries.RANKS_FILE))
    )
    ids = {
        doc_id: np.array(tiktoken.encode_ordinary(text), "<u4")
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids[doc_id]), sha256(ids[doc_id]), sha256(texts[doc_id].encode()))
        for doc_id in ids
    ]
    assert_rows(queries.bpe_round_trip(spark, tiny_dir), expected)


def test_near_copy_groups(spark, tiny_dir, texts):
    expected = [
        (doc_id, f"{plain_fingerprint(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.near_copy_groups(spark, tiny_dir).drop("component_id"), expected
    )


def test_language_model_scores(spark, tiny_dir, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    reference = ReferenceModel(
        [texts[doc_id] for doc_id in texts if not held_out[doc_id]], 1, []
    )
    expected = []
    for doc_id, text in texts.items():
        n_tokens, n_in_vocab, unigram_score, _ = reference.score(text)
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                n_tokens,
                n_in_vocab,
                reference.after[()].total(),
                unigram_score,
            )
        )
    assert_rows(queries.language_model_scores(spark, tiny_dir).drop("score"), expected)


def test_quality_verdicts(spark, tiny_dir, texts):
    verdicts = queries.quality_verdicts(spark, tiny_dir)
    expected = [
        (doc_id, *reference_measures(text)[:5]) for doc_id, text in texts.items()
    ]
    assert_rows(verdicts.select(*verdicts.columns[:6]), expected)
    assert verdicts.where("kept AND base_failed").isEmpty()


def test_repeated_passages(spark, tiny_dir, texts):
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            sha256(remaining),
        )
        for doc_id, spans, remaining in reference_repeats(texts.items(), 50)
    ]
    assert_rows(queries.repeated_passages(spark, tiny_dir), expected)


def test_packed_pieces(spark, tiny_dir, texts):
    tokenizer_json = queries.tokenizer_file(spark, queries.TOKENIZER_FILE).read_text()
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [*texts.values()], False, False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.packed_pieces(spark, tiny_dir).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert pieces.length.sum() == sum(map(len, ids.values()))
    assert pieces.sequence_id.nunique() <= 1.05 * math.ceil(pieces.length.sum() / 2048)


def test_stated_licenses(spark, small_dir):
    notices = {
        "the MIT License.": "MIT",
        "CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
    }
    licenses_by_doc = dict(
        queries.stated_licenses(spark, small_dir)["doc_id", "stated_licenses"].collect()
    )
    for row in read_rows(small_dir, "documents"):
        for notice, spdx_id in notices.items():
            assert (
                notice in row["text"] or spdx_id not in licenses_by_doc[row["doc_id"]]
            )
    assert all(
        any(spdx_id in licenses for licenses in licenses_by_doc.values())
        for spdx_id in notices.values()
    )
