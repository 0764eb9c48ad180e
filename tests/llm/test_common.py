"""Test the array helpers and the connected components step shared by several operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.common.arrays import dense_ranks, lexicographic_argsort, offsets_of
from riskloom.llm.common.components import connected_components
from riskloom.llm.common.parcels import encode_varints, count_varints, decode_varints
from riskloom.llm.common.texts import Texts
from tests.support.comparison import assert_rows
from tests.support.plans import broadcasts

NON_NEGATIVE_INTS = st.integers(0, 3) | st.integers(0, 2**63 - 1)


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1))
def test_varint_round_trip_preserves_values_and_group_lengths(groups):
    values = [value for group in groups for value in group]
    lengths = list(map(len, groups))
    encoded = encode_varints(np.array(values, np.int64), offsets_of(np.array(lengths)))
    assert (decode_varints(encoded).tolist(), count_varints(encoded).tolist()) == (
        values,
        lengths,
    )


@given(st.lists(st.tuples(NON_NEGATIVE_INTS, NON_NEGATIVE_INTS), min_size=1))
def test_argsort_and_dense_ranks_match_builtin_sort(pairs):
    left, right = np.array(pairs).T
    assert [pairs[index] for index in lexicographic_argsort(left, right)] == sorted(
        pairs
    )
    distinct, ranks = dense_ranks(left)
    assert (distinct.tolist(), distinct[ranks].tolist()) == (
        sorted(set(left)),
        left.tolist(),
    )


@given(st.lists(st.binary(max_size=30), min_size=1))
def test_hash_is_independent_of_other_values_in_batch(values):
    individual_hashes = [Texts.of(pa.array([value])).hashes()[0] for value in values]
    assert Texts.of(pa.array(values)).hashes().tolist() == individual_hashes


def test_long_chain_and_star_graph_each_form_one_component(spark, frame):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400)), (5, 5)]
    with broadcasts(spark, allowed=False):
        components_df = connected_components(frame(edges, "left long, right long"))
    expected = [(node, -30) for node in range(-29, 30)]
    assert_rows(
        components_df, [*expected, *((node, 100) for node in [*range(101, 400), 999])]
    )
