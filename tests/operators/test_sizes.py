from riskloom.operators.sizes import measure_memory_bytes

NESTED_SCHEMA = (
    "row int, `a.b` string, lists array<array<string>>, marks map<string, int>"
)


def test_counts_eight_bytes_per_value_plus_variable_length_data(frame):
    full_row = (1, "é!", [["abc"], None], {"k": 2})
    null_row = (None, None, None, None)
    fixed_size = 4 * 8
    str_size = 3
    array_size = (8 + 8 + 3) + 8
    map_size = 8 + 2 * 8 + 1
    assert (
        measure_memory_bytes(frame([full_row, null_row], NESTED_SCHEMA))
        == 2 * fixed_size + str_size + array_size + map_size
    )


def test_empty_dataframe_has_zero_size(frame):
    assert measure_memory_bytes(frame([], NESTED_SCHEMA)) == 0
