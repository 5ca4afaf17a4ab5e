"""Tests for reading a table after large merges, using synthetic rows."""

from salesmill.sources.stored import create_temp_table
from tests.support import make_df, collect_sorted
from tests.test_repeated_keys import count_shuffled_rows


def test_read_shuffles_only_rewritten_keys(spark, at_scale):
    table = create_temp_table(spark, "merged", ["key"])
    schema = "key long, value string, gone boolean"
    first_batch = [(key, "old", False) for key in (None, *range(2000))]
    second_batch = [(key, "new", key == 7) for key in (None, 7, *range(1990, 4000))]
    for rows in (first_batch, second_batch):
        table.merge(make_df(spark, schema, rows), removed="gone")
    table.append(make_df(spark, "key long, value string", [(3999, "other")]))

    current_df = table.read()
    expected_rows = [
        (key, "old" if key < 1990 else "new") for key in range(4000) if key != 7
    ]
    assert collect_sorted(current_df) == [
        (None, "new"),
        *expected_rows,
        (3999, "other"),
    ]
    assert 0 < count_shuffled_rows(current_df) < 1000
