"""Test multiset operations against ``collections.Counter``."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.operators import setops
from quayside.operators.columns import SchemaMismatch
from quayside.operators.sql import except_all_sql, sql_over_views
from tests.support import (
    SONG_TABLE_SCHEMA,
    collect_multiset,
    day,
    create_df,
    collect_rows,
)

SCHEMA = "`a.b` string, `n m` int"
ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([None, "", "a", "A"]), st.sampled_from([None, 1]))
)


@given(ROWS_STRATEGY, ROWS_STRATEGY)
def test_multiset_operations_match_counters(spark, left_rows, right_rows):
    left_df = create_df(spark, left_rows * 2, SCHEMA)
    right_df = create_df(spark, right_rows, SCHEMA)
    right_df = right_df.select("`n m`", "`a.b`")
    left_counts = Counter(left_rows * 2)
    right_counts = Counter(right_rows)

    assert (
        collect_multiset(setops.union_all(left_df, right_df))
        == left_counts + right_counts
    )
    assert collect_multiset(setops.union_distinct(left_df, right_df)) == Counter(
        set(left_counts + right_counts)
    )
    assert (
        collect_multiset(setops.except_all(left_df, right_df))
        == left_counts - right_counts
    )
    assert (
        collect_multiset(except_all_sql(spark, left_df, right_df))
        == left_counts - right_counts
    )
    row_counts = (
        left_counts.total(),
        right_counts.total(),
        len(left_counts + right_counts),
    )
    diff_counts = (left_counts - right_counts).total(), (
        right_counts - left_counts
    ).total()
    assert collect_rows(setops.reconcile_copy(left_df, right_df)) == [
        (*row_counts, *diff_counts)
    ]


def assert_diff_agrees_with_counters(spark, table, snapshot, schema=SONG_TABLE_SCHEMA):
    new_counts = Counter(table)
    old_counts = Counter(snapshot)
    expected = {
        (*row, new_counts[row], old_counts[row]): 1
        for row in new_counts + old_counts
        if new_counts[row] != old_counts[row]
    }
    diff_df = setops.snapshot_diff(
        create_df(spark, table, schema), create_df(spark, snapshot, schema)
    )
    assert collect_multiset(diff_df) == expected


@pytest.mark.parametrize("groups", [1, 3, 1 << 16])
def test_snapshot_diff_detects_all_change_types(spark, monkeypatch, groups):
    monkeypatch.setattr(setops, "_LOAD_GROUPS", groups)
    a, b, null_row = ("a", 1), ("b", 1), (None, None)
    rows_by_load = {
        ("pop", day(1)): ([a, a, null_row], [null_row, a, a]),
        ("pop", day(2)): ([a, a, b], [a, b, b]),
        ("pop", day(3)): ([a, a], [b, b]),
        ("pop", day(4)): ([a], [("A", 1)]),
        ("pop", day(5)): ([("", None)], [null_row]),
        ("pop", day(6)): ([("1", None)], [(None, 1)]),
        ("pop", day(7)): ([], [a]),
        ("pop", day(7, microseconds=1)): ([a], []),
        (None, day(8)): ([a], [a, null_row]),
        ("pop", None): ([a, b], [a]),
        (None, None): ([null_row], [null_row]),
        ("pop", day(9)): ([a], [a]),
        ("folk", day(9)): ([a], []),
        ("pop", day(9, microseconds=1)): ([a, a, null_row], []),
    }
    table = [
        (*row, *load_key)
        for load_key, (rows, _) in rows_by_load.items()
        for row in rows
    ]
    snapshot = [
        (*row, *load_key)
        for load_key, (_, rows) in rows_by_load.items()
        for row in rows
    ]
    for inputs in [
        (table, snapshot),
        (snapshot, table),
        (table, table),
        (table, []),
        ([], table),
    ]:
        assert_diff_agrees_with_counters(spark, *inputs)
    assert_diff_agrees_with_counters(
        spark, [(*a, "pop", day(1))], [(*a, "pop", day(2))]
    )


def test_snapshot_diff_requires_matching_columns_but_not_load_times(spark):
    assert_diff_agrees_with_counters(spark, [], [])
    assert_diff_agrees_with_counters(
        spark, [("a", 1, "pop", day(1))], [("a", 1, "pop", None)]
    )
    assert_diff_agrees_with_counters(
        spark, [("a", 1), (None, 1)] * 2, [(None, 1)], SCHEMA
    )
    with pytest.raises(SchemaMismatch):
        setops.snapshot_diff(
            create_df(spark, [], SONG_TABLE_SCHEMA), create_df(spark, [], SCHEMA)
        )


def test_except_all_excludes_ignored_columns_from_comparison(spark):
    new_df = create_df(spark, [(1,), (1,), (1,), (None,), (None,), (2,)], "n int")
    old_df = create_df(spark, [(1, "x"), (None, "y"), (3, "z")], "n int, note string")
    assert collect_multiset(setops.except_all(new_df, old_df, ignore=["note"])) == {
        (1,): 2,
        (None,): 1,
        (2,): 1,
    }
    with pytest.raises(SchemaMismatch):
        setops.except_all(new_df, old_df)


@pytest.mark.parametrize("limit, kept", [(2, 2), (1, 3)])
def test_prune_history_broadcasts_hashes_only_within_limit(
    spark, monkeypatch, limit, kept
):
    monkeypatch.setattr(setops, "_MAX_BROADCAST_HASHES", limit)
    rows = [("x", None), ("x", None), (None, "x"), ("y", None)]
    history_df = create_df(spark, rows, "a string, b string")
    batch_df = create_df(spark, [("x", None), ("z", "z")], history_df.schema)
    assert setops.prune_history(history_df, batch_df, "b").count() == kept


def test_reusing_view_name_replaces_view(spark):
    for size in (2, 3):
        count_df = sql_over_views(
            spark, "SELECT count(*) FROM numbers", numbers=spark.range(size)
        )
        assert collect_rows(count_df) == [(size,)]
