"""Test the physical plans and partition balance that jobs need to handle large, skewed data."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from quayside.operators import history, inference, ordering, setops, skew
from quayside.operators.sql import except_all_sql
from quayside.plans.batch import parse_with_load_time
from quayside.plans.previews import find_new_rows_per_file
from quayside.queries import comparing, events, inspecting
from quayside.scratch import materialize
from quayside.sources import csv_files
from tests.support import (
    SONG_CSV_SCHEMA,
    collect_multiset,
    day,
    create_df,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    make_songs_csv,
)


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def get_shuffle_row_counts(df):
    """Return the row count of each shuffle, last shuffle first, to three significant digits."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return list(
        map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan.getvalue()))
    )


def create_loaded_songs_df(spark, title_expr):
    """Materialize 4,000 rows across 20 loads, deriving titles from ``id`` via ``title_expr``."""
    df = spark.range(4000, numPartitions=2).selectExpr(
        f"string({title_expr}) AS title",
        "int(id) AS plays",
        "'pop' AS language_category",
        "timestamp_seconds(id % 20) AS ingest_datetime",
    )
    return materialize(df, "songs")


def test_basic_load_shuffles_only_file_names_and_parses_in_jvm(dock):
    bucket = dock.put({f"pop_{i}.csv": make_songs_csv("a") for i in range(100)})
    plan = get_physical_plan(
        parse_with_load_time(bucket.files(), day(1), SONG_CSV_SCHEMA).filter(
            "plays > 0"
        )
    )
    post_read_plan, pre_read_plan = plan.split("MapInArrow")
    assert "Exchange" not in post_read_plan and "Python" not in post_read_plan
    assert pre_read_plan.count("Exchange") == 1
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "query",
    [
        comparing.find_dropped_rows,
        comparing.category_first_by_name,
    ],
)
def test_recorded_contents_are_scanned_once(spark, data_dir, query):
    plan = get_final_plan(query(spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*content", plan)) == 1


def test_except_all_and_running_totals_avoid_extra_shuffles(spark, data_dir):
    new_rows_plan = get_final_plan(comparing.find_new_rows_sql(spark, data_dir))
    assert len(re.findall(r"- Exchange (?:hash|RoundRobin)", new_rows_plan)) <= 2
    assert len(re.findall(r"- Exchange hash", new_rows_plan)) == 1
    # Three shuffles: by row and load, then by row, then by load for the small result.
    assert (
        get_physical_plan(inspecting.load_novelty_report(spark, data_dir)).count(
            "Exchange"
        )
        == 3
    )


def test_filters_and_projections_are_pushed_down(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "EqualTo(language_category," in get_physical_plan(
        inspecting.filter_equals(spark, data_dir)
    )
    categories_df = inspecting.loaded_categories(spark, data_dir)
    assert "ReadSchema: struct<language_category:string>" in get_physical_plan(
        categories_df
    )
    assert "content" not in get_physical_plan(events.reconcile_landing(spark, data_dir))


def test_snapshot_diff_shuffles_once_and_top_n_avoids_full_sort(spark, data_dir):
    assert (
        get_physical_plan(comparing.snapshot_diff(spark, data_dir)).count("Exchange")
        == 1
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        comparing.category_first_by_name(spark, data_dir)
    )


def test_snapshot_diff_does_not_shuffle_unchanged_loads(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    table_df = create_loaded_songs_df(spark, "id")
    snapshot_df = materialize(
        table_df.filter("unix_seconds(ingest_datetime) < 19"), "snapshot"
    )
    assert get_shuffle_row_counts(setops.snapshot_diff(table_df, snapshot_df)) == [200]
    assert "GreaterThan(ingest_datetime," in get_physical_plan(
        setops.snapshot_diff(table_df, snapshot_df)
    )
    # The shuffle includes the new load and both sides of the load with a deleted row.
    assert get_shuffle_row_counts(
        setops.snapshot_diff(table_df.filter("plays != 7"), snapshot_df)
    ) == [599]


def test_except_all_spreads_duplicates_across_partitions(spark, many_tasks):
    duplicates_df = spark.range(200_001).select(F.lit("hot"))
    single_row_df = spark.range(1).select(F.lit("hot"))
    balanced_fraction = 1 / min(spark.sparkContext.defaultParallelism, 8)
    for diff_df in (
        setops.except_all(duplicates_df, single_row_df),
        except_all_sql(spark, duplicates_df, single_row_df),
    ):
        assert diff_df.count() == 200_000
        assert max_partition_fraction(diff_df) <= 2 * balanced_fraction


def test_incoming_files_are_compared_with_table_once(dock):
    dock.store("a", "b")
    bucket = dock.put(
        {
            "pop_1.csv": make_songs_csv("a", "a", "c"),
            "pop_2.csv": make_songs_csv("b", "c"),
        }
    )
    new_rows_df = find_new_rows_per_file(bucket.files(), dock.table, SONG_CSV_SCHEMA)
    assert collect_multiset(new_rows_df, "title") == {("a",): 1, ("c",): 1}
    assert get_final_plan(new_rows_df).count("functions=[max(left_copies") == 1
    assert "RoundRobin" not in get_physical_plan(new_rows_df)


def test_duplicates_in_split_file_are_spread_across_partitions(
    dock, monkeypatch, many_tasks
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 1_000)
    monkeypatch.setattr(skew, "PIECE_ROWS", 20)
    dock.store("hot")
    bucket = dock.put(
        {
            "pop_1.csv": make_songs_csv(*["hot"] * 801),
            "pop_2.csv": make_songs_csv("hot"),
        }
    )
    new_rows_df = find_new_rows_per_file(bucket.files(), dock.table, SONG_CSV_SCHEMA)
    assert collect_multiset(new_rows_df, "title") == {("hot",): 800}
    assert max_partition_fraction(new_rows_df) < 0.25


def test_observations_and_versions_share_one_shuffle(spark):
    history_df = history.build_change_history(
        create_loaded_songs_df(spark, "id div 20"), "title"
    )
    assert get_final_plan(history_df).count("Exchange") == 1


def test_change_history_preaggregates_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "PIECE_ROWS", 20)
    df = create_loaded_songs_df(spark, "if(id < 1600, -1, id div 20)")
    # The last shuffle moves all observations; the earlier one moves only those of the hot key.
    assert get_shuffle_row_counts(history.build_change_history(df, "title")) == [
        2420,
        20,
    ]


def test_heavily_duplicated_observations_are_aggregated_before_shuffle(spark):
    df = create_loaded_songs_df(spark, "id div 200")
    assert get_shuffle_row_counts(history.build_change_history(df, "title")) == [
        400,
        400,
    ]


def test_oversized_window_is_not_shuffled_into_one_partition(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_WINDOW_ROWS", 10)
    window = ordering.OrderedWindow(["title"], ["ingest_datetime"], most_rows=20)
    assert "Exchange" not in get_physical_plan(
        window.gather(create_loaded_songs_df(spark, "id"), [], lambda df: df)
    )


def test_version_end_times_need_no_extra_sort(dock):
    dock.store("a")
    plan = get_physical_plan(history.build_change_history(dock.read(), "title"))
    assert "Sort" not in plan.partition("HashAggregate")[0]
    assert plan.count("- Window") == 2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, many_tasks, how
):
    monkeypatch.setattr(skew, "PIECE_ROWS", 20)
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 1500, 0, if(id < 2500, NULL, id)) AS key"
    )
    lookup_df = spark.range(2750).selectExpr("id AS key", "-id AS value")
    joined_df = skew.lookup_join(skewed_df, lookup_df, "key", how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_inferred_types_are_applied_with_or_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(inference, "_MAX_BROADCAST_BYTES", limit)
    rows = [("n", None), ("n", "1"), ("n", "1"), ("t", None), ("t", "x")]
    lines_df = create_df(spark, rows, "header_line string, line string")
    profile = inference.infer_columns(lines_df)
    typed_df = inference.cast_data_sets(lines_df.dropna(), profile)
    assert collect_rows(inference.select_data_set(typed_df, profile, "n")) == [
        (1,),
        (1,),
    ]
