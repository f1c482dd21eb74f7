"""Test each query against its reference SQL or the invariants its result must satisfy."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from quayside.queries import inspecting, loading, streams
from quayside.queries.sql_parts import ARTIST_COLUMNS, BUSINESS_COLUMNS
from tests import awkward
from tests.support import (
    MANY_TASKS_CONF,
    assert_matches_sql,
    collect_multiset,
    changed_settings,
    collect_rows,
    run_sql,
)

# Lower the thresholds so that a small dataset exercises the code paths for very large ones.
LOW_LIMITS = {
    "quayside.operators.inference._MAX_BROADCAST_BYTES": 0,
    "quayside.operators.ordering._WINDOW_ROWS": 0,
    "quayside.operators.skew.PIECE_ROWS": 3,
    "quayside.plans.previews._LARGE_TABLE_BYTES": 0,
    "quayside.plans.previews._TABLE_TO_FILES": 0,
    "quayside.sources.contents._PIECE_BYTES": 700,
    "quayside.sources.csv_files.WHOLE_FILE_BYTES": 3_000,
    "quayside.sources.csv_files._LARGE_LOAD_TASKS": 1,
    "quayside.sources.csv_files._TASK_BYTES": 400_000,
    "quayside.sources.publish._MAX_DIRECT_RENAMES": 20,
}

# Session settings that must not affect query results.
NON_DEFAULT_SESSION_CONF = {
    **MANY_TASKS_CONF,
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def data_set(request, spark, tmp_path_factory):
    """Yield the recorded dataset with low thresholds, or an edge-case or empty one with defaults."""
    if request.param != "recorded":
        tables = awkward.TABLES if request.param == "awkward" else {}
        yield awkward.write_data_set(tmp_path_factory.mktemp(request.param), tables)
        return
    with changed_settings(
        spark, NON_DEFAULT_SESSION_CONF
    ), pytest.MonkeyPatch.context() as patch:
        for name, limit in LOW_LIMITS.items():
            patch.setattr(name, limit)
        yield request.getfixturevalue("data_dir")


def test_approx_distinct_counts_are_within_tolerance(spark, data_set):
    _, exact_counts = run_sql(
        f"""SELECT language_category, count(*), count(DISTINCT row({ARTIST_COLUMNS})),
            count(DISTINCT artist_link) FROM stored_artists GROUP BY ALL""",
        data_set,
    )
    approx_counts = collect_rows(inspecting.approx_distinct_rows(spark, data_set))
    for actual, expected in zip(
        sorted(approx_counts), sorted(exact_counts), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_preview_returns_subset_of_stored_rows(spark, data_set):
    _, stored_rows = run_sql(inspecting.READ_TABLE_SQL, data_set)
    preview = collect_multiset(inspecting.preview_rows(spark, data_set))
    assert preview.total() == min(25, len(stored_rows))
    assert preview <= Counter(stored_rows)


def test_streaming_ingest_matches_batch_ingest(spark, data_set):
    started_at = datetime.now(UTC)
    table_df = streams.ingest_stream(spark, data_set)
    expected_sql = f"SELECT {BUSINESS_COLUMNS} FROM ({loading.INGEST_FILES_SQL})"
    assert_matches_sql(table_df.drop("ingest_datetime"), expected_sql, data_set)
    assert all(
        started_at <= ts <= datetime.now(UTC)
        for (ts,) in collect_multiset(table_df, "ingest_datetime")
    )
