from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quayside.llm.shards import write_shuffled_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows


def get_ordered_doc_ids(shards_df):
    return [
        doc_id
        for _, _, doc_id in sorted(collect_rows(shards_df, "shard", "slot", "doc_id"))
    ]


def test_assigns_one_slot_per_row_and_balances_skewed_input(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(1000)] + [(1, "hot")] * 25_000
    rows += [*EDGE_CASE_ROWS, (None, None), (None, None)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "array(1) AS slot"
    )
    shards_df = write_shuffled_shards(
        docs_df, str(tmp_path / "out"), 7, bucket_bytes=200_000
    )

    assert collect_multiset(shards_df.drop("shard", "slot")) == collect_multiset(
        docs_df.drop("slot")
    )
    shard_sizes = Counter(shard for (shard,) in collect_rows(shards_df, "shard"))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    contiguous_slots = (
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    )
    assert collect_multiset(shards_df, "shard", "slot") == Counter(contiguous_slots)
    non_hot_counts = collect_multiset(shards_df.filter("text != 'hot'"), "shard")
    assert all(100 < non_hot_counts[(shard,)] < 190 for shard in range(7))
    for file in (tmp_path / "out").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    rows = [(n, "same") for n in range(2000)]
    baseline_order, same_seed_order, other_seed_order = (
        get_ordered_doc_ids(
            write_shuffled_shards(
                create_documents_df(spark, rows, n), f"{tmp_path}/{n}", 4, seed
            )
        )
        for n, seed in [(1, 0), (5, 0), (2, 1)]
    )
    assert baseline_order == same_seed_order != other_seed_order
    assert abs(np.corrcoef(baseline_order, range(2000))[0, 1]) < 0.08
    assert 0.47 < (np.diff(baseline_order) > 0).mean() < 0.53


def test_small_input_leaves_shards_empty_and_existing_path_raises(spark, tmp_path):
    assert (
        collect_rows(
            write_shuffled_shards(create_documents_df(spark, []), f"{tmp_path}/none", 5)
        )
        == []
    )
    shards_df = write_shuffled_shards(
        create_documents_df(spark, EDGE_CASE_ROWS[:2]), f"{tmp_path}/few", 5
    )
    assert sorted(collect_rows(shards_df, "shard", "slot")) == [(0, 0), (1, 0)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_shuffled_shards(create_documents_df(spark, []), f"{tmp_path}/few", 5)
