"""Validate queries on the recorded dataset against reference SQL or brute-force implementations."""

import zlib
from collections import Counter

import pytest

from quayside.llm import queries
from tests.llm import test_decontamination, test_licenses, test_simhash
from tests.support import assert_matches_sql, collect_multiset, collect_rows


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return collect_rows(queries.recorded(spark, data_dir), "doc_id", "text")


@pytest.mark.parametrize("name", ["substring_dedup", "embedding_dedup", "url_verdicts"])
def test_query_matches_reference_sql(spark, data_dir, name):
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, data_dir), sql, data_dir)


def test_simhash_clusters_match_brute_force(spark, data_dir, texts):
    fingerprints, components = test_simhash.reference_simhash_groups(texts)
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert collect_multiset(queries.simhash_dedup(spark, data_dir)) == expected


def test_contamination_matches_brute_force(spark, data_dir, texts):
    benchmark_rows = collect_rows(queries.recorded(spark, data_dir, "benchmark"))
    expected = Counter(
        test_decontamination.brute_force_contamination(texts, benchmark_rows)
    )
    assert (
        collect_multiset(queries.benchmark_contamination(spark, data_dir))
        == expected
        != Counter()
    )


def test_licenses_match_brute_force(spark, data_dir, texts):
    expected = Counter(
        test_licenses.brute_force_license_matches(
            texts, test_licenses.STANDARD_TEMPLATES
        )
    )
    assert (
        collect_multiset(queries.license_scan(spark, data_dir)) == expected != Counter()
    )


def test_predicts_held_out_labels(spark, data_dir):
    labels_df = queries.recorded(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = collect_multiset(held_out_df, "quality", "predicted")
    assert (
        confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
        and confusion_matrix[0, 0] > 0
    )
    assert confusion_matrix[1, 1] >= 49 * confusion_matrix[1, 0]


def test_all_texts_pass_tokenizer_parity_and_round_trip_checks(
    spark, data_dir, texts, model_path
):
    encoded_df = queries.sentencepiece_tokens(spark, data_dir)
    assert collect_multiset(encoded_df, "parity", "round_trip") == {
        (True, True): len(texts)
    }


def test_shards_are_balanced_and_contain_all_documents(spark, data_dir, texts):
    shards_df = queries.shuffled_shards(spark, data_dir)
    expected = (
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )
    assert collect_multiset(shards_df, "doc_id", "size", "text_crc32") == Counter(
        expected
    )
    shard_sizes = collect_multiset(shards_df, "shard").values()
    assert (
        len(shard_sizes) == queries.SHARDS and max(shard_sizes) - min(shard_sizes) <= 1
    )
