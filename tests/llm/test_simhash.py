from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from quayside.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_by_simhash,
)
from quayside.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, get_physical_plan, collect_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash_groups(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return fingerprints, find_connected_components(fingerprints, edges)


def test_clusters_match_brute_force(spark, many_tasks):
    rows = [(n, f"{generate_text(n % 4, 900)} edit{n % 11}") for n in range(40)]
    rows += [
        (50, "Same  WORDS\nhere too"),
        (51, "same words here too"),
        (52, "É"),
        (53, "é"),
    ]
    rows += [*EDGE_CASE_ROWS, rows[7]]
    fingerprints, components = reference_simhash_groups(rows)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = Counter(
        (doc_id, signed(fingerprints[doc_id]), components[doc_id]) for doc_id, _ in rows
    )
    assert (
        collect_multiset(
            cluster_by_simhash(
                with_conflicting_columns(create_documents_df(spark, rows))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(0, 2048), (2, 2048), (2, 25), (4, 2048)]
)
def test_components_match_brute_force_even_when_oversized_buckets_are_split(
    spark, settings, max_distance, cell_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = Random(3)

    def flip_random_bits(value, num_flips, num_bits=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(num_bits), num_flips))

    centres = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, 1 + i % 6) for i, centre in enumerate(centres)),
    }
    fingerprints |= {flip_random_bits(centres[0], 3, num_bits=28) for _ in range(300)}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]

    nodes = list(map(signed, fingerprints))
    fingerprints_df = create_df(
        spark, [(node,) for node in nodes], "fingerprint bigint"
    )
    edges = collect_rows(link_fingerprints(fingerprints_df, max_distance, cell_rows))
    expected = find_connected_components(
        nodes, [(signed(a), signed(b)) for a, b in similar_pairs]
    )
    assert find_connected_components(nodes, edges) == expected


def test_dedup_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
    ]
    rows += [
        (None, text_c),
        (8, None),
        (9, " "),
        *((n, text_d) for n in range(100, 400)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(3, text_a), (3, text_b), (None, text_c), (8, None), (100, text_d)]
    assert collect_multiset(deduped_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_dedup_avoids_shuffling_texts_with_few_duplicates(spark):
    docs_df = materialize(
        create_documents_df(spark, [(n, generate_text(n % 20, 50)) for n in range(30)]),
        "docs",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert sorted(collect_rows(deduped_df, "doc_id")) == list(zip(range(20)))


def test_empty_input_returns_no_clusters(spark):
    assert collect_rows(cluster_by_simhash(create_documents_df(spark, []))) == []
