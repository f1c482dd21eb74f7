from collections import Counter
from math import inf
from random import Random

import pytest
from pyspark.sql import functions as F

from quayside.llm import substrings
from quayside.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [
        (inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(tokenized_docs, reverse=True):
        min_rank_by_ngram |= {
            tuple(words[i : i + window]): rank for i in range(len(words) - window + 1)
        }
    for (doc_id, _), (rank, words) in zip(rows, tokenized_docs):
        removed_indices = set()
        for i in range(len(words) - window + 1):
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank:
                removed_indices.update(range(i, i + window))
        yield doc_id, len(words), len(removed_indices), tuple(
            w for i, w in enumerate(words) if i not in removed_indices
        )


def run_substring_dedup(spark, rows, window=13):
    deduped_df = remove_repeated_passages(create_documents_df(spark, rows), window)
    result_rows = collect_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    return Counter(
        (*fields, tuple((text or "").encode().split())) for *fields, text in result_rows
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 6, 13, 50])
def test_passages_near_window_length_match_brute_force_at_varying_offsets(
    spark, window
):
    rng = Random(window)
    source_words = generate_text("source", 1500).split()
    rows = []
    for doc_id in rng.sample(range(-500, 500), 200):
        starts = [rng.randrange(1400) for _ in range(3)]
        passages = [
            " ".join(source_words[start : start + window + rng.randint(-2, 9)])
            for start in starts
        ]
        rows.append(
            (
                doc_id,
                "\n".join(
                    f"{generate_text(rng.random(), doc_id % 9)} {passage}"
                    for passage in passages
                ),
            )
        )
    assert run_substring_dedup(spark, rows, window) == Counter(
        brute_force_substring_dedup(rows, window)
    )


def test_edge_cases_and_frequent_passage_match_brute_force_with_small_batches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(substrings, "_MERGE_BYTES", 2000)
    frequent_passage = generate_text("hot", 30)
    other_passage = generate_text("other", 20)
    rows = [
        (doc_id, f"{generate_text(doc_id, doc_id % 8)} {frequent_passage}")
        for doc_id in range(10, 160)
    ]
    rows += [
        (1, "la " * 500),
        (2, "la " * 14),
        (3, "la " * 12),
        (4, f"{other_passage} {other_passage}"),
    ]
    rows += [
        rows[0],
        rows[5],
        rows[5],
        (15, generate_text("namesake", 60)),
        (4, f"also {other_passage}"),
    ]
    rows += [
        (None, frequent_passage),
        (None, generate_text("new", 20)),
        (None, generate_text("new", 21)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(9008, EDGE_CASE_ROWS[-1][1][5000:400_000])]
    assert run_substring_dedup(spark, rows) == Counter(
        brute_force_substring_dedup(rows, 13)
    )


def test_preserves_remaining_whitespace_and_input_columns(spark):
    texts = [
        "a b c",
        " x\n\ny a b c\tz  a b c ",
        "a b c\nrest\n",
        " a b c ",
        None,
        " un\ntouched ",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts))
    ).selectExpr("*", "0 AS N_WORDS")
    deduped_df = remove_repeated_passages(docs_df, window=3)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    result_rows = sorted(collect_rows(deduped_df))
    assert [row[1] for row in result_rows] == [
        "a b c",
        " x\n\ny z",
        "rest\n",
        "",
        None,
        " un\ntouched ",
    ]
    assert result_rows[1][2:] == (
        *CONFLICTING_COLUMNS,
        9,
        6,
        [{"start": 2, "end": 5}, {"start": 6, "end": 9}],
    )


def test_empty_input_returns_empty_output(spark):
    assert not run_substring_dedup(spark, [])


def test_texts_with_same_id_and_colliding_hash_are_deduplicated_independently(spark):
    # Generate enough texts to find a 32-bit hash collision for the two rows with null IDs.
    candidates_df = spark.range(300_000).selectExpr(
        "repeat(md5(string(id)) || ' ', 13) AS text"
    )
    hash_groups_df = candidates_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    duplicate_text, unique_text = (
        hash_groups_df.filter("a != b").select("a", "b").first()
    )
    docs_df = create_documents_df(
        spark, [(1, duplicate_text), (None, duplicate_text), (None, unique_text)]
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert set(collect_rows(deduped_df, "doc_id", "text")) == {
        (1, duplicate_text),
        (None, ""),
        (None, unique_text),
    }
