import re
from collections import Counter
from random import Random

import pytest

from quayside.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
    required_minhash_matches,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, get_physical_plan, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_LENGTHS = [2, 5, 6, 9, 14, 20, 21, 37, 68, 69, 300]
ITEMS = [(length, generate_text(f"item {length}", length)) for length in ITEM_LENGTHS]
ITEMS += [
    (1000, None),
    (1001, " ?! "),
    (None, generate_text("no id", 20)),
    ITEMS[4],
    (1002, "ha " * 40),
]


def make_contaminated_documents():
    """Yield documents of varying length that quote benchmark items at varying offsets.

    Quotes may be verbatim, truncated, edited or reformatted.
    """
    rng = Random(5)
    for doc_id in range(330):
        words = ITEMS[doc_id % len(ITEM_LENGTHS)][1].split()
        if doc_id % 3 == 1:
            words = words[: round(len(words) * rng.uniform(0.7, 1))]
        if doc_id % 5 == 2:
            words[len(words) // 2] = "edited"
        quote = " ".join(words) if doc_id % 2 else f"“{', '.join(words).upper()}”"
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 7, 45, 2000])) for _ in range(2)
        )
        yield doc_id, f"{prefix} {quote}\n{suffix}"
    yield from [
        (None, generate_text("no id", 25)),
        (400, "ha " * 9),
        (400, "ha " * 9),
        *EDGE_CASE_ROWS,
    ]
    yield 401, f"{EDGE_CASE_ROWS[-1][1]} {ITEMS[4][1]}"


def brute_force_contamination(rows, items):
    def build_shingles(words, width):
        return set(zip(*(words[offset:] for offset in range(width))))

    tokenized_items = [
        (item_id, re.findall(r"\w+", (text or "").lower()))
        for item_id, text in set(items)
    ]
    for doc_id, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        doc_shingles = build_shingles(words, 5) | build_shingles(words, 2)
        for item_id, item_words in tokenized_items:
            item_shingles = build_shingles(item_words, min(len(item_words), 5))
            if (
                item_shingles
                and (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                )
                >= 0.8
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles), len(
                    item_shingles
                ), containment


@pytest.mark.parametrize(
    "search", [ContainmentConfig(), ContainmentConfig(index_bytes=40_000)]
)
def test_matches_brute_force_with_single_or_sharded_index(spark, search):
    rows = list(make_contaminated_documents())
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = create_df(spark, ITEMS, ITEM_SCHEMA)
    expected = Counter(brute_force_contamination(rows, ITEMS))
    assert (
        collect_multiset(find_contamination(docs_df, benchmark_df, search)) == expected
    )

    clean_df = drop_contaminated(docs_df, benchmark_df, search)
    contaminated_ids = {match[0] for match in expected}
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        r for r in rows if r[0] not in contaminated_ids
    )


def test_empty_inputs_produce_no_matches(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS[:5])
    empty_benchmark_df = create_df(spark, [], ITEM_SCHEMA)
    assert drop_contaminated(docs_df, empty_benchmark_df).count() == 5
    assert (
        collect_rows(
            find_contamination(
                create_documents_df(spark, []), create_df(spark, ITEMS, ITEM_SCHEMA)
            )
        )
        == []
    )


def test_invalid_utf8_bytes_act_as_word_separators(spark):
    # The invalid UTF-8 byte is intentional.
    docs_df = spark.sql("SELECT 1 AS doc_id, 'a' || string(X'ff') || 'b c' AS text")
    matches_df = find_contamination(
        docs_df, create_df(spark, [(7, "a b c")], ITEM_SCHEMA)
    )
    assert collect_rows(matches_df, "doc_id", "item_id") == [(1, 7)]


def test_documents_are_not_shuffled(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = get_physical_plan(
        find_contamination(docs_df, create_df(spark, ITEMS, ITEM_SCHEMA))
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_partitions_of_larger_items_require_more_minhash_matches():
    assert (
        1
        < required_minhash_matches(17, 64, 0.8)
        < required_minhash_matches(32, 64, 0.8)
    )
