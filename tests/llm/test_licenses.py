import re
from random import Random

import pytest

from quayside.llm.license_notices import NOTICES
from quayside.llm.licenses import (
    LshBanding,
    min_window_similarity,
    scan_licenses,
    standard_templates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_rows

TEMPLATE_SCHEMA = "license string, text string"
STANDARD_TEMPLATES = [(name, text) for name, texts in NOTICES.items() for text in texts]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(rows, templates):
    best_scores = {}
    template_shingles = [(name, shingles(text)) for name, text in templates if text]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for name, required in template_shingles:
            best_scores[doc_id, name] = max(
                best_scores.get((doc_id, name), 0),
                len(required & doc_shingles) / len(required),
            )
    return {
        (*key, containment)
        for key, containment in best_scores.items()
        if containment >= 0.8
    }


def make_licensed_documents(templates):
    """Yield documents containing full, truncated or edited templates at varying offsets."""
    rng = Random(2)
    for doc_id in range(400):
        words = templates[doc_id % len(templates)][1].split()
        if doc_id % 3 == 1:
            words = words[: round(len(words) * rng.uniform(0.7, 1))]
        if doc_id % 5 == 2:
            words[rng.randrange(len(words))] = "edited"
        comment = "\n # ".join(words).upper()
        yield doc_id, f"{generate_text(doc_id, doc_id % 13)} {comment} {generate_text(-doc_id, doc_id % 7 * 9)}"
    yield from [
        (None, templates[0][1]),
        (500, templates[1][1]),
        (500, templates[1][1]),
        *EDGE_CASE_ROWS,
    ]
    yield 501, f"{EDGE_CASE_ROWS[-1][1]} {templates[-1][1]}"


def test_standard_notices_match_brute_force_without_python_udfs(spark):
    rows = list(make_licensed_documents(STANDARD_TEMPLATES))
    matches_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows)),
        standard_templates(spark),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )
    assert sorted(collect_rows(matches_df), key=str) == sorted(
        brute_force_license_matches(rows, STANDARD_TEMPLATES), key=str
    )


def test_long_templates_match_brute_force_with_multi_row_bands(spark):
    # Synthetic license texts.
    templates = [
        (f"own-{length}", generate_text(f"own {length}", length))
        for length in (40, 90, 700)
    ]
    rows = list(make_licensed_documents(templates))
    templates_df = create_df(
        spark, [*templates, templates[0], ("blank", None)], TEMPLATE_SCHEMA
    )
    assert LshBanding.that_finds(min_window_similarity(38, 1.0), 1e-6).rows > 1
    matches_df = scan_licenses(
        create_documents_df(spark, rows), templates_df, threshold=1.0
    )
    assert set(collect_rows(matches_df)) == {
        match for match in brute_force_license_matches(rows, templates) if match[2] == 1
    }


@pytest.mark.parametrize("jaccard", [0.05, 0.125, 0.5, 0.9, 1.0])
def test_lsh_banding_meets_target_collision_probability(jaccard):
    assert (
        LshBanding.that_finds(jaccard, 1e-6).collision_probability(jaccard) >= 1 - 1e-6
    )


def test_empty_inputs_return_no_matches_and_short_templates_raise(spark):
    docs_df = create_documents_df(spark, [(1, "All rights reserved")])
    assert (
        collect_rows(scan_licenses(docs_df, create_df(spark, [], TEMPLATE_SCHEMA)))
        == []
    )
    assert (
        collect_rows(
            scan_licenses(create_documents_df(spark, []), standard_templates(spark))
        )
        == []
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            docs_df, create_df(spark, [("MIT", "MIT License")], TEMPLATE_SCHEMA)
        )
