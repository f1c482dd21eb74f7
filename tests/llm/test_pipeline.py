import pytest

import corpus_pipeline
from quayside.llm.queries import load_piece_tokenizer, recorded
from quayside.llm.tokenization import detokenize
from quayside.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows

pytestmark = pytest.mark.usefixtures("model_path")


def with_document_metadata(docs_df):
    return docs_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    labeled_df = recorded(spark, data_dir).join(
        recorded(spark, data_dir, "labels"), "doc_id"
    )
    words = " ".join(
        t for (t,) in sorted(collect_rows(labeled_df.filter("quality = 1"), "text"))
    ).split()
    # Synthetic text: take every 41st word of the high-quality documents so no original passage remains.
    a, b, c, d, passage = (" ".join(words[start::41][:400]) for start in range(5))
    benchmark_text = recorded(spark, data_dir, "benchmark").first()["text"]
    rows = [
        (1, f"{a}\n{passage}"),
        (2, f"{a}\n{passage}"),
        (3, f"{passage}\n{b}"),
        (4, c),
    ]
    rows += [
        (5, f"{d} {benchmark_text}"),
        (6, a.upper().replace(" ", "!! ")),
        (7, passage),
    ]

    docs_df, ids_by_stage = with_document_metadata(create_documents_df(spark, rows)), []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_rows(docs_df, "doc_id"))
        )
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 7],
        [1, 3, 4, 5, 7],
        [1, 3, 4, 5],
        [1, 3, 4],
        [1, 3, 4],
    ]
    decoded = collect_rows(
        detokenize(docs_df, load_piece_tokenizer(spark)), "doc_id", "text", "n_chars"
    )
    assert sorted(decoded) == [
        (doc_id, text, len(text)) for doc_id, text in (rows[0], (3, b), (4, c))
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(1, 30)),
        (None, None),
        (2, generate_text(2, 30)),
        (2, generate_text(2, 30)),
    ]
    docs_df = with_conflicting_columns(
        with_document_metadata(create_documents_df(spark, rows))
    )
    docs_df = docs_df.selectExpr("*", "'mine' AS n_removed", "'mine' AS score")
    result_df = stage(spark, docs_df, data_dir)
    assert set(collect_multiset(result_df, "n_removed", "score", "row")) <= {
        ("mine", "mine", "row")
    }
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert (
        collect_rows(stage(spark, materialize(docs_df.limit(0), "empty"), data_dir))
        == []
    )


def test_full_pipeline_retains_most_documents(spark, data_dir):
    id_counts = collect_multiset(corpus_pipeline.run(spark, data_dir), "doc_id")
    assert set(id_counts.values()) == {1}
    assert 0.6 < len(id_counts) / recorded(spark, data_dir).count() < 0.9
