"""Helpers for building test documents. All text is synthetic."""

from random import Random

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "variant",
    "positions",
    "kept",
    "fields",
    "copy",
    "digest",
    "a.b",
]


def generate_text(seed, num_words, vocab_size=5000):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "Two\u00a0Words Ünï\x00code 🦜"),
    (9006, "x" * 300_000),
    (-9007, generate_text("long", 120_000)),
]


def create_documents_df(spark, rows, num_partitions=3):
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using brute-force label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
