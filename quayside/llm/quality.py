"""Classify text quality with a factorisation machine over word, structure and metadata features.

The pairwise terms capture feature interactions. For example, a high ratio of repeated words is
normal in a long text but indicates low quality in a short one.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    slice_by_text_bytes,
)
from quayside.llm.factorisation import FactorisationMachine, SparseRows
from quayside.llm.frames import column
from quayside.llm.words import Words, isin_bytes

# Byte classes whose frequencies are used as features: uppercase letters, digits, sentence
# punctuation, exclamation and question marks, other symbols, newlines, and non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,:;'\"",
    b"!?",
    b"#$%&()*+-/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(128, 256)),
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
_NUM_BINS = 12

# Scaled-up features need smaller weights, so on small training sets the model favours structure
# over words.
_STATISTIC_SCALE = 2

# Feature index layout: hashed words, hashed metadata, statistics, then one-hot binned statistics.
_WORD_BUCKETS = 4096
_METADATA_BUCKETS = 1024
_STATISTIC_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
_BIN_OFFSET = _STATISTIC_OFFSET + _NUM_STATISTICS
_NUM_FEATURES = _BIN_OFFSET + _NUM_STATISTICS * _NUM_BINS


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier (about 400 kB) and the SQL expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...] = ()

    def score(self, text: str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        classifier = self.machine

        @F.arrow_udf("double")
        def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            return (
                pa.array(classifier.probabilities(rows)) for rows in _featurise(batches)
            )

        return predict(column(text), _metadata_features(self.metadata))


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a classifier on labelled documents, where ``label`` is 1 for good and 0 for bad.

    ``metadata`` lists column names or SQL expressions. Every distinct value, including null, is a
    separate category, so numeric values should be rounded. Training uses at most ``max_examples``
    documents, sampled by id hash. Only their features are collected to the driver: typically 2 kB
    per document and at most 25 kB.

    Null ids and labels are dropped, and labels are deduplicated. With no training examples, every
    score is 0.5.
    """
    targets_df = labels_df.select(
        column(key).alias("id"), column(label).cast("int").alias("label")
    )
    inputs_df = docs_df.select(
        column(key).alias("id"),
        column(text).alias("text"),
        _metadata_features(metadata).alias("metadata"),
    )
    sort_keys = [F.xxhash64("id"), "label"]
    valid_df = (
        targets_df.filter("label IN (0, 1)")
        .distinct()
        .join(inputs_df, "id", "left_semi")
    )
    sampled_df = F.broadcast(valid_df.orderBy(*sort_keys).limit(max_examples))

    @F.arrow_udf("features array<smallint>, values array<float>")
    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for sparse in _featurise(batches):
            fields = [
                sparse.features.astype(np.int16),
                sparse.values.astype(np.float32),
            ]
            list_arrays = [build_list_array(sparse.bounds, field) for field in fields]
            yield pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    examples = (
        inputs_df.join(sampled_df, "id")
        .select("id", "label", extract_features("text", "metadata").alias("sparse"))
        .orderBy(*sort_keys, "sparse")
        .limit(max_examples)
        .toArrow()
    )
    indices, values = examples["sparse"].combine_chunks().flatten()
    offsets = counts_to_offsets(indices.value_lengths().to_numpy())
    sparse = SparseRows(
        offsets, indices.flatten().to_numpy(), values.flatten().to_numpy()
    )
    classifier = FactorisationMachine.fit(
        sparse, examples["label"].to_numpy(), _NUM_FEATURES
    )
    return QualityModel(classifier, tuple(metadata))


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) columns.

    Rows are scored independently without a shuffle, so ids and duplicates do not affect the scores.
    """
    scored_df = docs_df.withColumn("score", model.score(text))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs_df.filter(model.score(text) >= threshold)


def _metadata_features(expressions: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(index), F.expr(expression).cast("string"))
        for index, expression in enumerate(expressions)
    )
    buckets = (
        F.pmod(value, F.lit(_METADATA_BUCKETS)) + _WORD_BUCKETS for value in hashes
    )
    return F.array(*buckets).cast("array<bigint>")


def _featurise(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[SparseRows]:
    for texts, metadata in batches:
        for chunk in slice_by_text_bytes(texts):
            yield _build_sparse_features(
                Words.of(texts[chunk]), metadata[chunk].flatten().to_numpy()
            )


def _build_sparse_features(words: Words, metadata: np.ndarray) -> SparseRows:
    num_rows = len(words.counts)
    hashes = words.hashes()
    word_row_ids = counts_to_segment_ids(words.counts)
    flat_indices = word_row_ids * _WORD_BUCKETS + (hashes % _WORD_BUCKETS).view(
        np.int64
    )
    flat_indices, term_counts = np.unique(flat_indices, return_counts=True)
    row_ids, buckets = np.divmod(flat_indices, _WORD_BUCKETS)
    term_freqs = term_counts / words.counts[row_ids]

    statistics = np.sqrt(_compute_text_statistics(words, hashes, row_ids, term_freqs))
    bins = np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    stat_ids = np.tile(np.arange(_NUM_STATISTICS), (num_rows, 1))
    categories = np.hstack(
        [metadata.reshape(num_rows, -1), _BIN_OFFSET + stat_ids * _NUM_BINS + bins]
    )
    non_word_indices = np.hstack([_STATISTIC_OFFSET + stat_ids, categories])
    non_word_values = np.hstack(
        [_STATISTIC_SCALE * statistics, np.ones(categories.shape)]
    )

    row_ids = np.concatenate(
        [row_ids, np.repeat(np.arange(num_rows), non_word_indices.shape[1])]
    )
    order = np.argsort(row_ids, kind="stable")
    return SparseRows(
        counts_to_offsets(np.bincount(row_ids)),
        np.concatenate([buckets, non_word_indices.ravel()])[order],
        np.concatenate([np.sqrt(term_freqs), non_word_values.ravel()])[order],
    )


def _compute_text_statistics(
    words: Words, hashes: np.ndarray, row_ids: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute structural statistics for each text, all in the range [0, 1].

    The columns are the byte class frequencies, words per byte, scaled length, and three repetition
    ratios: all duplicate words, consecutive duplicates, and duplicates of the most frequent word.
    ``row_ids`` and ``term_freqs`` describe each text's distinct words.
    """
    num_rows = len(words.counts)
    lengths = np.diff(words.offsets)
    word_counts = np.maximum(words.counts, 1)

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.bounds] = False
    top_repeat_ratio = np.zeros(num_rows)
    np.maximum.at(top_repeat_ratio, row_ids, term_freqs - 1 / word_counts[row_ids])
    return np.column_stack(
        [
            *(
                count_per_text(isin_bytes(words.data, k), words.offsets) / lengths
                for k in _BYTE_CLASSES
            ),
            words.counts / lengths,
            np.minimum(np.log2(word_counts) / 16, 1) ** 2,
            (words.counts - np.bincount(row_ids, minlength=num_rows)) / word_counts,
            count_per_text(repeats_previous, words.bounds) / word_counts,
            top_repeat_ratio,
        ]
    )
