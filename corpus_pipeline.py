"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. ``sf_dir`` contains the Parquet tables ``documents``,
``labels`` and ``benchmark``. Every stage returns an empty table for empty input.

To run as a resumable job: ``spark-submit corpus_pipeline.py <tables> <output>``.
"""

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folder import Folder, ManagedFolder, escape_glob
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.frames import unpack_row
from quayside.llm.quality import drop_low_quality
from quayside.llm.queries import load_piece_tokenizer, fit_quality_model, recorded
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.substrings import remove_repeated_passages
from quayside.llm.tokenization import tokenize
from quayside.scratch import create_scoped_folder, scratch_scope
from quayside.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled ``documents``.

    Rows are scored independently, and null text is treated as empty.
    """
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked if their SimHashes over three-word shingles are within Hamming distance 2.
    Null and blank texts form one cluster, null ids sort last, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id.

    ``n_chars`` is recomputed for modified texts, and documents that lose all words are dropped.
    Null, empty and short texts are unchanged. Rows with the same id are not deduplicated against
    each other.
    """
    # Pack the other columns into a struct to avoid name collisions with the operator's output.
    packed_row = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_passages(
        docs.select(packed_row, "doc_id", "text"), window=13
    )
    deduped_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(deduped_df.withColumn("n_chars", length), ["text", "n_chars"])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Rows are checked independently; null and empty texts are kept.
    """
    return drop_contaminated(docs, recorded(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ``token_ids`` and their count ``n_tokens``.

    Empty text yields no ids, and null text yields null. Input columns with these names are
    overwritten.
    """
    return tokenize(docs, load_piece_tokenizer(spark)).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Each output is deleted once the next is written, so scratch space never holds more than two.
    """
    docs = recorded(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scoped_folder(spark, name)
        _write_stage(stage, docs, sf_dir, folder)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(escape_glob(folder.uri))
        previous_folder = folder
    return docs


class StageResult(NamedTuple):
    """A stage's output path, its row count, and whether it was reused from an earlier run."""

    name: str
    path: str
    rows: int
    reused: bool


def run_resumably(spark: SparkSession, sf_dir: str, output: str) -> list[StageResult]:
    """Like ``run``, but persist each stage's result under ``output`` and skip completed stages.

    A result is reused only if it was fully written from the same input: changing an input file or
    rerunning a stage invalidates all downstream stages. Use a new ``output`` after changing the
    code or the tokenizer. Files from earlier runs are never deleted.
    """
    root, results = Folder(spark, output), []
    docs = recorded(spark, sf_dir)
    version = _input_version(spark, sf_dir)
    for name, stage in STAGES:
        label = f"{name}-{xxhash.xxh64_hexdigest(version)}"
        attempts = (attempt for attempt in root.names() if attempt.startswith(label))
        version = next(
            (attempt for attempt in attempts if root.exists(f"{attempt}/_SUCCESS")),
            None,
        )
        reused = version is not None
        if not reused:
            folder = ManagedFolder(spark, root.uri, label)
            _write_stage(stage, docs, sf_dir, folder)
            version = folder.name
        docs = spark.read.parquet(escape_glob(root.child(version)))
        results.append(StageResult(name, root.child(version), docs.count(), reused))
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help=f"the folder of the tables {', '.join(_INPUT_TABLES)}"
    )
    parser.add_argument(
        "output", help="a shared folder for the results; give it again to resume"
    )
    options = parser.parse_args(argv)
    for name, path, rows, reused in run_resumably(
        build_session(), options.tables, options.output
    ):
        print(f"{name}: {rows} rows {'reused from' if reused else 'written to'} {path}")


@scratch_scope()
def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, folder: Folder) -> None:
    """Write a stage's output, then clean up its intermediate tables."""
    stage(docs.sparkSession, docs, sf_dir).write.parquet(folder.uri)


def _input_version(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint of the input files' paths, sizes and modification times."""
    paths = [f"{sf_dir}/{table}.parquet" for table in _INPUT_TABLES]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


if __name__ == "__main__":
    main()
