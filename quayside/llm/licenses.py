"""Detect license texts and notices in documents using only built-in Spark functions.

A notice is a small fraction of its document, so whole-document similarity cannot detect it.
Documents and templates are instead split into short overlapping windows of shingles. A template is
a candidate if one of its windows shares a MinHash LSH band with a document window. Candidates are
then verified by computing their exact shingle containment in the whole document.

Everything from the word arrays to the band lookup runs in one whole-stage codegen loop, and only
matches are shuffled.
"""

from dataclasses import dataclass
from math import ceil, log
from random import Random
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import column, id_rank
from quayside.llm.license_notices import NOTICES
from quayside.scratch import materialize

# Window size and the step between consecutive document windows, both in shingles.
WINDOW, STRIDE = 8, 6

_MAX_HASHES = 128
_MAX_BROADCAST_ROWS = 1_000_000

_DOCUMENT_KEY = ["rank", "text_hash"]


@dataclass(frozen=True)
class LshBanding:
    """LSH configuration with ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    @classmethod
    def that_finds(cls, jaccard: float, miss_probability: float) -> Self:
        """Return the most selective banding that meets ``miss_probability`` at ``jaccard``.

        Stays within the hash budget where possible.
        """
        best = None
        for rows in range(1, _MAX_HASHES + 1):
            bands = (
                ceil(log(miss_probability) / log(1 - jaccard**rows))
                if jaccard < 1
                else 1
            )
            if best and (bands * rows > _MAX_HASHES or rows > WINDOW):
                break
            best = cls(bands, rows)
        return best

    def collision_probability(self, jaccard: float) -> float:
        return 1 - (1 - jaccard**self.rows) ** self.bands

    def multipliers(self) -> Column:
        """Return the odd 31-bit multipliers that define each band's hash functions."""
        rng = Random(0)
        return F.lit(
            [
                [rng.getrandbits(31) | 1 for _ in range(self.rows)]
                for _ in range(self.bands)
            ]
        )


def min_window_similarity(num_shingles: int, threshold: float) -> float:
    """Return a lower bound on the best window-pair Jaccard similarity for an edited template.

    Missing shingles split the edited copy into contiguous runs, and document window boundaries
    split the longest run further.
    """
    min_matches = next(
        n for n in range(1, num_shingles + 1) if n / num_shingles >= threshold
    )
    longest_run = ceil(min_matches / (num_shingles - min_matches + 1))
    overlap = min(longest_run, WINDOW, ceil((longest_run + WINDOW - STRIDE) / 2))
    return overlap / (WINDOW + min(num_shingles, WINDOW) - overlap)


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in license notices as ``(license, text)`` rows."""
    rows = (
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, texts in NOTICES.items()
        for text in texts
    )
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def scan_licenses(
    docs_df: DataFrame,
    templates_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 3,
    miss_probability: float = 1e-6,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per id and detected ``license``, with its highest template ``containment``.

    A ``(license, text)`` template matches a document that contains at least ``threshold`` of its
    distinct shingles. Words are case-insensitive runs of letters and digits. LSH is tuned so that
    a template edited down to the threshold is missed with probability at most ``miss_probability``.

    Null, empty and very short texts never match. Duplicate rows are reported once, and null ids are
    grouped as one id. Templates without words are ignored; a template shorter than one shingle
    raises ``ValueError``.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1 and shingle_words >= 1):
        raise ValueError("threshold, miss_probability or shingle_words is out of range")
    template_words_df = templates_df.select(
        F.xxhash64("license", "text").alias("template"),
        "license",
        _extract_words(F.col("text")),
    )
    valid_templates_df = materialize(
        template_words_df.filter("size(words) > 0").distinct(), "templates"
    )
    num_shingles = F.size("words") - shingle_words + 1
    min_shingles, total_shingles = valid_templates_df.agg(
        F.nvl(F.min(num_shingles), F.lit(1)), F.nvl(F.sum(num_shingles), F.lit(0))
    ).first()
    if min_shingles < 1:
        raise ValueError(f"every template needs at least {shingle_words} words")
    # Only the first few template sizes need checking, as the bound improves beyond them.
    similarity = min(
        min_window_similarity(min_shingles + extra, threshold) for extra in range(64)
    )
    banding = LshBanding.that_finds(similarity, miss_probability)

    index_df = _compute_band_keys(
        valid_templates_df, ["template"], banding, shingle_words, stride=1
    ).distinct()
    keyed_df = docs_df.select(
        column(key).alias("id"),
        id_rank(key).alias("rank"),
        F.hash(column(text)).alias("text_hash"),
        column(text).alias("text"),
    )
    words_df = keyed_df.select(*_DOCUMENT_KEY, _extract_words(F.col("text")))
    matches_df = _compute_band_keys(
        words_df, _DOCUMENT_KEY, banding, shingle_words, STRIDE
    ).join(_broadcast_if_small(index_df, total_shingles * banding.bands), "band_key")
    candidates_df = materialize(
        matches_df.select(*_DOCUMENT_KEY, "template").distinct(), "candidates"
    )

    doc_candidates_df = candidates_df.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list("template").alias("templates")
    )
    template_shingles_df = valid_templates_df.select(
        "template", "license", _build_shingles(shingle_words).alias("needed")
    )
    containment = F.size(F.array_intersect("held", "needed")) / F.size("needed")
    return (
        keyed_df.join(
            _broadcast_if_small(doc_candidates_df, candidates_df.count()), _DOCUMENT_KEY
        )
        .select("id", "templates", _extract_words(F.col("text")))
        .select("id", "templates", _build_shingles(shingle_words).alias("held"))
        .select("id", "held", F.explode("templates").alias("template"))
        .join(_broadcast_if_small(template_shingles_df, total_shingles), "template")
        .groupBy(F.col("id").alias(key), "license")
        .agg(F.max(containment).alias("containment"))
        .filter(F.col("containment") >= threshold)
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0).alias(
        "words"
    )


def _build_shingles(shingle_words: int) -> Column:
    """Return the distinct shingles of ``words``, which must be at least one shingle long."""
    starts = F.sequence(F.lit(1), F.size("words") - shingle_words + 1)
    return F.array_distinct(
        F.transform(
            starts,
            lambda start: F.concat_ws(" ", F.slice("words", start, shingle_words)),
        )
    )


def _compute_band_keys(
    df: DataFrame,
    key_cols: list[str],
    banding: LshBanding,
    shingle_words: int,
    stride: int,
) -> DataFrame:
    """Return one ``band_key`` row per LSH band and sliding window over the ``words`` column."""
    last_shingle = F.size("words") - shingle_words
    last_start = F.greatest(last_shingle - WINDOW + stride, F.lit(0))
    starts = F.when(last_shingle >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))

    def hash_shingle(offset: int) -> Column:
        first_word = F.least(F.col("start") + offset, last_shingle)
        words = (F.get("words", first_word + i) for i in range(shingle_words))
        return F.xxhash64(*words).bitwiseAND(0x7FFF_FFFF).alias(f"shingle_{offset}")

    def compute_minhash(row: int) -> Column:
        products = (
            F.col(f"shingle_{offset}") * F.col(f"row_{row}") for offset in range(WINDOW)
        )
        return F.least(*(product.bitwiseAND(0x7FFF_FFFF) for product in products))

    band_rows = range(banding.rows)
    return (
        df.select(*key_cols, "words", F.explode(starts).alias("start"))
        .select(*key_cols, *map(hash_shingle, range(WINDOW)))
        .withColumn("band", F.explode(banding.multipliers()))
        .withColumns(
            {f"row_{row}": F.get("band", row).cast("bigint") for row in band_rows}
        )
        .select(
            *key_cols,
            F.xxhash64("row_0", *map(compute_minhash, band_rows)).alias("band_key"),
        )
    )


def _broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    return F.broadcast(df) if row_count_bound <= _MAX_BROADCAST_ROWS else df
