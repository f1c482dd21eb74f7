"""Queries that run each training-data operator on a stored dataset. All take ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. Constants ending in ``_SQL`` are independent reference implementations in DuckDB SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import find_contamination
from quayside.llm.embeddings import cluster_embeddings
from quayside.llm.licenses import scan_licenses, standard_templates
from quayside.llm.quality import QualityModel, score_quality, train_quality_model
from quayside.llm.shards import write_shuffled_shards
from quayside.llm.simhash import cluster_by_simhash
from quayside.llm.substrings import remove_repeated_passages
from quayside.llm.tokenization import PieceTokenizer, tokenize
from quayside.llm.urls import classify_urls
from quayside.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"

# The classifier's only metadata feature: the reported document length, bucketed by powers of two.
LENGTH_CLASS = "floor(log2(n_chars))"

URL_RULES = """VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')"""

SHARDS = 24


def recorded(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the stored labels, excluding the holdout set."""
    labels_df = recorded(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(
        recorded(spark, data_dir), labels_df, metadata=[LENGTH_CLASS]
    )


def load_piece_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> PieceTokenizer:
    """Load the 32,000-piece tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return PieceTokenizer(spark, f"{folder}/{PIECE_MODEL}")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a standard license notice, with the detected license."""
    return scan_licenses(recorded(spark, data_dir), standard_templates(spark))


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, with SentencePiece parity and round-trip checks."""
    encoded_df = tokenize(
        recorded(spark, data_dir), load_piece_tokenizer(spark), verify=True
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scored_df = score_quality(
        recorded(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of what remains."""
    deduped_df = remove_repeated_passages(
        recorded(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = F.regexp_replace(
        F.nvl("text", F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
    )
    text_digest = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", text_digest)


EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON r.other = l.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id"""


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest id in its connected component."""
    return cluster_embeddings(recorded(spark, data_dir, "embeddings"))


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(says, 'allow') AS verdict
FROM parts LEFT JOIN ({URL_RULES}) rules(domain, prefix, says)
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules_df = spark.sql(URL_RULES).toDF("host", "path", "verdict")
    classified_df = classify_urls(
        recorded(spark, data_dir, "pages").select("page_id", "url"), rules_df
    )
    return classified_df.drop("url")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards and return each document's shard and slot."""
    output_path = create_scratch_folder(spark, "shards").uri
    text_bytes = F.nvl("text", F.lit("")).cast("binary")
    return write_shuffled_shards(recorded(spark, data_dir), output_path, SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return cluster_by_simhash(recorded(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and amount of overlap."""
    return find_contamination(
        recorded(spark, data_dir), recorded(spark, data_dir, "benchmark")
    )
