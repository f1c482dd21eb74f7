"""URL allowlist and blocklist matching by host and path, using a sorted digest array.

Each rule, and each host that has rules, is an entry keyed by the XXH64 hash of its text. Entries
are sorted by key and written to Arrow files, which each executor fetches once and its workers
memory-map. Each batch of URLs is looked up by vectorized binary search: first the hosts and their
parent domains, then the path prefixes whose lengths are listed in the matching host entries. Every
match is verified against the entry's stored text, so hash collisions cannot affect a verdict.
"""

import string
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import counts_to_segment_ids, concat_ranges
from quayside.llm.frames import column, unpack_row, pack_row
from quayside.scratch import materialize, create_scratch_folder

# Must match the seed of Spark's built-in xxhash64, which computes the stored keys.
_SEED = 42

_FILE_BYTES = 32 << 20
_ENTRY_BYTES = 32

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class DigestArray:
    """A lookup table of entries sorted by ``key``, the digest of each entry's ``text``."""

    def __init__(self, parts: Sequence[pa.RecordBatch]):
        """Partition ``i`` must contain the entries where ``key % len(parts) == i``."""
        self._parts = parts

    def find(self, texts: Sequence[str]) -> Iterator[tuple[int, dict]]:
        """Yield ``(index, entry)`` for each item of ``texts`` that has a matching entry."""
        digests = (xxhash.xxh64_intdigest(text, _SEED) for text in texts)
        keys = np.fromiter(digests, np.uint64, len(texts)).view(np.int64)
        queries = pa.array(texts, pa.large_string())
        partition_ids = keys % len(self._parts)
        for partition_id, partition in enumerate(self._parts):
            query_indices = np.flatnonzero(partition_ids == partition_id)
            stored_keys = partition["key"].to_numpy()
            starts = stored_keys.searchsorted(keys[query_indices])
            counts = stored_keys.searchsorted(keys[query_indices], "right") - starts
            query_indices = query_indices[counts_to_segment_ids(counts)]
            entries = partition.take(concat_ranges(starts, counts))
            is_match = pc.equal(entries["text"], queries.take(query_indices))
            matched_indices = pc.filter(query_indices, is_match).to_pylist()
            yield from zip(matched_indices, entries.filter(is_match).to_pylist())


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url: str = "url",
    max_array_bytes: int = 8 << 30,
) -> DataFrame:
    """Add columns for each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, includes any port, and
    has A-Z lowercased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. Rows are classified independently, so ids and duplicates have no effect.

    A rule ``(host, path, verdict)`` matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest match takes precedence, with ties broken by the longer host.
    Unmatched URLs get the ``default`` verdict. A null rule path is treated as empty, and rules
    without a host or verdict are ignored. For the same host and path, block overrides allow.

    The digest array is written under ``spark.checkpoint.dir`` and must remain there while the
    application runs. If it would exceed ``max_array_bytes``, the rules are applied with a shuffle
    join instead of being distributed to every executor.
    """
    url_parts = [
        F.nvl(F.regexp_extract(column(url), _HOST_AND_PATH, n), F.lit(""))
        for n in (1, 2)
    ]
    rows = pages.select(
        pack_row(),
        _lowercase_host(url_parts[0]).alias("host"),
        url_parts[1].alias("path"),
    )
    entries = materialize(_build_rule_entries(rules), "url-rules")
    array_bytes, max_host_length = entries.selectExpr(
        f"nvl(sum(octet_length(text) + {_ENTRY_BYTES}), 1)", "nvl(max(host_length), 0)"
    ).first()
    if array_bytes <= max_array_bytes:
        files = _distribute_entries(entries, ceil(array_bytes / _FILE_BYTES))
        classified = rows.withColumn("best", _match_by_lookup(files, max_host_length))
    else:
        classified = _match_by_join(rows, entries)
    verdict = F.nvl("best.verdict", F.lit(default))
    classified = classified.withColumns(
        {"rule": F.col("best.text"), "verdict": verdict}
    )
    return unpack_row(classified, ["host", "path", "rule", "verdict"])


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Build one entry per host and path. Host-only entries list the path lengths of their rules."""
    is_malformed = F.expr("contains(host, '/') OR left(path, 1) NOT IN ('', '/')")
    validation_error = F.raise_error(
        F.concat(F.lit("a rule's path must start at its first /: "), "host")
    )
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        F.when(is_malformed, validation_error)
        .otherwise(_lowercase_host(F.col("host")))
        .alias("host"),
        F.nvl("path", F.lit("")).alias("path"),
        "verdict",
    )
    entries_expr = """inline(array(
        struct(host AS text, string(NULL) AS verdict, length(path) AS path_length),
        struct(host || path AS text, verdict, int(NULL) AS path_length)))"""
    return (
        valid_rules.selectExpr("length(host) AS host_length", entries_expr)
        .groupBy("text", "host_length")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("path_length").alias("path_lengths"),
        )
        .withColumn("key", F.xxhash64("text"))
    )


def _distribute_entries(entries: DataFrame, parts: int) -> list[str]:
    """Write the digest array one bounded partition at a time and distribute it to all executors."""
    spark = entries.sparkSession
    partitioned = entries.withColumn("part", F.pmod("key", F.lit(parts)))
    partitioned = materialize(partitioned.sort("part", "key"), "url-keys")
    folder = create_scratch_folder(spark, "url-array")
    filenames = [f"{folder.name}-{partition_id}.arrow" for partition_id in range(parts)]
    for partition_id, filename in enumerate(filenames):
        table = (
            partitioned.filter(F.col("part") == partition_id)
            .drop("part")
            .toArrow()
            .sort_by("key")
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write(
                pa.record_batch(
                    [c.combine_chunks() for c in table.columns], table.schema
                )
            )
        folder.write_bytes(filename, sink.getvalue().to_pybytes())
        spark.sparkContext.addFile(folder.child(filename))
    return filenames


def _match_by_lookup(files: list[str], max_host_length: int) -> Column:
    @F.arrow_udf("text string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        readers = (
            pa.ipc.open_file(pa.memory_map(SparkFiles.get(filename)))
            for filename in files
        )
        digest_array = DigestArray([reader.get_batch(0) for reader in readers])
        for hosts, paths in batches:
            best_rules = _find_best_rules(
                digest_array, hosts.to_pylist(), paths.to_pylist(), max_host_length
            )
            yield pa.array(
                best_rules, pa.struct([("text", pa.string()), ("verdict", pa.string())])
            )

    return match_rules("host", "path")


def _find_best_rules(
    digest_array: DigestArray, hosts: list[str], paths: list[str], max_host_length: int
) -> list[dict | None]:
    domains = [
        (row, d)
        for row, host in enumerate(hosts)
        for d in _get_domain_suffixes(host, max_host_length)
    ]
    row_indices, prefixes = [], []
    for index, entry in digest_array.find([domain for _, domain in domains]):
        row, domain = domains[index]
        lengths = [
            length for length in entry["path_lengths"] if length <= len(paths[row])
        ]
        row_indices += [row] * len(lengths)
        prefixes += [domain + paths[row][:length] for length in lengths]

    matches = [
        (row_indices[index], entry)
        for index, entry in digest_array.find(prefixes)
        if entry["verdict"]
    ]
    best_rules = dict(
        sorted(
            matches, key=lambda match: (len(match[1]["text"]), match[1]["host_length"])
        )
    )
    return [best_rules.get(row) for row in range(len(hosts))]


def _get_domain_suffixes(host: str, max_length: int) -> list[str]:
    """Return the host and its parent domains, excluding any longer than ``max_length``."""
    labels = host[-max_length - 1 :].split(".")
    return [
        ".".join(labels[start:]) for start in range(len(host) > max_length, len(labels))
    ]


def _match_by_join(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Run the two ``_find_best_rules`` lookups as joins, once per distinct host and path."""
    labels = F.split("host", r"\.")
    domains = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, 1 << 30), ".")
    )
    prefixes = (
        rows.select("host", "path")
        .distinct()
        .withColumn("text", F.explode(domains))
        .join(entries.select("text", "path_lengths"), "text")
        .selectExpr("host", "path", "text", "explode(path_lengths) AS length")
        .selectExpr("host", "path", "text || left(path, length) AS text")
    )
    best_rules = (
        prefixes.join(entries.filter("verdict IS NOT NULL"), "text")
        .groupBy("host", "path")
        .agg(
            F.max(F.struct(F.length("text"), "host_length", "text", "verdict")).alias(
                "best"
            )
        )
    )
    return rows.join(materialize(best_rules, "url-verdicts"), ["host", "path"], "left")
