"""Tests for URL classification. All URLs are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quayside.llm import urls
from quayside.llm.urls import DigestArray, classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_rows

RULE_SCHEMA = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "a.test/x",
    "://",
    "http://A.TEST",
    "http://É.test/X?/y#z",
    "?u=://a.test#/x",
]
EDGE_CASE_URLS += [
    "http://a.test:80/x",
    "http://ba.test/\nx",
    f"http://{'a.' * 300}test/{'x' * 100_000}",
]


def brute_force_rule_match(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("max_array_bytes", [1 << 30, 0])
def test_array_lookup_and_join_verdicts_match_brute_force(
    spark, monkeypatch, max_array_bytes
):
    monkeypatch.setattr(urls, "_FILE_BYTES", 2000)
    rng = Random(4)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab"], k=rng.randrange(4))
        path = "".join(rng.choices(["/", "/x", "/é🦜"], k=rng.randrange(4)))
        return ".".join([*labels, rng.choice(["test", "invalid"])]), path

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    page_urls = [
        f"https://{''.join(generate_host_and_path())}" for _ in range(1500)
    ] + EDGE_CASE_URLS
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("test", "/x/x/x/x", None),
    ]
    rules_df = create_df(
        spark, [*rules, *invalid_rules, ("BA.Test", None, "block")], RULE_SCHEMA
    )
    pages_df = with_conflicting_columns(create_df(spark, zip(page_urls), "url string"))

    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 AS host"), rules_df, max_array_bytes=max_array_bytes
    )
    expected = Counter(
        brute_force_rule_match(url, [*rules, ("ba.test", "", "block")])
        for url in page_urls
    )
    assert (
        collect_multiset(classified_df, "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_resolves_hash_collisions_by_comparing_stored_text():
    key = np.uint64(xxhash.xxh64_intdigest("a.test", 42)).astype(np.int64)
    for texts, expected in (["b.test", "a.test", "c.test"], ["a.test"]), (
        ["b.test"],
        [],
    ):
        digest_array = DigestArray(
            [pa.record_batch({"key": [key] * len(texts), "text": texts})]
        )
        assert [
            entry["text"] for _, entry in digest_array.find(["z.test", "a.test"])
        ] == expected


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    pages_df = create_df(spark, [("http://a.test/",)], "url string")
    empty_rules_df = create_df(spark, [], RULE_SCHEMA)
    assert collect_rows(
        classify_urls(pages_df, empty_rules_df, "block"), "rule", "verdict"
    ) == [(None, "block")]
    assert collect_rows(classify_urls(pages_df.limit(0), empty_rules_df)) == []


def test_rejects_rule_with_path_in_host(spark):
    with pytest.raises(Exception, match="must start at its first /"):
        classify_urls(
            create_df(spark, [], "url string"),
            create_df(spark, [("a.test/x", "", "block")], RULE_SCHEMA),
        )
