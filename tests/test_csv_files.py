"""Tests for CSV readers. Whole-file reads and split reads must return the same rows."""

import bz2
import gzip

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.folder import escape_glob
from quayside.functions.csv_text import Quoting
from quayside.plans.audits import damaged_uploads
from quayside.plans.loads import ingest_files
from quayside.schemas import ARTIST_CSV_SCHEMA, UPLOAD_SCHEMA
from quayside.sources import contents, csv_files
from quayside.sources.csv_files import CsvFiles
from quayside.sources.readers import read_csv_inferred, read_csv_strings, read_csv_typed
from tests import awkward
from tests.support import (
    SONG_CSV_SCHEMA,
    collect_multiset,
    create_df,
    max_partition_fraction,
    collect_rows,
    make_songs_csv,
)

READERS = {
    "typed": lambda files: files.typed(ARTIST_CSV_SCHEMA).select(
        "file_id", *ARTIST_CSV_SCHEMA.names
    ),
    "strings": lambda files: files.strings(["_c0", "followers"]).select(
        "_c0", "followers"
    ),
    "lines": lambda files: files.lines(mark_files=True).select("object_key", "line"),
    "headers": lambda files: files.with_header()
    .describe()
    .select("file_id", "header_line"),
    "counts": lambda files: files.with_line_count()
    .describe()
    .select("file_id", "data_lines"),
}


@pytest.fixture
def tiny_splits(monkeypatch, settings):
    """Lower the size thresholds so small test files count as large and are read in splits."""
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 4)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.mark.parametrize("reading", READERS)
def test_split_read_matches_whole_file_read(spark, dock, tiny_splits, reading):
    uploads_df = create_df(spark, awkward.TABLES["landed_files"], UPLOAD_SCHEMA)
    dock.landing.land(uploads_df)
    split_files = CsvFiles.fetch(dock.landing.uploads())
    read = READERS[reading]
    assert split_files.large_paths
    expected = collect_multiset(read(CsvFiles(uploads_df)))
    assert collect_multiset(read(split_files)) == expected
    assert collect_multiset(read(CsvFiles.from_rows(uploads_df))) == expected


@pytest.mark.parametrize("reading", READERS)
def test_chunked_read_matches_whole_file_read(spark, dock, monkeypatch, reading):
    monkeypatch.setattr(contents, "_PIECE_BYTES", 2)
    monkeypatch.setattr(contents, "_HEADER_BYTES", 1)
    uploads_df = create_df(spark, awkward.TABLES["landed_files"], UPLOAD_SCHEMA)
    dock.landing.land(uploads_df)
    actual, expected = (
        collect_multiset(READERS[reading](f))
        for f in (dock.landing.files(), CsvFiles(uploads_df))
    )
    assert set(actual) == set(expected)
    assert actual == expected or reading == "lines"


def test_doubled_quotes_parse_identically_in_large_and_small_files(
    spark, dock, monkeypatch, tiny_splits
):
    monkeypatch.setattr(contents, "_PIECE_BYTES", 2)
    uploads_df = create_df(spark, awkward.TABLES["quoted_files"], UPLOAD_SCHEMA)
    dock.landing.land(uploads_df)
    large_file_rows, small_file_rows = (
        collect_multiset(
            files.typed(ARTIST_CSV_SCHEMA, Quoting.DOUBLED), *ARTIST_CSV_SCHEMA.names
        )
        for files in (dock.landing.files(), CsvFiles(uploads_df))
    )
    assert large_file_rows == small_file_rows


def test_single_large_content_row_is_parsed_across_partitions(
    spark, tiny_splits, many_tasks
):
    uploads_df = create_df(spark, [(make_songs_csv(*range(400)),)], "content string")
    assert (
        max_partition_fraction(
            CsvFiles.from_rows(uploads_df, spread=True).typed(SONG_CSV_SCHEMA)
        )
        < 0.2
    )


def test_large_load_is_partitioned_evenly_in_key_order(dock, monkeypatch, many_tasks):
    monkeypatch.setattr(csv_files, "_TASK_BYTES", 100_000)
    dock.land({f"{'aab'[i % 3]}_{i}.csv": make_songs_csv(i) for i in range(60)})
    df = CsvFiles.fetch(dock.landing.uploads()).typed(SONG_CSV_SCHEMA)
    key_partitions = sorted(collect_rows(df, "object_key", F.spark_partition_id()))
    partition_ids = [partition_id for _, partition_id in key_partitions]
    assert len(key_partitions) == 60
    assert partition_ids == sorted(partition_ids)
    assert max(map(partition_ids.count, partition_ids)) <= 4


@pytest.mark.parametrize("quoting", Quoting)
def test_reads_compressed_files(spark, dock, quoting):
    csv_bytes = make_songs_csv("packed").encode()
    zstd_bytes = pa.compress(csv_bytes, "zstd", asbytes=True)
    compressed_files = {
        "a.gz": gzip.compress(csv_bytes),
        "a.bz2": bz2.compress(csv_bytes),
        "a.zst": zstd_bytes,
    }
    fetched_files = dock.put(
        {**compressed_files, "b.csv": make_songs_csv("plain"), "empty.gz": b""}
    ).files()
    df = read_csv_typed(
        spark, escape_glob(dock.path("store")), SONG_CSV_SCHEMA, quoting
    )
    assert collect_multiset(df) == {(0, "packed", 1): 3, (0, "plain", 1): 1}
    assert collect_multiset(
        fetched_files.typed(SONG_CSV_SCHEMA, quoting), *SONG_CSV_SCHEMA.names
    ) == collect_multiset(df)
    assert not fetched_files.large_paths


@pytest.mark.parametrize("whole_file_bytes", [4, 1 << 20])
def test_reads_hidden_files_and_detects_codec_from_content(
    spark, dock, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    files = {
        name: make_songs_csv(name) for name in ("_a.csv", ".b", "_in/c", "plain.gz")
    }
    dock.put(
        {**files, "packed.csv": gzip.compress(make_songs_csv("packed.csv").encode())}
    )
    input_dir = escape_glob(dock.path("store"))
    expected = {(n,): 1 for n in [*files, "packed.csv"]}
    assert (
        collect_multiset(read_csv_typed(spark, input_dir, SONG_CSV_SCHEMA), "title")
        == expected
    )
    assert collect_multiset(read_csv_strings(spark, input_dir), "title") == expected
    assert collect_multiset(read_csv_inferred(spark, input_dir), "title") == expected
    with pytest.raises(ValueError, match="would pass over"):
        read_csv_strings(spark, input_dir, sep=";")


def test_corrupt_archives_are_reported_without_failing_load(dock, caplog):
    # Both archives are intentionally corrupt.
    compressed = gzip.compress(make_songs_csv("lost").encode())
    corrupt_files = {
        "cut.gz": compressed[:25],
        "noise.gz": compressed[:10] + b"\xff" * 9,
    }
    bucket = dock.put({"a": make_songs_csv("a"), **corrupt_files})
    ingest_files(bucket, dock.table, layout=SONG_CSV_SCHEMA)
    assert dock.titles() == ["a"]
    assert "cut.gz cannot be unpacked" in caplog.text
    assert set(collect_multiset(damaged_uploads(bucket), "object_key")) == {
        ("cut.gz",),
        ("noise.gz",),
    }


def test_archive_is_decompressed_in_chunks_and_header_read_stops_early(
    dock, monkeypatch
):
    monkeypatch.setattr(contents, "_PIECE_BYTES", 50_000)
    compressed = gzip.compress(make_songs_csv(*["same"] * 100_000).encode())
    bucket = dock.put({"a.gz": compressed})
    assert (
        contents.read_chunks(bucket.uploads())
        .filter("length(content) > 60000")
        .isEmpty()
    )
    assert bucket.files().typed(SONG_CSV_SCHEMA).count() == 100_000
    # Intentionally truncated well past the header.
    files_with_header = dock.put({"a.gz": compressed[:-100]}).files().with_header()
    assert collect_rows(files_with_header.describe(), "header_line") == [
        (",title,plays",)
    ]


@pytest.mark.parametrize(
    ("patterns", "expected"),
    [
        (["*.csv"], "_b.csv a.csv"),
        (["a.csv", "?.*"], "a.csv c.txt"),
        (["202[!5]/{d,x}*"], "2024/d[1].csv"),
        (["2024/d\\[1\\].csv", "2025/"], "2024/d[1].csv 2025/e.csv"),
    ],
)
def test_glob_patterns_select_each_file_once(spark, dock, patterns, expected):
    dock.put(
        {
            n: make_songs_csv(n)
            for n in ("a.csv", "_b.csv", "c.txt", "2024/d[1].csv", "2025/e.csv")
        }
    )
    paths = [f"{escape_glob(dock.path('store/in'))}/{pattern}" for pattern in patterns]
    assert sorted(
        collect_rows(read_csv_typed(spark, paths, SONG_CSV_SCHEMA), "title")
    ) == [*zip(expected.split())]


def test_cell_parsing_is_independent_of_line_length(spark):
    # Synthetic cells with malformed quoting.
    cells = [r'"a\\b"', '"a""b"', '"a"b', r'"a\b"', 'a"b', '"a\x00b"', r'"a\""']
    files = [
        (
            padding,
            "header\n"
            + "".join(f"{n},{c},1,{'x' * padding}\n" for n, c in enumerate(cells)),
        )
        for padding in (0, 30_000)
    ]
    df = CsvFiles(create_df(spark, files, "padding int, content string")).typed(
        SONG_CSV_SCHEMA
    )
    assert set(collect_multiset(df, *SONG_CSV_SCHEMA.names).values()) == {2}


def test_invalid_utf8_bytes_affect_only_their_cell(dock):
    # Synthetic input: a Latin-1 character in a UTF-8 file.
    landing = dock.put({"a.csv": b",title,plays\n0,caf\xe9,1\n1,ok,2\n"})
    df = landing.files().typed(SONG_CSV_SCHEMA)
    assert set(collect_multiset(df, *SONG_CSV_SCHEMA.names)) == {
        (0, "caf\ufffd", 1),
        (1, "ok", 2),
    }


def test_string_columns_are_resolved_by_per_file_header(spark, dock):
    dock.put({"a.csv": "x,y\n007,a\n", "b.csv": "y,X,x\nb,no,1.0\n"})
    input_dir = escape_glob(dock.path("store"))
    df = read_csv_strings(spark, input_dir, ["x", "y", "z"])
    assert set(collect_multiset(df)) == {("007", "a", None), ("1.0", "b", None)}
    with pytest.raises(ValueError, match="one shared header"):
        read_csv_strings(spark, input_dir)


def test_column_names_are_derived_from_shared_header(spark, dock):
    dock.put({"a.csv": ",path,a.b,A.B,line\n0,p,1,2,l\n"})
    df = read_csv_strings(spark, escape_glob(dock.path("store")))
    assert df.columns == ["_c0", "path", "a.b2", "A.B3", "line"]
    assert collect_rows(df) == [("0", "p", "1", "2", "l")]


def test_types_are_inferred_from_all_files(spark, dock):
    dock.put(
        {"a.csv": "i,f,b,t,e\n1,1,true,1,\n", "b.csv": "i,f,b,t,e\n,2e1,FALSE, 2,\n"}
    )
    df = read_csv_inferred(spark, escape_glob(dock.path("store")))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert set(collect_multiset(df)) == {
        (1, 1.0, True, "1", None),
        (None, 20.0, False, " 2", None),
    }


def test_reads_custom_dialect_with_spark_csv_options(spark, dock):
    dock.put({"a.csv": ";title;plays\n0;café, bar;07\n".encode("latin-1")})
    input_dir = escape_glob(dock.path("store/in"))
    csv_options = {"sep": ";", "encoding": "ISO-8859-1"}
    assert collect_rows(
        read_csv_typed(spark, input_dir, SONG_CSV_SCHEMA, **csv_options)
    ) == [(0, "café, bar", 7)]
    assert collect_rows(read_csv_strings(spark, input_dir, **csv_options)) == [
        ("0", "café, bar", "07")
    ]
    assert collect_rows(read_csv_inferred(spark, input_dir, **csv_options)) == [
        (0, "café, bar", 7)
    ]
