"""Tests for cleaning up intermediate files and resuming interrupted pipeline runs."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.folder import Folder
from quayside.scratch import materialize, scratch_scope
from tests.support import collect_rows


class FakeFilterStages:
    """Fake stages that filter out multiples of 2, 3 and 5 and record the files they read."""

    def __init__(self):
        self.calls = Counter()
        self.files = []
        self.failing = None
        self.stages = [(f"by_{factor}", self._stage(factor)) for factor in (2, 3, 5)]

    def _stage(self, factor):
        def stage(spark, docs_df, data_dir):
            self.calls[factor] += 1
            filtered_df = materialize(
                docs_df.filter(F.col("id") % factor != 0), "working"
            )
            self.files += docs_df.inputFiles() + filtered_df.inputFiles()
            return filtered_df.filter(
                F.assert_true(F.lit(factor != self.failing)).isNull()
            )

        return stage


@pytest.fixture
def sieve(monkeypatch):
    fake_stages = FakeFilterStages()
    monkeypatch.setattr(corpus_pipeline, "STAGES", fake_stages.stages)
    return fake_stages


@pytest.fixture
def tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.range(0, 12, 1, 1).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    return f"{tmp_path}/tables"


def test_run_cleans_up_intermediate_files(spark, sieve, tables):
    def get_existing_files(files):
        return {file for file in files if Folder(spark, file).exists()}

    input_files = set(spark.read.parquet(f"{tables}/documents.parquet").inputFiles())
    with scratch_scope():
        result_df = corpus_pipeline.run(spark, tables)
        assert sorted(collect_rows(result_df)) == [(1,), (7,), (11,)]
        assert get_existing_files(sieve.files) == input_files
    assert get_existing_files(result_df.inputFiles()) == set()


def test_interrupted_run_resumes_from_failed_stage(spark, sieve, tables, tmp_path):
    output_dir, sieve.failing = f"{tmp_path}/out [1]", 3
    with pytest.raises(PySparkException):
        corpus_pipeline.run_resumably(spark, tables, output_dir)
    sieve.failing = None
    results = corpus_pipeline.run_resumably(spark, tables, output_dir)
    assert [(stage.rows, stage.reused) for stage in results] == [
        (6, True),
        (4, False),
        (3, False),
    ]
    assert sieve.calls == {2: 1, 3: 2, 5: 1}


def test_reuses_results_only_when_input_is_unchanged(spark, sieve, tables, tmp_path):
    def run_pipeline():
        return corpus_pipeline.run_resumably(spark, tables, f"{tmp_path}/out")[-1]

    first_result = run_pipeline()
    assert run_pipeline() == first_result._replace(reused=True)
    spark.range(13, 14, 1, 1).write.parquet(
        f"{tables}/documents.parquet", mode="append"
    )
    assert sorted(collect_rows(spark.read.parquet(run_pipeline().path))) == [
        (1,),
        (7,),
        (11,),
        (13,),
    ]
    assert spark.read.parquet(first_result.path).count() == 3


def test_empty_input_returns_empty_output(spark, sieve, tables):
    spark.range(0).write.parquet(f"{tables}/documents.parquet", mode="overwrite")
    result_df = corpus_pipeline.run(spark, tables)
    assert (result_df.columns, collect_rows(result_df)) == (["id"], [])
