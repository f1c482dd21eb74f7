"""Test the storage location and cleanup of materialized intermediate results."""

from pathlib import Path
from urllib.parse import unquote, urlparse

from quayside.folder import Folder
from quayside.scratch import materialize, scratch_scope
from quayside.session import apply_defaults


def get_input_files(df):
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        inner_df = materialize(spark.range(3), "inner")
        assert inner_df.count() == 3
    assert not any(path.exists() for path in get_input_files(inner_df))
    assert outer_df.count() == 3


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        map(
            Folder(spark, checkpoint_dir).holds,
            materialize(spark.range(3), "rows").inputFiles(),
        )
    )


def test_defaults_do_not_override_user_settings(spark, settings):
    settings({"spark.sql.files.openCostInBytes": "1m"})
    assert apply_defaults(spark).conf.get("spark.sql.files.openCostInBytes") == "1m"
