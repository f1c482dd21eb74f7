import os
from contextlib import ExitStack
from pathlib import Path

import hypothesis
import pytest

from tests.support import (
    MANY_TASKS_CONF,
    IngestSandbox,
    changed_settings,
    create_local_session,
)

# Each example runs several Spark jobs, so use a few examples with many rows each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the recorded data sets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def dock(spark, tmp_path):
    return IngestSandbox(spark, tmp_path)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def many_tasks(settings):
    settings(MANY_TASKS_CONF)
