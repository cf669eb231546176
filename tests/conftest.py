import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tallyward.session import build_session
from tallyward.sources.files import Folder
from tests.odd_tables import EdgeCaseTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so runtime is dominated by query planning and local file creation.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Fail on implicit cross joins, including those in a job's intermediate steps.
        "spark.sql.crossJoin.enabled": "false",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return str(EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("odd")))


@pytest.fixture
def stop_before_rename(monkeypatch):
    """Simulate a crash after a job stages new files for the given table, but before it commits them."""
    original_move = Folder.move

    @contextmanager
    def inject_failure(table: str):
        def move_or_fail(folder: Folder, name: str, new_name: str) -> None:
            if table in new_name.split("/"):
                raise InterruptedError("stopped for the test")
            original_move(folder, name, new_name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "move", move_or_fail)
            yield

    return inject_failure


@pytest.fixture
def stop_after(monkeypatch):
    """Allow the given number of renames, then simulate a crash on the next one."""
    original_move = Folder.move

    @contextmanager
    def inject_failure(renames: int):
        rename_counter = count()

        def move_or_fail(folder: Folder, name: str, new_name: str) -> None:
            if next(rename_counter) >= renames:
                raise InterruptedError("stopped for the test")
            original_move(folder, name, new_name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "move", move_or_fail)
            yield

    return inject_failure


@pytest.fixture
def configure(spark):
    """Override the Spark config for one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
