"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest

from cratebook.session import build_session
from cratebook.sources.folders import Folder
from tests.builders import Delivery
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            # Hadoop spawns a process per local file written, so skip checksum and _SUCCESS files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            # Use a zone with DST and a half-hour offset: no result may depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Provide a function that overrides Spark session settings for one test."""
    original_settings = {}

    def configure(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def spread_out(configured):
    """Disable partition coalescing and auto-broadcast so that tiny tables run like large ones."""
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def shuffled_bytes(spark, tmp_path_factory, configured):
    """Provide a function that measures an action's shuffle bytes with auto-broadcast disabled."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in tmp_path_factory.getbasetemp().glob(
            "local[0-9]*/*/*/shuffle_*.data"
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def measure(action: Callable[[], object]) -> int:
        baseline, seen = get_file_sizes(), {}
        # Spark can delete shuffle files at any time, so poll them while the action runs.
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            while wait([future], 0.2).not_done:
                seen |= get_file_sizes()
            future.result()
        return sum(
            size
            for path, size in (seen | get_file_sizes()).items()
            if path not in baseline
        )

    return measure


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Provide a function that makes a table's next commit fail after its files are written."""
    original_create = Folder.create

    def inject_failure(table: str) -> None:
        def failing_create(folder: Folder, name: str, text: str = "") -> None:
            if folder.path.endswith(f"/{table}/_commits"):
                monkeypatch.setattr(Folder, "create", original_create)
                raise InterruptedError("stopped for the test")
            original_create(folder, name, text)

        monkeypatch.setattr(Folder, "create", failing_create)

    return inject_failure


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return (
        Delivery(spark, tmp_path_factory.mktemp("odd"))
        .add(**generate_edge_case_tables())
        .data_dir
    )


@pytest.fixture
def delivery(spark, tmp_path) -> Delivery:
    return Delivery(spark, tmp_path)
