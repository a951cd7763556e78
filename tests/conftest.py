import os
from pathlib import Path

import pytest

from inkmask.session import build_session
from tests.support.archive import Archive
from tests.support.odd_archive import generate_edge_case_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # A non-UTC zone with a DST transition within the edge-case dates: results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_archive():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample archive sf0.01.",
            pytrace=False,
        )
    return Archive(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory):
    return Archive(
        write_archive(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def archive(spark, sample_archive, tmp_path_factory):
    """Combine the edge-case rows and sample data in one archive, so a single job run covers both."""
    return Archive(
        write_archive(
            tmp_path_factory.mktemp("both"),
            generate_edge_case_tables(),
            plus=sample_archive.folder,
        )
    )
