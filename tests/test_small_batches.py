"""Tests that the amount of data a Python worker holds in memory does not grow with table size."""

import pyarrow as pa
import pytest

from inkmask.session import SMALL_BATCH_SETTINGS, build_session, with_default_settings
from inkmask.sources.archive import read_table
from inkmask.sources.files import scan_documents
from tests.support.odd_archive import write_archive

# Synthetic test data.
TEXT = "Ann Lee wrote. " * 2_000


@pytest.fixture(scope="module")
def plain_session(spark):
    """Return a session that uses Spark's default batch sizes."""
    session = spark.newSession()
    for key in SMALL_BATCH_SETTINGS:
        session.conf.unset(key)
    return session


def collect_batch_sizes(df):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n": [batch.nbytes]})

    return [
        row.n
        for row in df.coalesce(1).mapInArrow(measure_batches, "n BIGINT").collect()
    ]


def test_read_table_limits_arrow_batch_size_in_default_session(plain_session, tmp_path):
    folder = write_archive(
        tmp_path,
        {"emails": [(mail_id, "box", "a", None, TEXT) for mail_id in range(200)]},
    )
    original_conf = plain_session.conf.getAll
    sizes = collect_batch_sizes(read_table(plain_session, folder, "emails"))
    assert max(sizes) < 1 << 20 and sum(sizes) > 200 * len(TEXT)
    assert plain_session.conf.getAll == original_conf


def test_scan_documents_limits_arrow_batch_size_in_default_session(
    plain_session, tmp_path
):
    for i in range(200):
        (tmp_path / f"{i}.txt").write_text(TEXT)
    sizes = collect_batch_sizes(scan_documents(plain_session, str(tmp_path)))
    assert max(sizes) < 1 << 20 and sum(sizes) > 200 * len(TEXT)


def test_session_with_explicit_batch_size_is_reused(spark, odd_archive):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    assert read_table(session, odd_archive.folder, "emails").sparkSession is session


def test_derived_session_inherits_checkpoint_dir_from_reused_session(spark, tmp_path):
    original_conf = spark.conf.getAll
    try:
        reused_session = build_session(
            settings={**original_conf, "spark.checkpoint.dir": str(tmp_path)}
        )
        df = with_default_settings(
            reused_session.range(3),
            {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
        )
        assert df.sparkSession.conf.get("spark.checkpoint.dir") == str(tmp_path)
    finally:
        build_session(settings=original_conf)
