import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(sample_archive):
    return str(sample_archive.folder)


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that groups span range partitions, as they do in large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
