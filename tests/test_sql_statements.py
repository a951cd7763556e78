"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

from functools import partial
from importlib import resources

import duckdb
import pytest

from inkmask.plans import (
    audits,
    detection,
    evaluation,
    files,
    model_outputs,
    people,
    redaction,
    redaction_sql,
    statistics,
)
from inkmask.sources.archive import SCHEMAS
from tests.support.archive import assert_rows

STATEMENTS = sorted(
    file
    for file in resources.files("inkmask.plans").iterdir()
    if file.name.endswith(".sql")
)
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}
PASSES = {
    "tag_tokens": (detection.tag_tokens, redaction_sql.TOKEN_TAGS_SQL),
    "redact_entities": (redaction.redact_entities, redaction_sql.ENTITIES_MASKED_SQL),
    "redact_tokens": (redaction.redact_tokens, redaction_sql.TOKENS_MASKED_SQL),
    "redact_names": (redaction.redact_names, redaction_sql.NAMES_MASKED_SQL),
    "redact": (redaction.redact, redaction_sql.REDACTED_MAILS_SQL),
    "stats_report": (statistics.stats_report, redaction_sql.STATISTICS_BLOCKS_SQL),
    "joined_lexicon": (
        partial(redaction.redact_with_large_lexicon, broadcast_limit=0),
        redaction_sql.REDACTED_WITH_DIRECTORY_SQL,
    ),
}


def assert_matches_duckdb(df, statement, archive):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{archive.folder}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(statement)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert_rows(
            df,
            ", ".join(map(" ".join, zip(expected.columns, types))),
            expected.fetchall(),
        )


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda file: file.stem)
def test_job_matches_reference_sql(spark, archive, statement):
    modules = (audits, detection, evaluation, files, model_outputs, people, redaction)
    [job] = [
        job
        for module in modules
        if (job := getattr(module, statement.stem, None))
        and job.__module__ == module.__name__
    ]
    assert_matches_duckdb(
        job(spark, archive.folder), statement.read_text(encoding="utf-8"), archive
    )


@pytest.mark.parametrize(("job", "statement"), PASSES.values(), ids=PASSES)
def test_redaction_passes_match_reference_sql(spark, archive, job, statement):
    assert_matches_duckdb(job(spark, archive.folder), statement, archive)
