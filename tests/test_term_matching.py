"""Broadcast and join-based term matching must agree for any Unicode script. All names are synthetic."""

import re
import sys
from collections import Counter, namedtuple
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from inkmask import Lexicon, Redactor
from inkmask.operators import detection
from inkmask.operators.pinned import ROW_ID, ROWS_PER_BLOCK, BucketedRows
from inkmask.operators.term_join import TermIndex, TermJoin
from inkmask.operators.term_lookup import compute_term_signatures
from inkmask.plans import redaction
from tests.support import naive
from tests.support.odd_archive import write_archive

Entry = namedtuple("Entry", "term label tier")
ENTRIES = [
    Entry("Ann Lee", "PERSON", 1),
    Entry("Bob", "PERSON", 2),
    Entry("İlker".lower(), "PERSON", 2),
    Entry("VELİ İNCİ", "PERSON", 2),
    Entry("鿽\U00031350", "GPE", 1),
    Entry("Li鿽 Bo", "PERSON", 2),
    Entry("ΟΔΟΣ", "FAC", 2),
    Entry("Ann", "PERSON", 3),
    Entry(" Lee", "PERSON", 1),
]
# The first two letters are newer than the JVM's Unicode tables.
FRAGMENTS = [
    "鿽",
    "\U00031350",
    "İ",
    "İlker",
    "İLKER",
    "Velİ İncİ",
    "οδος",
    "bob",
    "x",
    "-",
    " ",
    " ",
    " ",
]
FRAGMENTS += [entry.term for entry in ENTRIES]
PAIRS = [
    f"x {left}{sep}{right} met Ann Lee and bob"
    for left in FRAGMENTS
    for right in FRAGMENTS
    for sep in ("", " ")
]


@pytest.fixture(scope="module")
def entries(spark):
    return spark.createDataFrame(
        ENTRIES, "term STRING, label STRING, tier INT"
    ).coalesce(1)


@pytest.fixture(scope="module")
def redactors(entries):
    return [
        Redactor.from_lexicon(lexicon)
        for lexicon in (Lexicon(entries), Lexicon(entries, broadcast_limit=0))
    ]


@settings(
    max_examples=2,
    deadline=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join),
        min_size=60,
        max_size=60,
    )
)
def test_broadcast_and_join_redaction_match_reference(spark, redactors, texts):
    texts, reference = texts + PAIRS, naive.ReferenceRedactor(ENTRIES)
    docs = spark.createDataFrame(
        list(enumerate(texts)), "id INT, text STRING"
    ).coalesce(2)
    expected = [
        (result.redacted, result.entities, result.tokens)
        for result in map(reference.run, texts)
    ]
    for redactor in redactors:
        rows = sorted(
            redactor.redact(docs)
            .select("id", "redacted", "entities", "tokens")
            .collect()
        )
        assert [row[1:] for row in rows] == expected


def test_broadcast_and_join_handle_null_keys_and_duplicates(spark, redactors):
    texts = [
        "met Ann Lee here",
        "nothing here",
        None,
        "BOB and Annex, Ann",
        "met Ann Lee here",
    ]
    rows = [(key, text) for key in (None, 1, 1) for text in texts]
    reference = naive.ReferenceRedactor(ENTRIES)
    docs = spark.createDataFrame(rows, "id INT, text STRING").coalesce(2)
    docs = docs.withColumn("a.b c", F.create_map(F.lit(1), "id"))
    for redactor in redactors:
        redacted = redactor.redact(docs)
        assert redacted.columns == [
            "id",
            "text",
            "a.b c",
            "entities",
            "redacted",
            "tokens",
        ]
        actual = Counter(redacted.select("id", "text", "redacted").collect())
        assert actual == Counter(
            (key, text, reference.run(text).redacted) for key, text in rows
        )


def test_three_join_passes_do_not_shuffle_text_and_leave_one_checkpoint(
    spark, redactors, monkeypatch, capsys
):
    def with_explain(write):
        return lambda writer, *args, **kwargs: writer._df.explain("formatted") or write(
            writer, *args, **kwargs
        )

    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/bucketed-*"))

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_explain(getattr(DataFrameWriter, method))
        )
    before = list_checkpoints()
    docs = spark.range(40, numPartitions=4).selectExpr(
        "'Ann Lee met bob and Ann' AS text"
    )
    redacted = redactors[1].redact(docs)
    assert {row.redacted for row in redacted.collect()} == {"███████ met ███ and ███"}
    redacted.explain("formatted")

    exchange_inputs = re.findall(
        r"\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("start_char" in columns for columns in exchange_inputs) >= 3
    assert not re.search(
        "text|redacted|entities|tokens|candidates|phrases", " ".join(exchange_inputs)
    )
    assert len(list_checkpoints() - before) == 1 and not spark.catalog.listTables(
        pattern="inkmask_*"
    )


def test_bucketed_rows_preserve_parallelism(spark):
    n_tasks = spark.sparkContext.defaultParallelism
    bucketed = BucketedRows(spark.range(10 * n_tasks, numPartitions=n_tasks))
    findings = bucketed.table.where("id % 2 = 0").select(
        ROW_ID, F.explode(F.array("id", -F.col("id"))).alias("item")
    )
    rows = (
        bucketed.with_findings(findings, F.col("item"), "items")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [
        (i, [] if i % 2 else [-i, i]) for i in range(10 * n_tasks)
    ]
    assert len(bucketed.table.inputFiles()) == n_tasks and set(
        Counter(row.task for row in rows).values()
    ) == {10}


def test_sharded_filter_does_not_change_token_tags(spark, entries):
    lexicon = Lexicon(entries, broadcast_limit=0, shard_bytes=8)
    reference = naive.ReferenceRedactor(ENTRIES)
    docs = spark.createDataFrame(
        list(enumerate(PAIRS)), "id INT, text STRING"
    ).coalesce(2)
    expected = [
        (doc_id, *tag)
        for doc_id, text in enumerate(PAIRS)
        for tag in reference.tokens(text)
    ]
    assert sorted(detection.tag_tokens(docs, "id", lexicon).collect()) == expected


def test_false_positive_rate_stays_low_as_term_count_grows_100x(spark):
    def name_expr(seed):
        return f"concat('N', left(md5(string({seed})), 6), ' ', right(md5(string({seed})), 6))"

    # Each text contains one term and 98 non-matching bigrams.
    text_expr = f"concat_ws(' ', {name_expr('id % 500')}, transform(sequence(1, 49), n -> {name_expr('-50 * id - n')}))"
    docs = spark.range(1_000).selectExpr("id", f"{text_expr} AS text")
    shard_counts = []
    for n_terms in (2_000, 20_000, 200_000):
        terms = spark.range(n_terms).selectExpr(
            f"{name_expr('id')} AS term", "'PERSON' AS label"
        )
        join = TermJoin(TermIndex.build(terms), shard_bytes=4096)
        candidate_counts = dict(
            join.candidates(docs, "id", "text")
            .groupBy(F.col("start_char") == 0)
            .count()
            .collect()
        )
        assert (
            candidate_counts[True] == 1_000
            and candidate_counts.get(False, 0) < 0.01 * 98_000
        )
        shard_counts.append(join.sharded_filter.n_shards if join.sharded_filter else 1)
    assert shard_counts == [1, 10, 98]
    assert join.sharded_filter.shards.select(
        F.octet_length("words")
    ).distinct().collect() == [(4096,)]


def test_masks_names_across_mailbox_in_any_unicode_script(spark, tmp_path):
    names = [(entry.term, "PERSON") for entry in ENTRIES]
    tables = {
        "emails": [
            (mail_id, "box", "a", None, text) for mail_id, text in enumerate(PAIRS)
        ],
        "model_entities": [
            (0, None, None, None, label, name, None) for name, label in names
        ],
    }
    rows = sorted(
        redaction.mask_names_across_mailbox(
            spark, write_archive(tmp_path, tables)
        ).collect()
    )
    assert [row.redacted for row in rows] == [
        naive.mask_by_offset(text, naive.TermMatcher(names).find(text))
        for text in PAIRS
    ]


def test_term_index_deduplicates_terms_per_scope(spark):
    mentions = spark.range(500).selectExpr(
        "id AS mail_id", "id % 2 AS owner", "'Ann Lee' AS term", "'PERSON' AS label"
    )
    assert TermIndex.build(mentions, scope=["owner"]).table.count() == 2


def test_candidates_exclude_spelling_variants(spark):
    terms = spark.range(1, 30).selectExpr(
        "concat('Ann', repeat(' ', int(id)), 'Lée') AS term", "'PERSON' AS label"
    )
    docs = spark.range(20, numPartitions=1).selectExpr(
        "id", "'Ann Lée <ann.lée@example.org>, ANN LÉE' AS text"
    )
    assert TermJoin(TermIndex.build(terms)).candidates(docs, "id", "text").count() == 20


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 8}])
def test_scoped_term_matches_are_deduplicated_per_block(spark, monkeypatch, options):
    def spy_on_findings(bucketed, findings, *args):
        finding_counts.append(findings.count())
        return original_method(bucketed, findings, *args)

    finding_counts = []
    original_method = BucketedRows.with_shared_findings
    monkeypatch.setattr(BucketedRows, "with_shared_findings", spy_on_findings)
    names = [(0, "Ann"), (0, "ANN"), (0, "A nn"), (1, "Bob"), (1, "Eve")]
    terms = spark.createDataFrame(names, "owner BIGINT, term STRING").withColumn(
        "label", F.lit("PERSON")
    )
    docs = spark.range(3 * ROWS_PER_BLOCK, numPartitions=1).selectExpr(
        "id % 3 AS owner",
        "'Ann, Bob, Ann' AS text",
        "timestamp_seconds(id % 3) AS `a.b c`",
    )
    actual = (
        TermJoin(TermIndex.build(terms, scope=["owner"]), **options)
        .annotate(docs, "text", "found")
        .collect()
    )
    spans_by_owner = [
        [(0, 3, "PERSON", "Ann"), (10, 13, "PERSON", "Ann")],
        [(5, 8, "PERSON", "Bob")],
        [],
    ]
    assert sorted(actual) == sorted(
        (*row, spans_by_owner[row.owner]) for row in docs.collect()
    )
    assert finding_counts == [2]


def test_checksum_is_case_insensitive_for_all_characters():
    cased = [
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if character.lower() != character
    ]
    assert (
        compute_term_signatures(cased)[0].tolist()
        == compute_term_signatures([character.lower() for character in cased])[
            0
        ].tolist()
    )


def test_non_matching_words_are_filtered_before_shuffle(spark, capsys):
    terms = spark.range(5_000).selectExpr(
        "concat('The Firm', md5(string(id))) AS term", "'ORG' AS label"
    )
    text_expr = "concat(repeat(concat('The word', id, ' of '), 20), 'The Firm', md5(string(7 * id)))"
    docs = spark.range(1_000).selectExpr("id", f"{text_expr} AS text")
    candidates = TermJoin(TermIndex.build(terms)).candidates(docs, "id", "text")
    candidates.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert 715 <= candidates.count() < 800
