"""Scalability tests for large and skewed input: query plan shapes and code paths that small data never reaches."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from inkmask.functions.masking import mask_values
from inkmask.operators import components, detection, pinned
from inkmask.operators.components import connected_components
from inkmask.operators.intervals import count_overlaps, with_enclosed
from inkmask.operators.pages import PAGE_MARGIN, with_pages
from inkmask.operators.skew import salted_join, split_join
from inkmask.operators.stored_spans import validate_entities, with_stored_values
from inkmask.plans import audits, evaluation, model_outputs, redaction, statistics
from inkmask.plans.common import build_archive_redactor
from inkmask.session import with_default_settings
from inkmask.sources.archive import read_repartitioned, read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def setting(spark):
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


def count_plan_operators(plan):
    return Counter(re.findall(r"[+:]- (\w+)", plan))


def test_redaction_passes_do_not_shuffle_or_recompute(
    spark, odd_archive, tmp_path, plan_of
):
    n_files = 2 * spark.sparkContext.defaultParallelism
    read_table(spark, odd_archive.folder, "emails").repartition(n_files).write.parquet(
        f"{tmp_path}/emails.parquet"
    )
    redacted_df = build_archive_redactor(spark, odd_archive.folder).redact(
        read_repartitioned(spark, str(tmp_path))
    )
    filtered_df = redacted_df.where(
        "mailbox = 'ann' AND size(entities) > 0 AND redacted != text"
    ).select("redacted")

    counts = count_plan_operators(plan_of(filtered_df))
    assert (counts["Exchange"], counts["FileScan"], counts["ArrowEvalPython"]) == (
        0,
        1,
        5,
    )
    assert Counter(re.findall(r"ArrowEvalPython \[(\w+)", plan_of(filtered_df))) == {
        "find_terms": 3,
        "mask_by_value": 2,
    }
    assert plan_of(filtered_df).count("regexp_replace(") == 3
    assert "EqualTo(mailbox,ann)" in plan_of(filtered_df, "formatted")
    assert "ReadSchema: struct<mailbox:string,text:string>" in plan_of(
        filtered_df, "formatted"
    )


def test_pass_comparison_needs_no_extra_python_workers_per_task(
    spark, odd_archive, plan_of
):
    stages = plan_of(
        evaluation.cascade_versus_single_pass(spark, odd_archive.folder)
    ).split("Exchange")
    assert sorted(
        filter(None, (stage.count("ArrowEvalPython") for stage in stages))
    ) == [3, 5]


def test_pattern_detection_is_one_scan_in_the_jvm(spark, odd_archive, plan_of):
    plan = plan_of(
        detection.detect_phones(
            read_table(spark, odd_archive.folder, "emails"), "mail_id"
        )
    )
    assert set(count_plan_operators(plan)) <= {
        "Project",
        "Filter",
        "Generate",
        "ColumnarToRow",
        "FileScan",
    }
    assert plan.count("regexp_replace(") == 1


@pytest.mark.parametrize("job", [audits.review_queue, statistics.top_masked_values])
def test_rank_limit_is_applied_before_shuffle(spark, odd_archive, plan_of, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(job(spark, odd_archive.folder))
    )


@pytest.mark.parametrize(
    "job",
    [
        model_outputs.mask_spans,
        model_outputs.mask_values,
        model_outputs.resolve_overlaps,
        redaction.mask_names_across_mailbox,
    ],
)
def test_spans_and_words_are_never_broadcast(spark, odd_archive, plan_of, job):
    assert not re.search("Broadcast|Cartesian", plan_of(job(spark, odd_archive.folder)))


def test_salted_join_distributes_hot_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).selectExpr("id", "if(id < 20000, 0, id) AS key")
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", spread_by="id"
    )
    rows = joined_df.select("id", "count", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, 20_000 if i < 20_000 else 1) for i in range(30_000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 30_000 / 6


def test_interval_joins_distribute_skewed_document_across_tasks(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    rng = random.Random(2)
    starts = [
        (rng.choice([0, rng.randrange(300), rng.randrange(300)]), rng.randrange(20_000))
        for _ in range(3000)
    ]
    rows = sorted(
        {(key, start, start + rng.choice([1, 9, 300, 10**9])) for key, start in starts}
    )
    left_df, right_df = (
        spark.createDataFrame(rows[side::2], "id INT, start_char INT, end_char INT")
        for side in (0, 1)
    )

    def count_matches(predicate):
        return [
            (*a, sum(a[0] == b[0] and predicate(a, b) for b in rows[1::2]))
            for a in rows[::2]
        ]

    assert sorted(count_overlaps(left_df, right_df, ["id"]).collect()) == count_matches(
        lambda a, b: a[1] < b[2] and b[1] < a[2]
    )
    result_rows = sorted(
        with_enclosed(left_df, right_df, ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    enclosing_counts = count_matches(lambda a, b: b[1] <= a[1] and a[2] <= b[2])
    assert [row.enclosed for row in result_rows] == [
        n > 0 for *_, n in enclosing_counts
    ]
    rows_per_task = Counter(row.task for row in result_rows if row.id == 0)
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_entity_validation_distributes_skewed_document_across_tasks(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    docs_df = spark.range(201).selectExpr(
        "id", "repeat('Ann ', if(id = 0, 50000, 500)) AS text"
    )
    entities_df = docs_df.selectExpr(
        "id", "explode(sequence(0, length(text) - 1, 50)) AS start_char"
    ).selectExpr(
        "*", "start_char + 3 AS end_char", "'PERSON' AS label", "'Ann' AS surface"
    )
    validated_rows = (
        validate_entities(entities_df, docs_df, "id")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert all(
        row.status == ("surface_mismatch" if row.start_char % 4 else "ok")
        for row in validated_rows
    )
    rows_per_task = Counter(row.task for row in validated_rows if row.id == 0)
    assert (len(validated_rows), rows_per_task.total()) == (12_000, 4_000)
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_value_masking_is_independent_of_group_size(spark, archive):
    emails_df, entities_df = (
        read_table(spark, archive.folder, name) for name in ("emails", "model_entities")
    )

    def collect_masked(values_per_group):
        docs_df = with_stored_values(
            emails_df, entities_df, "mail_id", values_per_group=values_per_group
        )
        return sorted(
            docs_df.select(
                "mail_id", mask_values("text", "values"), "n_values"
            ).collect()
        )

    assert collect_masked(3) == collect_masked(10**6)


def test_with_pages_returns_bounded_context_for_each_range(spark):
    text = "".join(random.Random(1).choices("ab é😀\ufeff", k=20_480))
    starts = [
        boundary + offset
        for boundary in range(0, len(text), 4096)
        for offset in (0, 1, 4095)
    ]
    ranges = [
        (1, start, start + length) for start in starts for length in (1, 4096, 4097)
    ]
    paged_rows = with_pages(
        spark.createDataFrame(ranges, "id INT, start_char INT, end_char INT"),
        spark.createDataFrame([(1, text)], "id INT, text STRING"),
        "id",
    ).collect()
    assert sorted(row[:3] for row in paged_rows) == sorted(ranges)
    for row in paged_rows:
        context_start = max(row.start_char - PAGE_MARGIN, 0)
        context_end = row.end_char + PAGE_MARGIN
        assert (
            row.page[context_start - row.page_start : context_end - row.page_start]
            == text[context_start:context_end]
        )
        assert (
            len(row.page) < 9_000
            or row.start_char < 4096
            or row.end_char - row.start_char > 4096
        )


def test_connected_components_merge_across_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rng = random.Random(5)
    chain = [f"chain {i:03}" for i in rng.sample(range(300), 300)]
    edges = [
        *zip(chain, chain[1:]),
        *(("star hub", f"star {i:03}") for i in range(200)),
        ("loop", "loop"),
    ]
    components_df = connected_components(
        spark.createDataFrame(rng.sample(edges, len(edges)), "a STRING, b STRING")
    )
    roots = {"chain": "chain 000", "star": "star 000", "loop": "loop"}
    assert sorted(components_df.collect()) == sorted(
        {(node, roots[node.split()[0]]) for edge in edges for node in edge}
    )


def test_edge_joins_distribute_giant_component_across_tasks(
    spark, setting, monkeypatch
):
    setting("spark.sql.adaptive.enabled", "false")
    partition_sizes = []

    def split_join_spy(*args, **kwargs):
        joined_df = split_join(*args, **kwargs)
        partition_sizes.extend(
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(components, "split_join", split_join_spy)
    edges_df = spark.range(1, 3000).selectExpr("string(id)", "'0'")
    assert Counter(
        root for _, root in connected_components(edges_df, rows_per_part=50).collect()
    ) == {"0": 3000}
    assert max(partition_sizes) < 3000 / 3


def test_split_join_reuses_precomputed_lookup_counts(spark, setting, plan_of):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 7, id % 400) AS key")
    lookup_df = spark.createDataFrame(
        skewed_df.where("key < 300").groupBy("key").count().collect()
    )
    joined_df = split_join(
        skewed_df, lookup_df, "key", "id", "left", rows_per_part=50, counted_in="count"
    )
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert (
        max(
            n
            for _, _, n in joined_df.groupBy("key", F.spark_partition_id())
            .count()
            .collect()
        )
        < 400
    )
    assert plan_of(joined_df).count("Range (0, 3000") == 1
    assert split_join(
        skewed_df, lookup_df.limit(0), "key", "id", counted_in="count"
    ).isEmpty()


def test_split_join_distributes_only_hot_and_null_keys(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 400 END AS key"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    joined_df = split_join(skewed_df, lookup_df, "key", "id", "left", rows_per_part=50)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    key_partition_counts = (
        joined_df.groupBy("key", F.spark_partition_id()).count().collect()
    )
    assert max(n for _, _, n in key_partition_counts) < 400
    assert {
        key
        for key, n_tasks in Counter(key for key, _, _ in key_partition_counts).items()
        if n_tasks > 1
    } == {7, None}


def test_bucket_count_scales_with_input_size_for_single_file(
    spark, tmp_path, monkeypatch, plan_of
):
    spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS text"
    ).write.parquet(f"{tmp_path}/texts")
    [file] = tmp_path.glob("texts/*.parquet")
    monkeypatch.setattr(pinned, "BYTES_PER_BUCKET", file.stat().st_size / 99.5)
    bucketed_df = pinned.BucketedRows(spark.read.parquet(str(file))).table
    assert "100 out of 100" in plan_of(
        bucketed_df.groupBy(pinned.BUCKET_KEY).count(), "formatted"
    )


def test_job_settings_do_not_affect_original_session_or_cache(spark):
    cached_df = spark.range(10, numPartitions=1).cache()
    original_conf = spark.conf.getAll
    defaults = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    configured_df = with_default_settings(cached_df, defaults)
    assert (
        configured_df.mapInArrow(
            lambda batches: (batch[:1] for batch in batches), "id BIGINT"
        ).count()
        == 4
    )
    assert (
        configured_df.sparkSession.conf.getAll == defaults | original_conf
        and spark.conf.getAll == original_conf
    )
    assert (
        cached_df.storageLevel.useMemory
        and with_default_settings(configured_df, defaults) is configured_df
    )
    cached_df.unpersist()
