from collections import Counter

import pyarrow.parquet as pq
import pytest

from inkmask.llm import queries
from inkmask.llm.exact_dedup import DigestIndex
from tests.llm.corpora import (
    collect_multiset,
    run_reference_sql,
    documents,
    edge_case_rows,
    get_executed_plan,
)


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = Counter(run_reference_sql("exact_duplicates", sample_dir))
    assert not all(kept for _, _, _, kept, _ in expected)
    assert collect_multiset(queries.exact_duplicates(spark, sample_dir)) == expected


def test_deduplicates_later_batches_against_persisted_index(spark, tmp_path):
    first_batch = documents(spark, [(5, "a b"), (4, "a\tb"), (3, "ab"), (6, "c")])
    second_batch = documents(
        spark, [(1, "a    b"), (7, "d"), (8, " d"), (9, "a\u00a0b")]
    )
    expected = {
        (1, 4, 1, False): 1,
        (7, 8, 2, False): 1,
        (8, 8, 2, True): 1,
        (9, 9, 1, True): 1,
    }

    assert set(
        collect_multiset(
            DigestIndex(spark, str(tmp_path), buckets=2).drop_duplicates(first_batch),
            "doc_id",
        )
    ) == {(4,), (6,)}
    for _ in range(2):
        reopened = DigestIndex(spark, str(tmp_path))
        assert (
            collect_multiset(
                reopened.deduplicate(second_batch),
                "doc_id",
                "keep_id",
                "group_size",
                "kept",
            )
            == expected
        )

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("*-2/*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 4
    assert all(digests == sorted(digests) for digests in digests_per_file)
    with pytest.raises(ValueError, match="2 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=3)


def test_bucket_count_is_derived_from_first_batch_and_recomputed_on_copy(
    spark, tmp_path
):
    def make_batch(start, end, id_offset=0):
        return spark.range(start, end).selectExpr(
            f"id + {id_offset} AS doc_id", "concat('text ', id) AS text"
        )

    index = DigestIndex(spark, f"{tmp_path}/first", digests_per_bucket=10)
    with pytest.raises(FileNotFoundError):
        index.copy_to(f"{tmp_path}/copy")
    index.deduplicate(make_batch(0, 95))
    index.deduplicate(make_batch(90, 140))
    assert index.buckets == 10

    for _ in range(2):
        index_copy = index.copy_to(f"{tmp_path}/copy")
        digests_per_file = [
            pq.read_table(file)["digest"].to_pylist()
            for file in tmp_path.glob("copy/*-14/*.parquet")
        ]
        assert (len(digests_per_file), sum(map(len, digests_per_file))) == (14, 140)
        assert all(digests == sorted(digests) for digests in digests_per_file)
    result_df = index_copy.deduplicate(make_batch(0, 141, id_offset=1000))
    assert collect_multiset(result_df, "keep_id", "kept") == Counter(
        [*((n, False) for n in range(140)), (1140, True)]
    )


def test_deduplicates_edge_case_rows(spark, tmp_path):
    rows = [*edge_case_rows(), (None, "tie"), (50, "tie")]
    docs = documents(spark, rows)
    index = DigestIndex(spark, str(tmp_path))
    result_df = index.deduplicate(docs)
    deduplicated_df = index.drop_duplicates(docs)

    assert collect_multiset(result_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in rows
    )
    assert collect_multiset(
        result_df.where("NOT kept"), "doc_id", "keep_id"
    ) == Counter([(-100, -97), (-99, -97), (-98, -97), (-92, -92), (None, 50)])
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(rows[3:]) - {(None, "tie")}
    )


def test_lookup_scans_index_once_without_shuffling_or_sorting_base_table(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    original_conf = spark.conf.getAll
    for start in (0, 50, 100):
        index.deduplicate(
            spark.range(start, start + 60).selectExpr(
                "id AS doc_id", "string(id) AS text"
            )
        )
    result_df = index.look_up(
        spark.range(200).selectExpr("id", "unhex(sha2(string(id), 256)) AS digest")
    )
    plan = get_executed_plan(result_df)
    assert [
        plan.count(operator)
        for operator in ("SortMergeJoin", "Bucketed: true", "Exchange")
    ] == [2, 2, 1]
    # One sort is for the incoming batch, the other for the entries appended to the index.
    assert plan.count("Sort [") == 2
    assert collect_multiset(result_df, "id", "indexed.keep_id") == Counter(
        (n, n if n < 160 else None) for n in range(200)
    )
    assert spark.conf.getAll == original_conf


def test_multi_batch_backfill_matches_single_batch(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *((n, f"text{' ' * (n * 7 % 3)}{n % 9}") for n in range(60)),
        (None, "text   1"),
    ]
    expected = collect_multiset(
        DigestIndex(spark, f"{tmp_path}/whole").deduplicate(documents(spark, rows))
    )
    index = DigestIndex(spark, f"{tmp_path}/parts")
    assert (
        collect_multiset(
            index.backfill(
                [documents(spark, rows[offset::4]) for offset in (2, 0, 3, 1)]
            )
        )
        == expected
    )

    # In both the index and its copy, later duplicates resolve to the documents the backfill ultimately kept.
    later_batch = documents(spark, [(100 + n, f"text     {n}") for n in range(9)])
    copy_result = collect_multiset(
        index.copy_to(f"{tmp_path}/copy").deduplicate(later_batch), "keep_id", "kept"
    )
    assert copy_result == collect_multiset(
        index.deduplicate(later_batch), "keep_id", "kept"
    )
    assert set(copy_result) <= {
        (doc_id, False) for doc_id, _, _, kept, _ in expected if kept
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path)).deduplicate(documents(spark, [])).collect()
        == []
    )
