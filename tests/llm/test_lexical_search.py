"""Compare ranked search with brute-force scoring of every document. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from inkmask.llm.lexical_search import SearchIndex
from inkmask.llm.queries import ranked_documents
from inkmask.llm.range_maximum import QueryBatch, Segment, SparseTable
from tests.llm.corpora import (
    collect_multiset,
    run_reference_sql,
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(rows, queries, k=10):
    docs = [
        (doc_id, Counter(terms), len(terms))
        for doc_id, text in rows
        if (terms := extract_terms(text))
    ]
    doc_freqs = Counter(term for _, term_freqs, _ in docs for term in term_freqs)
    n_terms = sum(n for *_, n in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    result = Counter()
    for item_id, text in set(queries):
        query_freqs, scored = Counter(extract_terms(text)), []
        for doc_id, term_freqs, length in docs:
            norm = 100 - 75 + 75 * length * len(docs) // n_terms
            score = sum(
                query_freqs[t] * idf[t] * (10**9 * tf // (1000 * tf + 8 * norm))
                for t, tf in term_freqs.items()
            )
            scored += [(-score, doc_id is None, doc_id)] * (score > 0)
        top_k = enumerate(sorted(scored)[:k], 1)
        result.update(
            (item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in top_k
        )
    return result


def make_queries_df(spark, queries):
    return with_clashing_columns(
        spark.createDataFrame(queries, "item_id BIGINT, text STRING")
    )


def test_benchmark_ranking_matches_reference_sql(spark, sample_dir):
    ranked_df = ranked_documents(spark, sample_dir)
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_multiset(ranked_df) == Counter(
        run_reference_sql("ranked_documents", sample_dir)
    )


@pytest.mark.parametrize(
    ("per_segment", "block_bytes", "k"), [(4096, 1 << 20, 10), (37, 60_000, 3)]
)
def test_handles_edge_cases_duplicates_and_ties_across_segment_and_block_sizes(
    spark, per_segment, block_bytes, k
):
    rows = [(i, generate_prose(3 + i % 40, i % 3 and i)) for i in range(450)]
    rows += [
        *edge_case_rows(),
        (None, generate_prose(3, 0)),
        (500, "again " * 70_000),
        (501, "A_b-C é É x"),
    ]
    random.Random(1).shuffle(rows)
    queries = [(i, generate_prose(1 + 2 * i, i)) for i in range(20)]
    queries += [
        (20, None),
        (21, "?!"),
        (22, "unheard"),
        (23, "AGAIN again É c"),
        (24, generate_prose(20_000, -1)),
        (0, "x"),
    ]
    queries += [(None, generate_prose(40, -2)), queries[3]]
    index = SearchIndex.build(documents(spark, rows), documents_per_segment=per_segment)
    assert collect_multiset(
        index.search(make_queries_df(spark, queries), k, block_bytes=block_bytes)
    ) == brute_force_search(rows, queries, k)


def test_loads_two_persisted_batches_as_one_index(spark, tmp_path):
    rows = [(i, generate_prose(30, i)) for i in range(60)]
    queries = [(1, generate_prose(12, 7)), (2, generate_prose(12, 50))]
    for name, batch in (("a[1]", rows[:20]), ("b", rows[20:])):
        SearchIndex.build(documents(spark, batch), f"{tmp_path}/{name}")
    index = SearchIndex.load(spark, f"{tmp_path}/a[1]", f"{tmp_path}/b")
    assert collect_multiset(
        index.search(make_queries_df(spark, queries))
    ) == brute_force_search(rows, queries)
    assert index.search(make_queries_df(spark, [])).isEmpty()


def test_empty_corpus_returns_no_hits(spark):
    assert (
        SearchIndex.build(documents(spark, []))
        .search(make_queries_df(spark, [(1, "a word")]))
        .isEmpty()
    )


def test_sparse_table_returns_maximum_of_every_range():
    values = np.random.default_rng(1).integers(1, 1000, 70).astype(np.uint32)
    starts, ends = np.triu_indices(len(values) + 1)
    expected = [max(values[start:end], default=0) for start, end in zip(starts, ends)]
    assert SparseTable(values, len(values)).maxima(starts, ends).tolist() == expected


@pytest.mark.parametrize("spread", [1, 10**5])
def test_score_bounds_prune_most_documents_even_if_all_are_duplicates(spread):
    impacts = 500_000 + np.random.default_rng(2).integers(0, spread, (2, 4096))
    segment = Segment(
        4096, np.array([4096, 4096]), np.tile(np.arange(4096), 2), impacts.ravel()
    )
    scores, hits = segment.search(
        QueryBatch(np.array([0, 2]), np.array([0, 1]), np.array([9, 1])),
        np.zeros((1, 5), int),
    )
    expected_scores = [9, 1] @ impacts
    assert hits[0].tolist() == np.argsort(-expected_scores, kind="stable")[:5].tolist()
    assert (
        scores[0].tolist() == expected_scores[hits[0]].tolist()
        and segment.n_scored < 4096 / 10
    )
