"""Results must not change when failed tasks are retried with reordered input rows. All texts are synthetic."""

from inkmask.llm.lexical_search import SearchIndex
from inkmask.llm.prefix_trie import build_prefix_trie
from tests.llm.corpora import collect_multiset, generate_prose
from tests.llm.test_lexical_search import brute_force_search
from tests.llm.test_prefix_trie import COLUMNS, reference_trie_rows
from tests.support.lost_tasks import reorder_per_attempt, run_with_task_failures

DOCUMENTS = [(i, generate_prose(3 + i % 40, i % 3 and i)) for i in range(200)]
ITEMS = [(i, generate_prose(8, i)) for i in range(6)]
TURNS = [
    (conv_id, turn, "user", str(conv_id >> turn & 1))
    for conv_id in range(60)
    for turn in range(1 + conv_id % 7)
]


def search_and_build_trie(spark, folder):
    docs = reorder_per_attempt(
        spark.createDataFrame(DOCUMENTS, "doc_id BIGINT, text STRING")
    )
    queries_df = spark.createDataFrame(ITEMS, "item_id BIGINT, text STRING")
    turns_df = reorder_per_attempt(
        spark.createDataFrame(
            TURNS, "conv_id BIGINT, turn INT, role STRING, text STRING"
        )
    )
    hits_df = SearchIndex.build(
        docs, f"{folder}/index", documents_per_segment=37
    ).search(queries_df)
    return collect_multiset(hits_df), collect_multiset(
        build_prefix_trie(turns_df).with_end_digests(), *COLUMNS
    )


def test_search_and_trie_are_deterministic_under_task_retries(tmp_path):
    (hits, nodes), n_failed_tasks = run_with_task_failures(
        search_and_build_trie, tmp_path
    )
    assert hits == brute_force_search(DOCUMENTS, ITEMS)
    assert nodes == reference_trie_rows(TURNS)
    assert n_failed_tasks >= 10
