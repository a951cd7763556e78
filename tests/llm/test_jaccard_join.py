import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from inkmask.llm import fragment_join, jaccard_join, queries
from inkmask.llm.corpus import select_id_and_text
from inkmask.llm.jaccard_join import near_duplicate_groups
from inkmask.llm.set_blocks import JoinSettings
from inkmask.llm.shingles import count_unshared_ngrams
from tests.llm.corpora import (
    collect_multiset,
    run_reference_sql,
    documents,
    generate_words,
    edge_case_rows,
    split_words,
)


def make_shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, threshold_percent):
    shingles = [make_shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    representatives = [
        min(cluster, key=lambda n: (rows[n][0] is None, rows[n][0], n))
        for cluster in clusters
    ]
    return Counter(
        (rows[n][0], len(shingles[n]), rows[rep][0], n_links[n], rep == n)
        for n, rep in enumerate(representatives)
    )


def make_near_duplicate_corpus():
    rng, texts = random.Random(0), []
    for seed in range(12):
        words = generate_words(rng.choice([6, 30, 90, 200]), seed)
        for _ in range(60 if seed == 3 else rng.randint(1, 12)):
            edited = list(words)
            for _ in range(rng.randint(0, 4)):
                pos = rng.randrange(len(edited) + 1)
                edited[pos : pos + rng.randint(0, 2)] = rng.choice(
                    [[], ["the"], [f"own{rng.random()}"]]
                )
            texts.append(edited)
    for _ in range(60):
        texts.append(generate_words(150, 99))
        texts[-1][rng.randrange(150)] = rng.choice(["the", f"own{rng.random()}"])
    chain = generate_words(400, 100)
    template = generate_words(44, 101)
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    for i, n_unique_words in enumerate([1, 5, 6, 10, 11] * 5):
        texts.append([*template, *(f"id{i}x{pos}" for pos in range(n_unique_words))])
    texts += [
        template,
        template,
        ["Two", "WORDS"],
        ["two", "words"],
        ["É"],
        ["é"],
        ["la"] * 9,
        ["la"] * 70,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        (None, " ".join(template)),
        (7, " ".join(chain[:99])),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("width", "settings"),
    [
        (5, JoinSettings(block_sets=7, block_grams=500, cell_blocks=2)),
        (2, JoinSettings(percent=50, fragments=3)),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, width, settings):
    rows = make_near_duplicate_corpus()
    expected = brute_force_clusters(rows, width, settings.percent)
    assert max(n_links for _, _, _, n_links, _ in expected) > 10
    assert (
        collect_multiset(near_duplicate_groups(documents(spark, rows), width, settings))
        == expected
    )


def test_join_size_scales_linearly_with_cluster_size(spark, monkeypatch):
    base_words = generate_words(400, 7)
    rng = random.Random(1)
    join_row_counts = []

    def join_spy(*args):
        join_row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    def make_near_duplicate(n_copies):
        # Scale the edit vocabulary with the cluster size to keep the rate of chance edit collisions constant.
        edits = {
            pos: f"edit{rng.randrange(n_copies // 25)}"
            for pos in rng.sample(range(len(base_words)), 3)
        }
        return " ".join(edits.get(pos, word) for pos, word in enumerate(base_words))

    original_join = fragment_join.meetings
    monkeypatch.setattr(fragment_join, "meetings", join_spy)
    for n_copies in (1000, 4000):
        docs = documents(
            spark, [(n, make_near_duplicate(n_copies)) for n in range(n_copies)]
        )
        clusters_df = near_duplicate_groups(docs, settings=JoinSettings(block_sets=16))
        assert collect_multiset(clusters_df, "component_id", "n_links") == {
            (0, n_copies - 1): n_copies
        }
        assert join_row_counts[-1] < 2 * n_copies
    assert join_row_counts[1] <= 4 * join_row_counts[0] + 1000


def test_skewed_join_keys_are_spread_across_partitions(spark, monkeypatch, many_ranges):
    template = generate_words(60, 1)
    chain = generate_words(400, 2)
    rows = [(7, " ".join([*template, f"id{i}"])) for i in range(120)]
    rows += [
        (100 + start, " ".join(chain[start : start + 100]))
        for start in range(0, 300, 2)
    ]
    original_join = jaccard_join.split_join
    max_partition_shares = {}

    def join_spy(left_df, lookup_df, on, *args, **kwargs):
        joined_df = original_join(left_df, lookup_df, on, *args, **kwargs)
        [([hot_key], n_rows)] = collect_multiset(joined_df, on).most_common(1)
        rows_per_partition = [
            n
            for (key, _), n in collect_multiset(
                joined_df, on, F.spark_partition_id()
            ).items()
            if key == hot_key
        ]
        assert n_rows >= 120
        max_partition_shares[on] = max(rows_per_partition) / n_rows
        return joined_df

    monkeypatch.setattr(jaccard_join, "split_join", join_spy)
    clusters_df = near_duplicate_groups(
        documents(spark, rows), settings=JoinSettings(rows_per_part=3)
    )
    assert collect_multiset(clusters_df) == brute_force_clusters(rows, 5, 80)
    assert (
        max_partition_shares.keys() == {"doc_id", "gram", "root", "name"}
        and max(max_partition_shares.values()) < 0.4
    )


def test_unshared_ngram_counts_are_summed_across_fragments(spark):
    rows = make_near_duplicate_corpus()
    doc_freqs = Counter(gram for _, text in rows for gram in make_shingles(text))
    id_counts = Counter(doc_id or 0 for doc_id, _ in rows)
    unshared_counts = {
        doc_id: sum(doc_freqs[gram] == 1 for gram in make_shingles(text))
        for doc_id, text in rows
    }
    counts_df = count_unshared_ngrams(
        select_id_and_text(documents(spark, rows), "doc_id", "text"), 5, n_fragments=13
    )
    assert dict(counts_df.collect()) == {
        doc_id: n
        for doc_id, n in unshared_counts.items()
        if n and id_counts[doc_id or 0] == 1
    }


def test_sample_matches_reference_sql(spark, sample_dir):
    assert collect_multiset(queries.near_duplicates(spark, sample_dir)) == Counter(
        run_reference_sql("near_duplicates", sample_dir)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
