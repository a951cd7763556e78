import math
from collections import Counter

import pytest

from inkmask.plans import estimates
from tests.support import naive
from tests.support.archive import assert_rows, group_by_key
from tests.support.odd_archive import write_archive


def get_sensitive_entities(archive):
    return [
        entity
        for entity in archive.model_entities
        if entity.label in naive.SENSITIVE_LABELS and entity.surface
    ]


def compute_leak_rates(archive):
    texts = [
        release.text for release in archive.legacy_outputs if release.text is not None
    ]
    leaked_label_sets = [
        {leak.label for leak in archive.redaction.entities(text)} for text in texts
    ]
    rates = {
        category: sum(
            bool(labels & leaked_labels) for leaked_labels in leaked_label_sets
        )
        / len(texts)
        for category, labels in naive.CATEGORIES.items()
    }
    return len(texts), rates


def assert_frequent_values(df, surfaces):
    assert df.dtypes == [("surface", "string"), ("approx_n", "bigint")]
    exact_counts = Counter(surfaces)
    approx_counts = dict(df.collect())
    assert {
        surface for surface, n in exact_counts.items() if n >= len(surfaces) / 1000
    } <= set(approx_counts)
    for surface, estimate in approx_counts.items():
        assert exact_counts[surface] >= len(surfaces) / 2000
        assert abs(estimate - exact_counts[surface]) <= len(surfaces) / 2000


def test_approx_distinct_values(spark, archive):
    entities = get_sensitive_entities(archive)
    groups = group_by_key(
        entities, lambda entity: ("mailbox", entity.mailbox, entity.label)
    )
    groups |= group_by_key(entities, lambda entity: ("all", None, entity.label))
    result = estimates.approx_distinct_values(spark, archive.folder)
    schema = "level string, mailbox string, label string, n_rows bigint"
    assert_rows(
        result.drop("approx_values"),
        schema,
        [(*group, len(rows)) for group, rows in groups.items()],
    )
    for row in result.collect():
        exact_count = len({entity.surface for entity in groups[row[:3]]})
        assert row.approx_values == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_frequent_values(spark, archive):
    surfaces = [entity.surface for entity in get_sensitive_entities(archive)]
    assert_frequent_values(
        estimates.approx_frequent_values(spark, archive.folder), surfaces
    )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    surfaces = [f"common {n}" for n in range(60, 320, 4) for _ in range(n)] + [
        f"rare {i}" for i in range(200_000)
    ]
    folder = write_archive(
        tmp_path,
        {"model_entities": [(1, "ann", 0, 1, "GPE", s, None) for s in surfaces]},
    )
    assert_frequent_values(estimates.approx_frequent_values(spark, folder), surfaces)
    for row in estimates.approx_distinct_values(spark, folder).collect():
        assert row.approx_values == pytest.approx(len(set(surfaces)), rel=0.05)


def test_approx_masked_share_quantiles(spark, archive):
    groups = group_by_key(
        (release for release in archive.legacy_outputs if release.text),
        lambda release: release.mailbox,
    )
    result = estimates.approx_masked_share_quantiles(spark, archive.folder)
    release_counts = [(mailbox, len(releases)) for mailbox, releases in groups.items()]
    assert_rows(
        result.drop("p50", "p90", "p99"),
        "mailbox string, n_releases bigint",
        release_counts,
    )
    for row in result.collect():
        shares = sorted(
            release.text.count(naive.MASK_CHAR) / len(release.text)
            for release in groups[row.mailbox]
        )
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((q - 0.01) * len(shares))
            max_rank = math.ceil((q + 0.01) * len(shares))
            assert estimate in shares[max(min_rank - 1, 0) : max_rank]


def test_leak_rate_is_exact_when_every_release_is_sampled(spark, archive):
    n_releases, rates = compute_leak_rates(archive)
    assert_rows(
        estimates.estimate_leak_rate(spark, archive.folder, sample_size=n_releases + 1),
        "category string, n_releases bigint, n_sampled bigint, leak_rate double",
        [(category, n_releases, n_releases, rate) for category, rate in rates.items()],
    )


def test_sampled_leak_rate_is_deterministic_and_within_tolerance(spark, sample_archive):
    n_releases, rates = compute_leak_rates(sample_archive)
    first, second = (
        estimates.estimate_leak_rate(spark, sample_archive.folder, 200).collect()
        for _ in range(2)
    )
    assert first == second
    for row in first:
        assert (row.n_releases, row.n_sampled) == (n_releases, 200)
        assert row.leak_rate == pytest.approx(rates[row.category], abs=0.07)
