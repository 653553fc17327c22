import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    id_sort_key,
    generate_text,
    table,
    words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tillroll.llm import jaccard_join, queries
from tillroll.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_link_counts,
    jaccard_pairs,
)
from tillroll.llm.partenum import compute_signatures


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard_if_similar(left, right, percent):
    intersection_size = len(left & right)
    union_size = len(left | right)
    return (
        intersection_size / union_size
        if intersection_size and 100 * intersection_size >= percent * union_size
        else None
    )


def brute_force_groups(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if groups[left] is not groups[right] and jaccard_if_similar(
            shingle_sets[left], shingle_sets[right], percent
        ):
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    roots = [min(group, key=lambda i: id_sort_key(rows[i][0])) for group in groups]
    return [
        (row[0], len(shingle_set), rows[root])
        for row, shingle_set, root in zip(rows, shingle_sets, roots)
    ]


def make_near_duplicate_chains(seed):
    """Generate clusters where each text is an edit of an earlier one, so similar pairs form chains."""
    rng, texts = random.Random(seed), []
    for num_words, num_variants in ((3, 5), (9, 15), (33, 30), (64, 60), (130, 60)):
        cluster = [words(rng, num_words)]
        for _ in range(num_variants):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(1, 3)):
                position = rng.choice([len(variant), rng.randrange(len(variant) + 1)])
                variant[position : position + rng.randint(0, 1)] = words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_sets_at_the_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 140), 255, 256, 257, 300, 1_024, 1_200] * 6:
        union = rng.integers(2**64, size=union_size, dtype=np.uint64)
        num_differing = union_size * (100 - percent) // 100
        num_left_only = rng.choice([0, num_differing, rng.integers(num_differing + 1)])
        pair = (
            union[: union_size - num_differing + num_left_only],
            union[num_left_only:],
        )
        assert len(
            np.intersect1d(
                *(
                    compute_signatures(hashes, hashes % 5 > 1, percent)
                    for hashes in pair
                )
            )
        )


def test_shared_boilerplate_produces_no_shared_signatures():
    rng = np.random.default_rng(0)
    boilerplate = rng.integers(2**64, size=60, dtype=np.uint64)
    suffixes = rng.integers(2**64, size=(500, 90), dtype=np.uint64)
    shingle_sets = (np.append(boilerplate, suffix) for suffix in suffixes)
    signatures = np.concatenate(
        [
            compute_signatures(hashes, np.arange(150) >= 60, 85)
            for hashes in shingle_sets
        ]
    )
    assert len(np.unique(signatures)) == len(signatures)


@pytest.mark.parametrize("tile_shingles", [1 << 17, 500], ids=["whole", "cut"])
def test_groups_match_brute_force(spark, tile_shingles):
    long_text = generate_text(1, 60_000)
    rows = [
        *EDGE_CASE_ROWS,
        *make_near_duplicate_chains(0),
        (20, "ONE"),
        (21, "É"),
        (22, "é"),
    ]
    rows += [(30, long_text), (31, long_text[9_000:])]
    groups_df = jaccard_groups(
        with_conflicting_columns(table(spark, rows)), 4, 85, tile_shingles
    )
    sorted_rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    min_id_by_text = {text or "": doc_id for doc_id, text in reversed(sorted_rows)}
    expected = [
        (*doc_fields, root_row[0], min_id_by_text[text or ""])
        for (_, text), (*doc_fields, root_row) in zip(
            rows, brute_force_groups(rows, 4, 85)
        )
    ]
    assert_same_rows(groups_df, expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_duplicate_chains(1)
    distinct_docs = sorted(
        {text: (doc_id, shingles(text, 3)) for doc_id, text in rows[::-1]}.values()
    )
    expected = [
        (left_id, right_id, similarity)
        for (left_id, left_shingles), (right_id, right_shingles) in combinations(
            distinct_docs, 2
        )
        if (similarity := jaccard_if_similar(left_shingles, right_shingles, 70))
    ]
    assert len(expected) > 300
    assert_same_rows(
        jaccard_pairs(table(spark, rows), 3, 70, tile_shingles=2_000), expected
    )


def test_link_counts_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *make_near_duplicate_chains(3),
        *make_near_duplicate_chains(3)[:40],
    ]
    shingle_sets = [shingles(text, 3) for _, text in rows]
    expected = [
        (
            doc_id,
            sum(bool(jaccard_if_similar(left, right, 70)) for right in shingle_sets)
            - bool(left),
        )
        for (doc_id, _), left in zip(rows, shingle_sets)
    ]
    assert_same_rows(
        jaccard_link_counts(with_conflicting_columns(table(spark, rows)), 3, 70, 2_000),
        expected,
    )
    assert jaccard_link_counts(table(spark, [])).collect() == []


def make_cluster_with_outlier():
    """Generate near-duplicates plus an outlier just below the threshold that sorts first by digest."""
    base_text = generate_text(3, 100)
    candidates = (
        f"{base_text} {generate_text(seed, 19)}" for seed in range(10_000, 20_000)
    )
    outlier = min(candidates, key=lambda text: hashlib.sha256(text.encode()).digest())
    return [
        (0, outlier),
        *((doc_id, f"{base_text} {doc_id}") for doc_id in range(1, 601)),
    ]


def test_outlier_does_not_trigger_all_pairs_comparison_in_large_cluster(
    spark, monkeypatch
):
    unmatched_nodes = set()
    original_visit_links = jaccard_join._Join.visit_links

    def spy_visit_links(join, unmatched_df, members_df):
        unmatched_nodes.update(unmatched_df.select("node").collect())
        return original_visit_links(join, unmatched_df, members_df)

    monkeypatch.setattr(jaccard_join._Join, "visit_links", spy_visit_links)
    groups_df = jaccard_groups(
        table(spark, make_cluster_with_outlier()), 4, 85, tile_shingles=6_000
    )
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 1), (1, 600)])
    assert len(unmatched_nodes) == 1


def test_cells_per_pivot_are_capped(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CELLS_PER_PIVOT", 3)
    join = jaccard_join._Join.prepare(
        table(spark, make_cluster_with_outlier()[1:]), 4, 85, 6_000
    )
    cell_counts = [
        count for _, count in join.pivots().groupBy("node").count().collect()
    ]
    assert sum(cell_counts) >= 20 and max(cell_counts) <= 3
    assert_same_rows(join.roots().groupBy("root").count().drop("root"), [(599,)])


def test_dedup_keeps_first_row_per_group(spark):
    rows = [*EDGE_CASE_ROWS, *make_near_duplicate_chains(2)]
    expected = {
        (*root_row, *CONFLICTING_COLUMNS)
        for *_, root_row in brute_force_groups(rows, 5, 80)
    }
    assert_same_rows(
        drop_near_duplicates(with_conflicting_columns(table(spark, rows))), expected
    )


def test_query_matches_reference_sql(spark, sample_dir):
    query = queries.near_copy_groups
    assert_matches_sql(query(spark, sample_dir), query, sample_dir)
