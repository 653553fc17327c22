import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    id_sort_key,
    generate_text,
    table,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)
from tillroll.llm import queries
from tillroll.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    content_defined_chunks,
    drop_exact_duplicates,
    exact_copies,
)

TEXT = generate_text(0, 2_000)
ROWS = [
    *EDGE_CASE_ROWS,
    (10, TEXT),
    (11, TEXT.replace(" ", "\n ")),
    (12, TEXT.replace(" ", "\t\t")),
    (13, TEXT + "x"),
    (14, TEXT.replace(" ", " ")),
    (15, "a" * MAX_CHUNK_BYTES + "b" * MAX_CHUNK_BYTES),
    (16, "b" * MAX_CHUNK_BYTES + "a" * MAX_CHUNK_BYTES),
    (17, "a" * MAX_CHUNK_BYTES),
    (18, "a" * MAX_CHUNK_BYTES * 2),
    (5, "Twice the same row, with the same id."),
]


def group_by_normalized_text(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))):
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    return groups


def brute_force_dedup(rows):
    return [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in group_by_normalized_text(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    ]


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_duplicate_detection_handles_fingerprint_collisions(spark, fingerprint_bits):
    result_df = exact_copies(
        with_conflicting_columns(table(spark, ROWS)), fingerprint_bits
    )
    assert_same_rows(result_df, brute_force_dedup(ROWS))


def test_very_long_texts(spark):
    long_text = generate_text(1, 5_000) * 150
    rows = [(1, long_text), (2, long_text + " "), (3, long_text[:-1] + "?")]
    assert_same_rows(exact_copies(table(spark, rows)), brute_force_dedup(rows))


def test_dedup_keeps_one_full_row_per_group_without_python_udfs(spark):
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(table(spark, ROWS))
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*group[0], *CONFLICTING_COLUMNS)
            for group in group_by_normalized_text(ROWS).values()
        ],
    )
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(deduplicated_df))


def test_insertion_changes_only_nearby_chunks(spark):
    chunks_df = table(spark, [(1, TEXT), (2, "new " + TEXT)], 1).select(
        content_defined_chunks(col("text"))
    )
    (before,), (after,) = chunks_df.collect()
    assert b"".join(before) == TEXT.encode()
    assert all(
        MIN_CHUNK_BYTES <= len(chunk) <= MAX_CHUNK_BYTES for chunk in before[:-1]
    )
    assert len(before) > 8 and len(set(after) - set(before)) <= 2


def test_query_matches_reference_sql(spark, sample_dir):
    query = queries.exact_copy_groups
    assert_matches_sql(query(spark, sample_dir), query, sample_dir)
