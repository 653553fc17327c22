import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.substring_dedup import remove_repeats


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = (
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    counts = Counter(windows)
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )


@pytest.mark.parametrize("bucket_bytes", [1 << 19, 600], ids=["whole", "dealt_again"])
def test_matches_brute_force_on_edge_cases(spark, bucket_bytes):
    passage = generate_text(0, 70)
    boundary_text = "".join(random.Random(1).choices("abcdef", k=399))
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (i, f"{generate_text(i, i % 40)} {passage} {generate_text(i + 999, 30)}")
            for i in range(101, 160)
        ),
        *((20 + i, f"{i}{boundary_text[:200]}{i}") for i in range(2)),
        *((22 + i, f"{i}{boundary_text[200:]}{i}") for i in range(2)),
        (30, "z" * 200),
        (31, "y" * 201),
        (32, "Ha " * 30_000),
        (33, generate_text(200, 50) + " and again " + generate_text(200, 50)),
        (34, generate_text(201, 80)),
        (34, generate_text(201, 80)),
        (35, generate_text(202, 80)[:150]),
        (36, generate_text(202, 80)[150:300]),
        (37, generate_text(202, 80)),
        (38, generate_text(203, 20_000)),
        (39, generate_text(203, 20_000)[30_000:70_000]),
    ]
    result_df = remove_repeats(
        with_conflicting_columns(table(spark, rows)), 200, bucket_bytes
    )
    assert_same_rows(result_df, brute_force_dedup(rows, 200))


@pytest.mark.parametrize("length", [3, 17])
def test_matches_brute_force_on_random_small_alphabet_texts(spark, length):
    rng = random.Random(length)
    alphabet = "aé" if length > 8 else "abcdefghijklmnopqrstuvwxyzé"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    assert_same_rows(
        remove_repeats(table(spark, rows), length, 300), brute_force_dedup(rows, length)
    )


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(
            read_stored_rows(data_dir), 200
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
