"""Tests for secret detection and masking. All credentials are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.secret_scan import find_secrets, mask_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text):
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def collect_secret_spans(spark, texts):
    spans_by_id = dict(find_secrets(table(spark, list(enumerate(texts)))).collect())
    return [list(map(tuple, spans_by_id[doc_id])) for doc_id in range(len(texts))]


def test_pattern_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"=:\"' é😀\n",
        "token",
        "ſecret",
        "API_Key",
        "secret",
        "AKIA",
        "ABCD1234",
        "0123abcd",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2_000)]
    texts += [
        "token=secret = " + "A" * 16,
        "g" * 1_000_000,
        "aB" * 200_000,
        "token" + " " * 99_999,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    results = find_secrets(with_conflicting_columns(table(spark, rows))).collect()
    assert_same_rows(
        [
            (doc_id, [tuple(span) for span in spans if span.kind != "random"])
            for doc_id, spans in results
        ],
        [(doc_id, find_pattern_spans(text or "")) for doc_id, text in rows],
    )


def test_detects_random_keys_without_known_pattern(spark):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(300)]
    results = collect_secret_spans(spark, [f"é use {key}, then leave" for key in keys])
    assert (
        sum(spans == [("random", 6, 6 + len(key))] for spans, key in zip(results, keys))
        >= 290
    )


def test_digests_identifiers_and_words_are_not_flagged_as_random(spark):
    texts = [
        str(uuid.UUID(int=random.Random(2).getrandbits(128))),
        hashlib.sha256(b"x").hexdigest().upper(),
        "commit/" + hashlib.sha1(b"x").hexdigest(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"x").digest()).decode(),
        "AbstractSingletonProxyFactoryBean getElementsByTagNameNS2",
        "MAX_CONNECTION_RETRY_COUNT usr/lib/x86_64-linux-gnu/libssl",
        "Donaudampfschifffahrtsgesellschaft 2024-01-15/2024-02-16/000123",
    ]
    assert not [
        span
        for spans in collect_secret_spans(spark, texts)
        for span in spans
        if span[0] == "random"
    ]


def test_masking_preserves_other_text_and_columns(spark):
    rows = [*EDGE_CASE_ROWS, (9, 'é token = "0123456789abcdef0123" end')]
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in [*EDGE_CASE_ROWS, (9, 'é [ASSIGN]" end')]
    ]
    assert_same_rows(
        mask_secrets(with_conflicting_columns(table(spark, rows))), expected
    )


def test_query_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_pattern_spans(text)
        )
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.secret_spans(spark, sample_dir), expected)
