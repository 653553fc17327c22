"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.pii_sentences import SENTENCES
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.crf import Crf, Sequences
from tillroll.llm.pii import PATTERN_KINDS, find_pii, mask_pii
from tillroll.llm.pii_tagger import default_tagger, train_tagger
from tillroll.llm.spans import SPANS_TYPE


def find_pattern_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    def is_luhn_valid(number):
        doubled = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"@..  -+(é😀_\n",
        "a",
        "b.c",
        "@x.y",
        "1",
        "0255.",
        "256.",
        "7.",
        "4111",
        "1111",
        "٣",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "".join(rng.choices(fragments, k=60)))
            for doc_id in range(100, 3_000)
        ),
    ]
    rows.append(
        (9, "4111-1111 1111-1111, 1.2.3.4.5.6.7.8, a@b.c_d@e.f, +49 (30) 1234-5678.")
    )
    results = find_pii(with_conflicting_columns(table(spark, rows))).collect()
    assert_same_rows(
        [
            (doc_id, [tuple(span) for span in spans if span.kind in PATTERN_KINDS])
            for doc_id, spans in results
        ],
        [(doc_id, find_pattern_spans(text or "")) for doc_id, text in rows],
    )


def test_very_long_words_and_lines(spark):
    prefixes = ["a" * 1_000_000, "1" * 300_000 + ".1.1.1", generate_text(0, 50_000)]
    rows = [
        (doc_id, f"{prefix} ask Dr. Ada Quill or x@y.org")
        for doc_id, prefix in enumerate(prefixes)
    ]
    for _, text in mask_pii(table(spark, rows)).collect():
        assert text.endswith(" ask Dr. [NAME] or [EMAIL]")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Yesterday Prof. Émile Varga gave a talk.", {"name": "Émile Varga"}),
        ("Thanks!\nHis name is Tobias Wren, I think", {"name": "Tobias Wren"}),
        ("We moved to 48 Juniper Road in spring.", {"address": "48 Juniper Road"}),
        ("The patient, born 03/11/1974, is well", {"birthdate": "03/11/1974"}),
        ("ring (212) 555-0147 tonight", {"telephone": "(212) 555-0147"}),
        ("her record shows 078-05-1120.", {"idnumber": "078-05-1120"}),
        ("a mistyped 4111111111111112 came in", {"account": "4111111111111112"}),
        ("The Northern Pacific Railway opened on 08/09/2013 with 300 Guests", {}),
        ("Release 2.14.1 fixed 1,200 bugs. New York Times Best Seller", {}),
        ("Ha Ha Ha Ha Ha Ha of of of", {}),
        ("St St St St st st. Drive, drive! 5 5 5 101", {}),
    ],
)
def test_tagger_generalizes_to_unseen_sentences(text, expected):
    (spans,) = default_tagger().tag(pa.array([text]))
    assert {kind: text[start:end] for kind, start, end in spans} == expected


def test_precision_and_recall_on_held_out_sentences():
    predicted, ground_truth = set(), set()
    spans_per_sentence = default_tagger().tag(pa.array([text for text, _ in SENTENCES]))
    for (text, expected), spans in zip(SENTENCES, spans_per_sentence):
        predicted |= {(text, kind, text[start:end]) for kind, start, end in spans}
        ground_truth |= {(text, *span) for span in expected}
    assert len(predicted & ground_truth) >= 0.95 * len(predicted)
    assert len(predicted & ground_truth) >= 0.9 * len(ground_truth)


def test_adjacent_numbers_are_both_masked(spark):
    rows = [(1, "so +1 (212) 555-0147 4111111111111111 it is")]
    assert mask_pii(table(spark, rows)).first().text == "so [TELEPHONE] [ACCOUNT] it is"


def test_masking_adjacent_values_leaves_no_pattern_matches(spark):
    values = [
        "192.0.2.44",
        "198.51.100.7",
        "4111111111111111",
        "378282246310005",
        "+49 30 5550172",
    ]
    pairs = product([*values, "a@b.c1"], values)
    rows = [
        (doc_id, f"Order {left} {right} ist da.")
        for doc_id, (left, right) in enumerate(pairs)
    ]
    masked_texts = [row.text for row in mask_pii(table(spark, rows)).collect()]
    assert [text for text in masked_texts if find_pattern_spans(text)] == []


def test_number_obscured_by_adjacent_match_is_not_reported_as_pattern_kind(spark):
    text = "Pf 192.0.2.44 378282246310005 gech."
    (spans,) = find_pii(table(spark, [(1, text)])).select("spans").first()
    assert list(map(tuple, spans)) == [("ip", 3, 13), ("account", 14, 29)]


@pytest.mark.parametrize(
    "lead", [0, 4, 12], ids=["no lead", "slight lead", "decisive lead"]
)
@pytest.mark.parametrize("seed", range(4))
def test_viterbi_finds_highest_scoring_path(seed, lead):
    rng = np.random.default_rng(seed)
    attributes = {"edge": 0, "p": 1, "q": 2}
    crf = Crf(attributes, rng.normal(size=(5, 3, 3)), 3 * rng.normal(size=(3, 3)))
    crf.weights[2, attributes["p"], 0] += lead
    offsets = np.cumsum([0, *rng.integers(0, 7, 40)])
    tokens = rng.integers(0, 4, offsets[-1])
    batch = Sequences([["p"], ["q"], ["p", "q"], ["new"]], tokens, offsets)
    emissions = crf.emissions(batch)
    labels = crf.decode(batch)
    for start, end in pairwise(offsets):
        scores = {
            path: sum(emissions[start + i, label] for i, label in enumerate(path))
            + sum(crf.transitions[transition] for transition in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert scores[tuple(labels[start:end])] == pytest.approx(
            max(scores.values()), abs=1e-4
        )


def test_tagger_learns_custom_entity_types_from_dataframe(spark):
    rows = [
        (f"{generate_text(i, 1)[:2]} AB/{i} goes on", [("badge", 3, 9)])
        for i in range(100, 130)
    ]
    rows += [("plain AB words, 123 of them", []), (None, None)]
    training_df = spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")
    masked_df = mask_pii(
        table(spark, [(1, "see XY/777 now")]), train_tagger(training_df)
    )
    assert masked_df.first().text == "see [BADGE] now"
    with pytest.raises(ValueError, match="over 5 rows"):
        train_tagger(training_df, max_rows=5)


def test_masking_preserves_other_text_and_columns(spark):
    rows = [*EDGE_CASE_ROWS, (9, "é a@b.org and +1 (212) 555-0147.")]
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in [*EDGE_CASE_ROWS, (9, "é [EMAIL] and [PHONE].")]
    ]
    assert_same_rows(mask_pii(with_conflicting_columns(table(spark, rows))), expected)


def test_query_on_sample_data_does_not_flag_clean_documents(spark, sample_dir):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in read_stored_rows(sample_dir):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_pattern_spans(text)
        )
        counts = map(serialized_spans.count, PATTERN_KINDS)
        assert results_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert results_by_id[doc_id].spans.startswith(serialized_spans)
        assert results_by_id[doc_id].spans == serialized_spans or re.search(
            "[0-9]{4}", text
        )
