import hashlib
import zlib

import numpy as np
import pytest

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
from tillroll.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)


def make_document_text(doc_id):
    """Generate synthetic text: clean for even IDs, corrupted by symbols or repetition for odd IDs."""
    words = generate_text(doc_id, 40).split()
    if doc_id % 2 == 0:
        return " ".join(words)
    return " ".join(
        f"{word}$$" if doc_id % 4 == 1 else f"{word} " * 9 for word in words
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


TRAINING_DOCS = [(doc_id, make_document_text(doc_id)) for doc_id in range(100, 300)]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id, _ in TRAINING_DOCS]
LABELS += [(100, 1), (102, None), (None, 0), (5, 0), (5, 1)]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(table(spark, [*TRAINING_DOCS, *EDGE_CASE_ROWS]))
    return train_quality_model(docs, make_labels_df(spark, [*LABELS, (1, 0)]))


def test_classifies_unseen_texts_correctly(spark, model):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(1_000, 1_100)]
    filtered_df = drop_low_quality(with_conflicting_columns(table(spark, rows)), model)
    assert_same_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in rows[::2]])


def test_score_uses_full_text_and_is_independent_of_partitioning(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(0, 5_000)),
        (21, generate_text(0, 5_000) + f" {make_document_text(1)}" * 5_000),
    ]
    single_partition_rows, multi_partition_rows = (
        score_quality(table(spark, rows, n), model).collect() for n in (1, 4)
    )
    assert_same_rows(single_partition_rows, multi_partition_rows)
    scores = dict(single_partition_rows)
    assert len(single_partition_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in single_partition_rows
    )
    assert scores[1] == scores[2] == scores[3] and scores[21] < 0.3 < 0.7 < scores[20]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    labels_df = make_labels_df(spark, LABELS)
    forward_model, reversed_model = (
        train_quality_model(
            table(spark, rows), labels_df, max_examples=20, max_bytes=1_000
        )
        for rows in (TRAINING_DOCS, TRAINING_DOCS[::-1])
    )
    assert np.array_equal(forward_model.embeddings, reversed_model.embeddings)
    assert 0 < forward_model.embeddings.any(axis=1).sum() <= 4 * 1_000


def test_oversized_example_does_not_exhaust_sample_budget(spark):
    body = generate_text(1, 20_000)
    variants = (f"{i} {body}".encode() for i in range(3_000))
    first_in_sample = min(variants, key=lambda text: hashlib.sha256(text).digest())
    docs = table(spark, [*TRAINING_DOCS, (7, first_in_sample.decode())])
    labels_df = make_labels_df(spark, [*LABELS, (7, 1)])
    trained_model = train_quality_model(docs, labels_df, max_bytes=len(first_in_sample))
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(1_000, 1_100)]
    assert_same_rows(drop_low_quality(table(spark, rows), trained_model), rows[::2])


def test_keeps_all_rows_when_labels_are_empty(spark):
    docs = table(spark, EDGE_CASE_ROWS)
    untrained_model = train_quality_model(docs, make_labels_df(spark, []))
    assert_same_rows(drop_low_quality(docs, untrained_model), EDGE_CASE_ROWS)


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = read_stored_rows(sample_dir, "labels", ("doc_id", "quality"))
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row[1:] == (is_held_out(row[0]), row.score, row.score >= 0.7) for row in scores
    )
    predictions = {row.doc_id: row.predicted for row in scores}
    is_correct = [
        predictions[doc_id] == quality
        for doc_id, quality in labels
        if is_held_out(doc_id)
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in labels
    ]
    make_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)
