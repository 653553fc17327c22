"""Corpus operators exposed as queries over a directory of `documents`, `labels` and `pages`.

Each query reports on every row and replaces large outputs with digests, so runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tillroll.llm import pii, secret_scan
from tillroll.llm.bpe import encode_documents
from tillroll.llm.exact_dedup import exact_copies
from tillroll.llm.jaccard_join import jaccard_groups
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_classifier import (
    THRESHOLD,
    score_quality,
    train_quality_model,
)
from tillroll.llm.quality_rules import BASE_RULES, assess_quality
from tillroll.llm.spans import format_spans, filter_spans_by_kind
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.llm.warc import read_archive, write_archive
from tillroll.operators.partitioning import repartition_across_cores
from tillroll.sources.dataset import Dataset
from tillroll.storage.workspace import get_shared_directory


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which document to keep from each group of exact duplicates, ignoring whitespace."""
    return exact_copies(Dataset(spark, data_dir).stored("documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and random-looking strings found in each document."""
    spans_df = secret_scan.find_secrets(_load_documents(spark, data_dir))
    return _build_span_report(spans_df, secret_scan.PATTERN_KINDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into sequences with power-of-two lengths of up to 2,048 tokens."""
    return with_piece_checksums(pack_documents(_load_documents(spark, data_dir))).drop(
        "ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeats(_load_documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte-level BPE token count and digests of its IDs and decoded text."""
    return encode_documents(_load_documents(spark, data_dir), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to the shared directory, then read their records back via the index."""
    pages = repartition_across_cores(Dataset(spark, data_dir).stored("pages"))
    location = get_shared_directory(spark).new_temporary_child("archive").location
    write_archive(pages, location)
    records = read_archive(spark, location, pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained with a quarter of the labels held out."""
    docs = _load_documents(spark, data_dir)
    labels = Dataset(spark, data_dir).stored("labels")
    model = train_quality_model(docs, labels.filter(~is_held_out()))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and its results for the base and full rule sets."""
    base_rule_names = array(*(lit(rule.name) for rule in BASE_RULES))
    return assess_quality(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by 85% Jaccard similarity on four-word shingles."""
    groups = jaccard_groups(
        _load_documents(spark, data_dir), shingle_words=4, percent=85
    )
    return groups.drop("representative_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII found in each document."""
    return _build_span_report(
        pii.find_pii(_load_documents(spark, data_dir)), pii.PATTERN_KINDS
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% evaluation holdout. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def with_piece_checksums(sequences: DataFrame) -> DataFrame:
    """Add `ids_crc32` and `offset`, which is always 0 because each piece fills its sequence."""
    return sequences.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "bucket",
        "ids",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(
        Dataset(spark, data_dir).stored("documents").select("doc_id", "text")
    )


def _build_span_report(
    spans_df: DataFrame, pattern_kinds: tuple[str, ...]
) -> DataFrame:
    spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
