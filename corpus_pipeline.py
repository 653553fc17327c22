"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the dataset directory. All
stages except the last preserve their input columns. For the handling of nulls, duplicate rows and
empty tables, see the corresponding operator in `tillroll.llm`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.documents import store
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.pii import mask_pii
from tillroll.llm.quality_classifier import drop_low_quality, train_quality_model
from tillroll.llm.queries import is_held_out, with_piece_checksums
from tillroll.operators.partitioning import repartition_across_cores
from tillroll.sources.dataset import Dataset


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels`. Keep all rows if there are no labels."""
    labels = Dataset(spark, sf_dir).stored("labels").filter(~is_held_out())
    return drop_low_quality(docs, train_quality_model(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null text is treated as blank."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep blank rows and the first row of each cluster (Jaccard >= 80% on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and update `n_chars` if present. No rows are dropped."""
    return mask_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 tokens. Empty documents yield an EOS token."""
    return with_piece_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return packed sequences for `documents`, writing each stage to shared storage as Parquet."""
    docs = Dataset(spark, sf_dir).stored("documents")
    for _, stage in STAGES:
        docs = store(stage(spark, repartition_across_cores(docs), sf_dir))
    return docs
