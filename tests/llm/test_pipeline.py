import pytest
from pyspark.sql.functions import col, length

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    generate_text,
    table,
)
from tests.llm.test_packing import brute_force_packing as pieces_of
from tests.support.compare import assert_same_rows
from tillroll.llm.bpe import encode_documents
from tillroll.llm.documents import store
from tillroll.llm.quality_rules import assess_quality
from tillroll.llm.secret_scan import find_secrets
from tillroll.llm.substring_dedup import remove_repeats

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100, 160)]

# The corrupted texts and the email address are synthetic.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 120).replace(" ", "### "))
    for doc_id in range(200, 240)
]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1].replace(" ", "", 1)),
    (301, CLEAN_DOCS[1][1] + " more"),
    (302, f"{generate_text(302, 120)} ada@mail.example"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = table(spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS]).withColumn(
        "n_chars", length("text")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in [*CLEAN_DOCS[10:], *LOW_QUALITY_DOCS[10:]]
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, corpus_dir):
    sequences_df = run(spark, corpus_dir).drop("ids_crc32", "sequence_id", "offset")
    assert_same_rows(
        sequences_df,
        pieces_of([*CLEAN_DOCS, (302, f"{generate_text(302, 120)} [EMAIL]")]),
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, corpus_dir):
    docs = with_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, INJECTED_DOCS[2]])
    ).withColumn("n_chars", length("text"))
    input_dtypes = docs.dtypes
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
    assert docs.filter(col("n_chars") != length("text")).isEmpty()
    packed_doc_ids_df = (
        STAGES[-1][1](spark, docs, corpus_dir).filter("start = 0").select("doc_id")
    )
    assert_same_rows(packed_doc_ids_df, zip([3, 4, 5, 6, 6, None, -7, 302]))


@pytest.mark.parametrize("name", dict(STAGES))
def test_stages_handle_empty_input(spark, corpus_dir, name):
    assert dict(STAGES)[name](spark, table(spark, []), corpus_dir).collect() == []


@pytest.mark.parametrize(
    "operator", [find_secrets, remove_repeats, encode_documents, assess_quality]
)
def test_standalone_operators_handle_empty_input(spark, operator):
    assert operator(table(spark, [])).collect() == []
