import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tillroll.llm import queries
from tillroll.llm.packing import pack_documents, write_buckets
from tillroll.llm.vocabulary import get_vocabulary_path


def brute_force_packing(rows, max_length=2048, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start, length = 0, max_length
        while start < len(ids):
            while start + length > len(ids):
                length //= 2
            packed_ids = struct.pack(f"<{length}I", *ids[start : start + length])
            yield doc_id, start, length, len(ids), length.bit_length() - 1, packed_ids
            start += length


@pytest.mark.parametrize(
    "name, max_length", [("word_bpe_49k.json", 2048), ("byte_bpe_50k.json", 16)]
)
def test_chunks_cover_each_document_and_have_unique_sequence_ids(
    spark, name, max_length
):
    rng = random.Random(0)
    fragments = [*" \n\t\x0b\x1c\x85\xa0eÉΣİ́漢😀'1.", "'s", "The", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*texts, "a " * 2047, "a " * 2048, generate_text(0, 40_000)], start=100
        ),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, rows)),
        get_vocabulary_path(name),
        max_length,
    )
    chunks = packed_df.toArrow().sort_by("sequence_id")
    assert_same_rows(
        chunks.drop_columns("sequence_id"), brute_force_packing(rows, max_length, name)
    )
    assert len(chunks["sequence_id"].unique()) == len(chunks)
    assert chunks["length"].to_pylist() == sorted(chunks["length"].to_pylist())
    assert "Exchange" not in get_physical_plan(packed_df)


def test_output_is_partitioned_by_bucket(spark, tmp_path):
    write_buckets(pack_documents(table(spark, [(1, "a " * 10)])), str(tmp_path / "out"))
    assert {path.name for path in tmp_path.glob("out/b*")} == {
        "bucket=0",
        "bucket=1",
        "bucket=3",
    }


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(table(spark, []), max_length=1000)


def test_query_on_sample_data(spark, sample_dir):
    assert_same_rows(
        queries.packed_sequences(spark, sample_dir).drop("sequence_id"),
        [
            (doc_id, start, length, zlib.crc32(packed_ids), num_tokens, 0, bucket)
            for doc_id, start, length, num_tokens, bucket, packed_ids in brute_force_packing(
                read_stored_rows(sample_dir)
            )
        ],
    )
