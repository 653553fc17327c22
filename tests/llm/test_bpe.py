import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.arrays import Words
from tillroll.llm.bpe import PrefixEncoder, decode_documents, encode_documents
from tillroll.llm.vocabulary import WordMemo, get_vocabulary_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))


def test_encoding_matches_reference_tokenizer_and_round_trips(spark, library):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　aeé漢ぁ한😀'1.=-՘",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)]
    texts += ["a" * 200_001, "=" * 5_000, " " * 3_000, generate_text(0, 100_000)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    encoded_df = encode_documents(with_conflicting_columns(table(spark, rows)))
    assert_same_rows(
        encoded_df, [(doc_id, library.encode(text or "").ids) for doc_id, text in rows]
    )
    assert_same_rows(
        decode_documents(encoded_df), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(300), 50_256, 99_999], k=12) for _ in range(200)]
    rows = [*enumerate(id_lists), (None, None), (-1, [None, -5, 64])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    expected = enumerate(library.decode_batch(id_lists, skip_special_tokens=False))
    assert_same_rows(decoded_df, [*expected, (None, ""), (-1, "a")])


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabularies_with_unreachable_merges(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1, "c": 2}
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(list(vocabulary), k=2)
        if left + right not in vocabulary and len(left + right) < 7:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    encoder = PrefixEncoder(vocabulary, merges)
    reference = BPE(vocabulary, merges)
    for _ in range(300):
        text = "".join(rng.choices("aabc", k=rng.randrange(30)))
        assert encoder.encode(text) == [token.id for token in reference.tokenize(text)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(table(spark, []), get_vocabulary_path("word_bpe_49k.json"))


def test_word_memo_is_correct_after_cache_eviction():
    memo = WordMemo(
        lambda words: [list(map(ord, word)) for word in words], max_bytes=2_000
    )
    for seed in [0, 1, 0, 2, 1]:
        text = generate_text(seed, 200)
        ids, offsets = memo.encode(Words.of(pa.array(["", text])))
        assert "".join(map(chr, ids)) == text.replace(" ", "") and list(offsets) == [
            0,
            0,
            len(ids),
        ]


def test_query_on_sample_data(spark, sample_dir, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (doc_id, text, library.encode(text).ids)
        for doc_id, text in read_stored_rows(sample_dir)
    ]
    assert_same_rows(
        queries.token_round_trip(spark, sample_dir),
        [
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for doc_id, text, ids in rows
        ],
    )
