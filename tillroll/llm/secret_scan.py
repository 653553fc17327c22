"""Detect credentials in text using known patterns and a characters-per-token heuristic.

A BPE vocabulary encodes words and code identifiers in few tokens, but needs almost one token per
character for a random string. This detects keys from any vendor, after excluding digests and IDs
that look random but are not secret.
"""

import base64
import re
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillroll.llm.documents import sanitize_text
from tillroll.llm.spans import (
    SPANS_TYPE,
    Span,
    mask_spans,
    find_uncovered_spans,
    span_lists,
)
from tillroll.llm.vocabulary import broadcast_file, get_vocabulary_path
from tillroll.llm.workers import cache_per_worker, make_text_udf

MAX_CHARS_PER_TOKEN = 1.7

# Known formats: a password or key assignment, a cloud access key ID, and a run of hex digits.
# Only matches with a `value` group are reported. Shorter assignments still consume their text.
_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
        r"(?:(?P<value>[A-Za-z0-9+/_.=-]{12,})|[A-Za-z0-9+/_.=-]+)",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA(?P<value>[A-Z0-9]{14,})"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{16,})"),
}
PATTERN_KINDS = tuple(_PATTERNS)
RANDOM_KIND = "random"

_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

# Random but not secret: UUIDs, hex digests (MD5 to SHA-512), integrity hashes, content IDs, ULIDs.
_NON_SECRET_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}
        | (?:[0-9A-Fa-f]{8}){4,5} | (?:[0-9A-Fa-f]{8}){7,8} | (?:[0-9A-Fa-f]{32}){3,4}
        | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
        | 0[0-9A-HJKMNP-TV-Z]{25}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)

# Delimited numbers and lowercase, uppercase or capitalized words, as in identifiers and paths.
_IDENTIFIER_PATTERN = re.compile(
    r"(?:(?:[A-Z]?[a-z]*+|[A-Z]++|[0-9]++)(?:[+/_=-]|$))++"
)

# The pre-tokenization regex that the byte-level rank files expect.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so tokenize long candidates in chunks.
_TOKENIZE_CHUNK_CHARS = 1_024


def find_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start. Null or empty text has none.

    The span kinds, in tie-break order, are `assign` (name and value), `access`, `hex` and
    `random`. Spans of different kinds may overlap, but a `random` span is omitted if the other
    spans fully cover it.

    Args:
        ranks_path: Path to a tiktoken rank file. Defaults to `byte_bpe_50k.tiktoken`.
        max_chars_per_token: Highest ratio at which a run of 20+ key characters counts as random.
    """
    scan = _build_scanner(docs.sparkSession, ranks_path, max_chars_per_token)
    spans_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: span_lists(map(scan, texts.to_pylist())),
        SPANS_TYPE,
    )
    return docs.select("doc_id", spans_udf(sanitize_text()).alias("spans"))


def mask_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Replace the spans that `find_secrets` detects with `[KIND]`. Null text stays null."""
    scan = _build_scanner(docs.sparkSession, ranks_path, max_chars_per_token)

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            [mask_spans(text, scan(text)) for text in texts.to_pylist()], pa.string()
        )

    masked_text = make_text_udf(docs.sparkSession, mask, "string")(sanitize_text())
    return docs.withColumn("text", when(col("text").isNotNull(), masked_text))


def _build_scanner(
    spark: SparkSession, ranks_path: str | None, max_chars_per_token: float
) -> Callable[[str], list[Span]]:
    ranks_broadcast = broadcast_file(
        spark, ranks_path or get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    get_encoding = cache_per_worker(lambda: _load_encoding(ranks_broadcast.value))

    def scan(text: str) -> list[Span]:
        pattern_spans = [
            Span(kind, *match.span())
            for kind, pattern in _PATTERNS.items()
            for match in pattern.finditer(text)
            if match["value"]
        ]
        random_spans = [
            Span(RANDOM_KIND, *match.span())
            for match in _CANDIDATE_PATTERN.finditer(text)
            if _is_random(match[0], get_encoding(), max_chars_per_token)
        ]
        return sorted(
            pattern_spans + find_uncovered_spans(random_spans, pattern_spans),
            key=lambda span: span.start,
        )

    return scan


def _is_random(
    candidate: str, encoding: tiktoken.Encoding, max_chars_per_token: float
) -> bool:
    remainder = _NON_SECRET_PATTERN.sub("", candidate)
    if not _CANDIDATE_PATTERN.search(remainder) or _IDENTIFIER_PATTERN.fullmatch(
        remainder
    ):
        return False
    chunks = (
        remainder[i : i + _TOKENIZE_CHUNK_CHARS]
        for i in range(0, len(remainder), _TOKENIZE_CHUNK_CHARS)
    )
    num_tokens = sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
    return len(remainder) <= max_chars_per_token * num_tokens


def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "secrets",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
