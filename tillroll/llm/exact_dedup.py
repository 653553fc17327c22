"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Texts are duplicates if they are identical after removing ASCII whitespace. Each text is split into
chunks at content-defined boundaries. The distinct chunks are shuffled once to detect fingerprint
collisions. Each text is then represented by its chunk recipe: the ordered list of its chunk
identifiers, about 1% of its size. Results do not depend on a hash being collision-free.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    decode,
    encode,
    explode,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.documents import (
    WHITESPACE,
    digest,
    id_sort_fields,
    keep_rows,
    evaluate_once,
    store,
    sanitize_text,
)
from tillroll.operators.skew import aggregate_by_key

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 4096

# The rolling hash shifts in the two low bits of each byte. The sequence 0, 1, 2, 3 ends a chunk.
_BOUNDARY_PATTERN = "".join(
    "[" + "".join(f"\\x{byte:02x}" for byte in range(low_bits, 256, 4)) + "]"
    for low_bits in range(4)
)
_CHUNK_PATTERN = f"(?s).{{{MIN_CHUNK_BYTES - 4},{MAX_CHUNK_BYTES - 4}}}?{_BOUNDARY_PATTERN}|.{{1,{MAX_CHUNK_BYTES}}}"

# Maps bytes to characters one-to-one, so a regular expression can run over bytes.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"

# Identical rows are counted per input partition, so counts stay bounded for heavily repeated rows.
_ROW_KEY_COLUMNS = ("doc_id", "code_points", "digest", "text_sha256", "partition")


def exact_copies(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Map each row to the canonical row of its duplicate group.

    The canonical row has the most code points before whitespace removal, with ties broken by
    smallest id. If rows still tie, exactly one is kept. Null, empty and blank texts form one group.

    Returns:
        `doc_id`, `keep_id`, `group_size`, `kept`, and `text_sha256` (computed without whitespace).
    """
    return _resolve_duplicates(docs, fingerprint_bits).drop("digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `exact_copies` marks as kept, with all columns."""
    return keep_rows(docs, _resolve_duplicates(docs).filter("kept"))


def content_defined_chunks(text: Column) -> Column:
    """Split the UTF-8 bytes of `text` into an array of chunks. Edits only affect nearby chunks."""
    chunks = regexp_extract_all(
        decode(text.cast("binary"), _SINGLE_BYTE_CHARSET), lit(_CHUNK_PATTERN), 0
    )
    return transform(chunks, lambda chunk: encode(chunk, _SINGLE_BYTE_CHARSET))


def _resolve_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    recipes = store(_build_chunk_recipes(docs, fingerprint_bits))
    sort_key = struct(
        (-col("code_points")).alias("brevity"),
        *id_sort_fields("doc_id"),
        "digest",
        "partition",
    )
    groups = aggregate_by_key(
        recipes,
        ["recipe"],
        F.sum("rows").alias("group_size"),
        F.min(sort_key).alias("keeper"),
    )
    exploded_rows = recipes.join(groups, "recipe").withColumn(
        "repeat", explode(sequence(lit(1), "rows"))
    )
    return exploded_rows.select(
        "doc_id",
        col("keeper.id").alias("keep_id"),
        "group_size",
        ((sort_key == col("keeper")) & (col("repeat") == 1)).alias("kept"),
        "text_sha256",
        "digest",
    )


def _build_chunk_recipes(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return the chunk `recipe` and count (`rows`) of each distinct row per input partition."""
    fingerprint = shiftrightunsigned(xxhash64("chunk"), 64 - fingerprint_bits)
    chunks = _explode_chunks(docs).withColumn("fingerprint", fingerprint)
    distinct_chunks = docs.select(
        explode(content_defined_chunks(_normalized_text())).alias("chunk")
    ).distinct()
    fingerprint_counts = distinct_chunks.groupBy(fingerprint.alias("fingerprint")).agg(
        count("*").alias("sharers")
    )
    collisions = store(fingerprint_counts.filter("sharers > 1"))

    # On a fingerprint collision, fall back to identifying the chunk by its bytes.
    literal = when(col("sharers").isNotNull(), F.hex("chunk")).alias("literal")
    recipe_entries = collect_set(struct("position", "fingerprint", literal))
    is_first_chunk = coalesce("position", lit(0)) == 0
    return (
        chunks.join(collisions, "fingerprint", "left")
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            sort_array(recipe_entries).alias("recipe"),
            count_if(is_first_chunk).alias("rows"),
        )
    )


def _explode_chunks(docs: DataFrame) -> DataFrame:
    """Return one row per chunk, with its `position`. A blank text produces one null chunk."""

    def build_text_struct(normalized: Column) -> Column:
        return struct(
            length(sanitize_text()).alias("code_points"),
            digest(sanitize_text()).alias("digest"),
            sha2(normalized, 256).alias("text_sha256"),
            content_defined_chunks(normalized).alias("chunks"),
        )

    # Wrap the struct in a generator so it is evaluated once per text instead of once per chunk.
    chunked_docs = docs.select(
        "doc_id", inline(array(evaluate_once(_normalized_text(), build_text_struct)))
    )
    with_partition_id = chunked_docs.withColumn("partition", spark_partition_id())
    return with_partition_id.select(
        *_ROW_KEY_COLUMNS, posexplode_outer("chunks").alias("position", "chunk")
    )


def _normalized_text() -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, sanitize_text()
    )
