"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    struct,
    transform,
    unhex,
)

from tillroll.functions.text import quoted_col
from tillroll.operators.ranking import top_n_per_group
from tillroll.storage.workspace import (
    materialize,
    create_temp_database,
    get_shared_directory,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


def sanitize_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(column).cast("string")), lit(""))


def digest(value: Column) -> Column:
    """Return the binary SHA-256 digest of `value`, for use as a join key."""
    return unhex(sha2(value, 256))


def id_sort_fields(column: str) -> list[Column]:
    """Return struct fields that sort by an id column, nulls last. The id field is named `id`."""
    return [col(column).isNull().alias("unnamed"), col(column).alias("id")]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it.

    Spark would otherwise re-evaluate it for each element inside an array function.
    """
    return transform(array(value), lambda x: func(x))[0]


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files as soon as it is written."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_distinct_texts(docs: DataFrame) -> DataFrame:
    """Materialize the distinct texts, bucketed by `digest` so joins on it never shuffle them.

    Each `text` also has its row count (`copies`), its smallest document id (`first_id`), and a
    unique numeric surrogate key (`node`).
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    distinct_texts = texts.groupBy(digest(col("text")).alias("digest")).agg(
        first("text").alias("text"),
        count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
    )
    return _materialize_bucketed(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "digest"
    )


def keep_rows(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each (`doc_id`, text `digest`) in `keys_to_keep`.

    The remaining columns break ties between rows with the same key. The texts are shuffled once.
    """
    tiebreaker = struct(*(quoted_col(name) for name in docs.columns if name != "text"))
    keyed_docs = docs.select(
        struct("doc_id", digest(sanitize_text()).alias("digest")).alias("key"),
        tiebreaker.cast("string").alias("others"),
        struct("*").alias("row"),
    )
    join_keys = keys_to_keep.select(struct("doc_id", "digest").alias("key"))
    deduplicated = top_n_per_group(keyed_docs, ["key"], [col("others")], 1, "rank")
    return deduplicated.join(join_keys, "key", "left_semi").select("row.*")


def _materialize_bucketed(df: DataFrame, bucket_col: str) -> DataFrame:
    """Materialize `df` bucketed by `bucket_col`.

    Bucketing requires a catalog table, so one is registered just long enough to load it.
    """
    spark = df.sparkSession
    bucket_limits = map(
        spark.conf.get, ("spark.sql.shuffle.partitions", _MAX_BUCKETS_CONF)
    )
    writer = df.write.bucketBy(min(map(int, bucket_limits)), bucket_col)
    location = (
        get_shared_directory(spark).new_temporary_child("work") / "rows"
    ).location
    database = create_temp_database(spark)
    try:
        with _shuffle_cleanup_enabled(spark):
            writer.saveAsTable(f"{database}.rows", "parquet", path=location)
        return spark.table(f"{database}.rows")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
