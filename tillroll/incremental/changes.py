"""Compute a change set between two table snapshots so replicas can avoid a full reload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    exists,
    lit,
    pmod,
    shiftleft,
    shiftright,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DateType, MapType, StructField, StructType

from tillroll.functions.text import quoted_col, quoted
from tillroll.operators.reshape import union_by_name
from tillroll.schemas import forbid_columns
from tillroll.storage.catalog import overwrite_table, scan_table
from tillroll.storage.workspace import materialize

_NUM_DIFF_BUCKETS = 2**18


def publish_changes(
    spark: SparkSession, old_table: str, new_table: str, change_table: str
) -> None:
    """Overwrite `change_table` with the row-level diff between `old_table` and `new_table`.

    Rows are compared on all columns with null-safe equality. Each output row has a `change_type`
    ('insert' or 'delete') and a `copies` count. Applying these inserts and deletes to the old
    table reproduces the new one, including duplicates.
    """
    snapshots = []
    for table, change_type in ((new_table, "insert"), (old_table, "delete")):
        change_cols = {"change_type": lit(change_type), "copies": lit(1)}
        forbid_columns(df := scan_table(spark, table), change_cols, table)
        snapshots.append(df.withColumns(change_cols))
    combined = union_by_name(snapshots, [new_table, old_table])
    columns = combined.columns[:-2]
    overwrite_table(
        net_changes(filter_changed_buckets(combined, columns), columns), change_table
    )


def filter_changed_buckets(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop hash buckets whose inserts and deletes cancel out, without shuffling the input rows.

    Rows are bucketed by their date columns, since changes tend to cluster on a few days. If there
    are no date columns, all of `columns` are used. Each bucket's inserts and deletes are compared
    by row count and a 128-bit checksum.
    """
    fields = [changes.schema[name] for name in columns]
    hash_cols = [col for field in fields for col in _hash_inputs(field)]
    date_cols = [
        quoted_col(field.name) for field in fields if field.dataType == DateType()
    ]
    bucket = pmod(xxhash64(*(date_cols or hash_cols)), lit(_NUM_DIFF_BUCKETS))
    hashes = [
        xxhash64(lit(seed), *hash_cols).alias(seed) for seed in ("first", "second")
    ]
    hashed = changes.select(
        bucket.alias("section"), _signed_row_count().alias("net"), *hashes
    )

    # Split each hash into 32-bit halves so the sums do not overflow.
    terms = [lit(1)]
    for name in ("first", "second"):
        terms += [shiftright(name, 32), shiftright(shiftleft(name, 32), 32)]
    sums = array(*(F.sum(F.col("net") * term) for term in terms)).alias("sums")
    mismatched = (
        hashed.groupBy("section").agg(sums).filter(exists("sums", lambda net: net != 0))
    )
    changed = materialize(mismatched.select(F.col("section").alias("_changed_section")))
    return changes.join(
        broadcast(changed), bucket == F.col("_changed_section"), "left_semi"
    )


def net_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project `changes` onto `columns` and aggregate them into net inserts and deletes."""
    names = list(map(quoted, columns))
    net = F.col("copies")
    # Repartition first: rows within a task are mostly unique, so map-side aggregation only spills.
    summed = (
        changes.repartition(*names)
        .groupBy(names)
        .agg(F.sum(_signed_row_count()).alias("copies"))
    )
    change_type = when(net > 0, "insert").otherwise("delete").alias("change_type")
    return summed.filter(net != 0).select(
        *names, change_type, F.abs(net).alias("copies")
    )


def _signed_row_count() -> Column:
    return when(F.col("change_type") == "insert", 1).otherwise(-1) * F.col("copies")


def _hash_inputs(field: StructField) -> list[Column]:
    """Return a null flag and a hashable value for a column.

    Spark's hash functions reject maps and ignore nulls and nesting.
    """
    value = quoted_col(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        ts_fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
        value = to_json(
            value, {"timestampFormat": f"{ts_fmt}XXX", "timestampNTZFormat": ts_fmt}
        )
    return [value.isNull(), value]
