"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.storage.filesystem import SharedPath


def get_shared_directory(spark: SparkSession) -> SharedPath:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not location:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        location = sc.getCheckpointDir()
    return SharedPath(spark, location) / "tillroll"


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return get_shared_directory(spark).new_child(prefix).location


def create_temp_database(spark: SparkSession) -> str:
    """Create an empty database in the shared directory and return its name."""
    name = f"tillroll_{uuid.uuid4().hex}"
    location = generate_temp_path(spark, "database")
    spark.sql(f"CREATE DATABASE {name} LOCATION :location", args={"location": location})
    return name


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `frame` to the shared directory as Parquet and read it back.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner
    accurate size statistics. The files are deleted when the application exits.

    Args:
        spark: The session to read the result in, if different from that of `frame` (e.g. for a
            streaming micro-batch).
    """
    spark = spark or frame.sparkSession
    location = (
        get_shared_directory(spark).new_temporary_child("work") / "rows"
    ).location
    frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


def materialize_with_aggregate(
    frame: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize `frame` and return the result along with the value of `agg_expr` over it."""
    materialized_df = materialize(frame)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


@contextmanager
def cache_shared(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse by the actions inside the block, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
