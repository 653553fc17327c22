"""Read, write and drop catalog tables."""

import logging
import re
import secrets
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillroll.functions.text import quoted
from tillroll.schemas import require_columns
from tillroll.session import clone_session
from tillroll.storage.filesystem import SharedPath

log = logging.getLogger(__name__)

_NAME_PART = re.compile(r"`(?:[^`]|``)*`|[^.]+")

# Non-transactional file formats. Other formats handle atomic table replacement themselves.
_FILE_FORMATS = {"parquet", "orc", "avro", "json", "csv", "xml", "text"}

_MOVE_LOG_DIR = "_moved_to"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file buffers rows. A task that writes more partitions sorts its remaining rows.
_MAX_OPEN_FILES = 16


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view by its one-, two- or three-part name."""
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def overwrite_table(
    frame: DataFrame,
    name: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Create or replace a table with the data and schema of `frame`.

    The new data is fully staged before the old table is modified, so a failed write leaves it
    intact. The swap takes several catalog calls and is not atomic; use tillroll.storage.releases
    if the table must always be available to readers.
    """
    spark = frame.sparkSession
    writer = (
        frame.write.format(table_format)
        .mode("overwrite")
        .option("overwriteSchema", True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    folder = (
        _default_folder(spark, name) if table_format.lower() in _FILE_FORMATS else None
    )
    if not folder or not (spark.catalog.tableExists(name) or folder.has_entries()):
        writer.saveAsTable(name)
        return

    *namespace, table = _NAME_PART.findall(name)
    staging_table = ".".join([*namespace, f"draft_{uuid.uuid4().hex}"])
    if _find_orphaned_folder(spark, name):
        new_path = f"{folder.location}-{uuid.uuid4().hex}"
        log.warning(
            "No managed table owns %s; %s is written to %s",
            folder.location,
            name,
            new_path,
        )
        writer.saveAsTable(staging_table, path=new_path)
        (
            folder / _MOVE_LOG_DIR / f"{_latest_move_number(folder) + 1}.json"
        ).create_json(new_path)
    else:
        writer.saveAsTable(staging_table)
    drop_table(spark, name)
    rename_args = {"draft": staging_table, "table": table}
    spark.sql(
        "ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:table)", args=rename_args
    )
    if partition_by:
        # Some catalogs do not update partition locations when a table is renamed.
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name})


def current_location(spark: SparkSession, name: str) -> str:
    """Return the path last written by `overwrite_table`, even if the catalog entry is gone.

    This is the table's default folder, unless the latest entry in its `_moved_to` log redirects it.
    """
    folder = _default_folder(spark, name)
    latest = _latest_move_number(folder)
    return (
        (folder / _MOVE_LOG_DIR / f"{latest}.json").read_json()
        if latest
        else folder.location
    )


def overwrite_partition(frame: DataFrame, name: str, column: str, value: int) -> None:
    """Overwrite the partition `column` = `value` with `frame`, leaving other partitions unchanged.

    Columns are matched by name; `frame` may omit the partition column. The rows are staged
    and then moved into place, so a failed write leaves the partition intact.
    """

    def list_partition_files() -> set[str]:
        return set(
            scan_table(frame.sparkSession, name)
            .filter(col(column) == value)
            .inputFiles()
        )

    aligned_df = _align_columns_to_table(frame.withColumn(column, lit(value)), name)
    old_files = list_partition_files()
    _insert(aligned_df, name, "OVERWRITE", mode="dynamic")
    if old_files and old_files == list_partition_files():
        # Dynamic overwrite is a no-op for empty input, so clear the partition explicitly.
        partition_spec = f"PARTITION ({quoted(column)} = {value:d})"
        _insert(aligned_df.drop(column).limit(0), name, "OVERWRITE", partition_spec)


@contextmanager
def unsorted_writes(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """Yield the rows of `frame` in a session configured for partitioned writes without a sort.

    By default, each task sorts its rows by partition, even if there is only one, and spills on
    large inputs. Concurrent writers keep one file open per partition instead. Changing that setting
    on a shared session would break other threads' in-flight writes, so a cloned session is used.
    If the caller's session already sets it, `frame` is yielded unchanged.
    """
    spark = frame.sparkSession
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield frame
        return
    write_session = clone_session(spark)
    view = f"rows_{uuid.uuid4().hex}"
    write_session.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    # Add a dummy column so that dropping the view does not uncache `frame`.
    frame.withColumn(view, lit(0)).createGlobalTempView(view)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).drop(view)
    finally:
        spark.catalog.dropGlobalTempView(view)
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)


def append_rows(frame: DataFrame, name: str) -> None:
    """Append `frame` to a table, matching columns by name."""
    _insert(_align_columns_to_table(frame, name), name, "INTO")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    num_buckets: int = 1,
) -> None:
    """Create a Parquet table if it does not exist, preserving any data already in its folder."""
    if spark.catalog.tableExists(name):
        return
    clauses = [
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}) USING parquet"
    ]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    if bucket_by:
        clauses.append(
            f"CLUSTERED BY ({', '.join(map(quoted, bucket_by))}) INTO {num_buckets} BUCKETS"
        )
    if folder := _find_orphaned_folder(spark, name):
        clauses.append("LOCATION :folder")
    spark.sql(" ".join(clauses), args={"name": name, "folder": folder})
    if folder and partition_by:
        spark.catalog.recoverPartitions(name)


def _align_columns_to_table(frame: DataFrame, name: str) -> DataFrame:
    target_df = scan_table(frame.sparkSession, name)
    require_columns(frame, target_df.columns, f"the new rows of {name}")
    require_columns(target_df, frame.columns, f"table {name}")
    return frame.select(*map(quoted, target_df.columns))


def _insert(
    frame: DataFrame,
    name: str,
    insert_type: str,
    partition_spec: str = "",
    mode: str = "static",
) -> None:
    # Writes to the same table share a staging directory unless their attempt IDs differ. A random
    # ID keeps this write from committing task output left behind by a killed job.
    attempt_id = secrets.randbelow(2**31)
    frame.sparkSession.sql(
        f"INSERT {insert_type} TABLE IDENTIFIER(:name) "
        f"WITH ('mapreduce.job.application.attempt.id' = '{attempt_id}', "
        f"'partitionOverwriteMode' = '{mode}') {partition_spec} "
        "SELECT * FROM {rows}",
        args={"name": name},
        rows=frame,
    )


def _find_orphaned_folder(spark: SparkSession, name: str) -> str | None:
    """Return the table's default folder if it is non-empty and not owned by a managed table.

    Such folders are left by jobs killed mid-write and by catalogs that do not outlive their
    session. Spark refuses to create a managed table there.
    """
    catalog = spark.catalog
    if catalog.tableExists(name) and catalog.getTable(name).tableType == "MANAGED":
        return None
    folder = _default_folder(spark, name)
    return folder.location if folder and folder.has_entries() else None


def _default_folder(spark: SparkSession, name: str) -> SharedPath | None:
    *namespace, table = _NAME_PART.findall(name)
    database = spark.catalog.getDatabase(
        ".".join(namespace) or spark.catalog.currentDatabase()
    )
    if not database.locationUri:
        return None
    return SharedPath(spark, unquote(database.locationUri)) / table.strip("`").lower()


def _latest_move_number(folder: SharedPath) -> int:
    stems = (
        name.removesuffix(".json") for name in (folder / _MOVE_LOG_DIR).entry_names()
    )
    return max((int(stem) for stem in stems if stem.isdigit()), default=0)
