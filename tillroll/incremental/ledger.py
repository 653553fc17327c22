"""A commit log for applying increments to multiple Parquet tables exactly once.

Increments are append-only, and each writes to its own partition in each table. An increment
commits by adding a row to `applied_increments`, and readers see only the partitions listed there.
An interrupted run therefore has no visible effect, and a committed increment is never reapplied.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, regexp_extract
from pyspark.sql.types import StructType

from tillroll.operators.partitioning import get_state_partition_count
from tillroll.storage.catalog import append_rows, ensure_table, scan_table
from tillroll.storage.filesystem import SharedPath

log = logging.getLogger(__name__)

LEDGER_TABLE = "applied_increments"
_LEDGER_SCHEMA = """
    number int, name string, write_id string, buckets int,
    writes array<struct<table: string, columns: string, key: array<string>, replaces: boolean>>
"""

_LOOKUP_ROWS_PER_BUCKET = 1_000_000
_BUCKET_ID_PATTERN = r"_(\d+)\."


@dataclass(frozen=True)
class TableWrite:
    """Metadata for one table write, with enough detail to register the table in a catalog."""

    table: str
    columns: str
    key: Sequence[str]
    replaces: bool


@dataclass
class Increment:
    """An atomic batch of writes to a ledger's tables, visible to readers once committed."""

    ledger: "Ledger"
    number: int
    name: str
    write_id: str = field(default_factory=lambda: f"w{uuid.uuid4().hex}")
    writes: list[TableWrite] = field(default_factory=list)

    def append(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Append `df` to `table`, bucketed by `key` if given, and return the stored rows."""
        return self._write(table, df, key, replaces=False)

    def replace(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Like `append`, but logically overwrite all existing rows."""
        return self._write(table, df, key, replaces=True)

    def _write(
        self, table: str, df: DataFrame, key: Sequence[str], replaces: bool
    ) -> DataFrame:
        output = df.withColumn("write_id", lit(self.write_id))
        write = TableWrite(table, output.schema.toNullable().toDDL(), key, replaces)
        if key:
            # Use one task per bucket to limit the file count. Skewed buckets get multiple tasks.
            output = output.hint("rebalance", self.ledger.buckets, *key)
        append_rows(output, self.ledger.declare(write))
        self.writes.append(write)
        return self.ledger.read_writes(table, [self.write_id])


class Ledger:
    """Commit log for a job's incremental tables. Each job needs its own database and one writer.

    Args:
        buckets: Bucket count for keyed tables, fixed by the first increment. Bucketing means joins
            on the key shuffle only the increment, never the stored rows.

    Attributes:
        history: The committed increments, oldest first.
    """

    def __init__(self, spark: SparkSession, database: str, buckets: int | None = None):
        self.spark = spark
        self.database = database
        self._table = f"{database}.{LEDGER_TABLE}"
        ensure_table(spark, self._table, StructType.fromDDL(_LEDGER_SCHEMA))
        entries = sorted(scan_table(spark, self._table).collect())
        if entries and entries[-1].number != len(entries):
            raise RuntimeError(
                f"{self._table} has had two writers at once, or has lost rows"
            )
        self.buckets = (
            entries[0].buckets
            if entries
            else buckets or get_state_partition_count(spark)
        )
        self.history = [
            Increment(
                self, number, name, write_id, [TableWrite(*write) for write in writes]
            )
            for number, name, write_id, _, writes in entries
        ]
        # Re-register tables from earlier runs, since a session-scoped catalog does not keep them.
        latest = {
            write.table: write
            for increment in self.history
            for write in increment.writes
        }
        for write in latest.values():
            self.declare(write)

    @property
    def applied(self) -> list[str]:
        """The names of the committed increments, oldest first."""
        return [increment.name for increment in self.history]

    def apply(
        self, name: str, update_fn: Callable[..., None], *inputs: DataFrame
    ) -> None:
        """Run `update_fn(increment, *inputs)` and commit it as `name`, unless already committed."""
        if name in self.applied:
            log.info("Increment %r is already applied to %s", name, self.database)
            return
        increment = Increment(self, len(self.history) + 1, name)
        update_fn(increment, *inputs)
        self._record(increment)

    @property
    def folder(self) -> SharedPath:
        """The storage location of the job's database."""
        location = self.spark.catalog.getDatabase(self.database).locationUri
        return SharedPath(self.spark, unquote(location))

    @property
    def table_keys(self) -> dict[str, Sequence[str]]:
        """The key columns of each table written by a committed increment."""
        return {
            write.table: write.key
            for increment in self.history
            for write in increment.writes
        }

    def holds(self, table: str) -> bool:
        """Return whether any committed increment has written to `table`."""
        return table in self.table_keys

    def live_writes(self, table: str) -> list[str]:
        """Return the IDs of committed writes to `table` that have not been overwritten."""
        ids = []
        for increment in self.history:
            for write in increment.writes:
                if write.table == table:
                    ids = (
                        [increment.write_id]
                        if write.replaces
                        else [*ids, increment.write_id]
                    )
        return ids

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read the committed rows of `table`.

        If it has no committed writes, return an empty DataFrame with the schema of `like`, or
        raise `LookupError` if `like` is not given.
        """
        if write_ids := self.live_writes(table):
            return self.read_writes(table, write_ids)
        if like is None:
            raise LookupError(f"no increment has written {self.database}.{table}")
        return like.limit(0)

    def read_writes(
        self, table: str, write_ids: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the rows of `table` for the given write IDs, whether committed or not.

        If `buckets` is given, files for all other buckets are pruned from the scan.
        """
        df = scan_table(self.spark, f"{self.database}.{table}")
        if buckets is not None and len(buckets) < self.buckets:
            bucket_id = regexp_extract("_metadata.file_name", _BUCKET_ID_PATTERN, 1)
            df = df.filter(bucket_id.cast("int").isin(list(buckets)))
        return df.filter(col("write_id").isin(*write_ids)).drop("write_id")

    def lookup(self, df: DataFrame, max_rows: int) -> DataFrame:
        """Add a shuffle hash join hint to `df` if its rows per bucket should fit in memory.

        This avoids sorting the keyed table on the other side of the join.
        """
        fits_in_memory = max_rows <= _LOOKUP_ROWS_PER_BUCKET * self.buckets
        return df.hint("shuffle_hash") if fits_in_memory else df

    def declare(self, write: TableWrite) -> str:
        """Register the target table in the catalog if needed and return its qualified name."""
        name = f"{self.database}.{write.table}"
        schema = StructType.fromDDL(write.columns)
        ensure_table(self.spark, name, schema, ["write_id"], write.key, self.buckets)
        return name

    def _record(self, increment: Increment) -> None:
        """Commit `increment` atomically by appending a single one-row file to the ledger."""
        entry = {
            "number": increment.number,
            "name": increment.name,
            "write_id": increment.write_id,
            "buckets": self.buckets,
            "writes": [asdict(write) for write in increment.writes],
        }
        entry_col = from_json(lit(json.dumps(entry)), _LEDGER_SCHEMA).alias("entry")
        entry_df = (
            self.spark.range(1, numPartitions=1).select(entry_col).select("entry.*")
        )
        append_rows(entry_df, self._table)
        self.history.append(increment)
