"""Atomic multi-table publishing using plain Parquet tables and views.

Each run writes its rows to a new partition of `<table>_releases`. Readers query the view `<table>`,
which selects the partition referenced by the single-row view `current_release`. Redefining that
view is a single catalog update, so all tables switch atomically.

Previous releases are retained for in-flight queries; drop their partitions when they are no longer
needed. Concurrent publishing to the same database is not supported, and a table's schema must not
change between releases.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.storage.catalog import (
    ensure_table,
    overwrite_partition,
    scan_table,
    unsorted_writes,
)

_RELEASE_COLUMN = "release_number"


@dataclass(frozen=True)
class Releases:
    """The versioned tables that are published together in `database`."""

    spark: SparkSession
    database: str

    def current(self) -> int:
        """Return the current release number, or 0 if nothing has been published."""
        return self._numbers()[0]

    def read(self, table: str, release_number: int) -> DataFrame:
        """Read `table` as of a release. Use the same release number for consistent reads."""
        history_df = scan_table(self.spark, self.history_name(table))
        return history_df.filter(col(_RELEASE_COLUMN) == release_number).drop(
            _RELEASE_COLUMN
        )

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Stage a new release and publish it if the block exits without an exception.

        The release number is reserved first, so partial output from a failed run never ends up in
        a later release.
        """
        current_release, last_drafted = self._numbers()
        draft = Draft(self, last_drafted + 1)
        self._point(current_release, draft.number)
        yield draft
        self._point(draft.number, draft.number)

    def history_name(self, table: str) -> str:
        """Return the name of the history table that holds all releases of `table`."""
        return f"{self.database}.{table}_releases"

    @property
    def pointer_name(self) -> str:
        """The name of the view that holds the current release number."""
        return f"{self.database}.current_release"

    def _numbers(self) -> tuple[int, int]:
        if not self.spark.catalog.tableExists(self.pointer_name):
            return 0, 0
        return tuple(scan_table(self.spark, self.pointer_name).first())

    def _point(self, current_release: int, last_drafted: int) -> None:
        # CREATE OR REPLACE VIEW drops the view first, so concurrent readers might not find it.
        ddl_command = (
            "ALTER" if self.spark.catalog.tableExists(self.pointer_name) else "CREATE"
        )
        self.spark.sql(
            f"{ddl_command} VIEW {self.pointer_name} AS "
            f"SELECT * FROM VALUES ({current_release:d}, {last_drafted:d}) AS t({_RELEASE_COLUMN}, last_drafted)"
        )


@dataclass(frozen=True)
class Draft:
    """A staged release that is not yet visible to readers."""

    releases: Releases
    number: int

    def add(self, table: str, df: DataFrame) -> DataFrame:
        """Write `df` as this release of `table` and return the stored rows."""
        releases = self.releases
        history_table = self.releases.history_name(table)
        schema = df.withColumn(_RELEASE_COLUMN, lit(self.number)).schema
        ensure_table(
            releases.spark, history_table, schema, partition_by=[_RELEASE_COLUMN]
        )
        with unsorted_writes(df, history_table) as output_df:
            overwrite_partition(output_df, history_table, _RELEASE_COLUMN, self.number)
        releases.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {releases.database}.{table} AS "
            f"SELECT * EXCEPT ({_RELEASE_COLUMN}) FROM {history_table} "
            f"WHERE {_RELEASE_COLUMN} = (SELECT {_RELEASE_COLUMN} FROM {releases.pointer_name})"
        )
        return releases.read(table, self.number)
