"""Upsert rows into a stored table by key, without rewriting unaffected rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillroll.incremental.changed_keys import ChangedKeys
from tillroll.incremental.ledger import Increment, Ledger

_VERSION_COLUMN = "merged_in"
_REPLACED_SUFFIX = "_replaced"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each merge replaces the rows for the incoming keys.

    A merge appends the new rows and copies the superseded ones to `<name>_replaced`, where they
    act as tombstones at read time. Write volume therefore scales with the size of the increment
    rather than the table.

    Attributes:
        combine: Reduces existing and incoming rows to the current rows for each key. If it is
            associative and commutative, the batching and order of increments do not matter.
    """

    name: str
    key: list[str]
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, increment: Increment, updates: DataFrame) -> None:
        """Merge `updates` with the existing rows for the same keys. Keys must not be null."""
        if increment.ledger.holds(self.name):
            updates = updates.unionByName(
                self._retire(increment, updates.select(self.key))
            )
        merged = self.combine(updates).withColumn(
            _VERSION_COLUMN, lit(increment.number)
        )
        increment.append(self.name, merged, self.key)

    def read(self, ledger: Ledger) -> DataFrame:
        """Return the table's current rows."""
        return _read_current_rows(ledger, self.name).drop(_VERSION_COLUMN)

    def _retire(self, increment: Increment, keys: DataFrame) -> DataFrame:
        """Mark the current rows for `keys` as replaced and return them."""
        ledger = increment.ledger
        changed_keys = ChangedKeys.of(ledger, keys)
        matched = changed_keys.rows_in(self.name, like=ledger.read(self.name))
        replaced = changed_keys.rows_in(self.name + _REPLACED_SUFFIX, like=matched)
        current = _exclude_replaced_rows(
            matched, _last_replaced_versions(replaced, self.key)
        )
        return increment.append(self.name + _REPLACED_SUFFIX, current, self.key).drop(
            _VERSION_COLUMN
        )


def compact_tables(increment: Increment) -> None:
    """Compact each table's current rows into a single write so readers open fewer files."""
    ledger = increment.ledger
    for table, key in ledger.table_keys.items():
        df = _read_current_rows(ledger, table)
        increment.replace(
            table, df.limit(0) if table.endswith(_REPLACED_SUFFIX) else df, key
        )


def _read_current_rows(ledger: Ledger, table: str) -> DataFrame:
    if not ledger.holds(table + _REPLACED_SUFFIX):
        return ledger.read(table)
    replaced = ledger.read(table + _REPLACED_SUFFIX)
    versions = _last_replaced_versions(replaced, ledger.table_keys[table])
    return _exclude_replaced_rows(
        ledger.read(table), ledger.lookup(versions, replaced.count())
    )


def _last_replaced_versions(replaced: DataFrame, key: Sequence[str]) -> DataFrame:
    return replaced.groupBy(*key).agg(F.max(_VERSION_COLUMN).alias("last_replaced"))


def _exclude_replaced_rows(df: DataFrame, replaced_versions: DataFrame) -> DataFrame:
    joined = df.join(replaced_versions, replaced_versions.columns[:-1], "left")
    is_current = col(_VERSION_COLUMN) > coalesce("last_replaced", lit(0))
    return joined.filter(is_current).select(df.columns)
