"""Look up stored rows for only the keys that an increment changes."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tillroll.incremental.ledger import Ledger
from tillroll.operators.key_filter import KeyFilter, keys_are_hash_compatible


@dataclass(frozen=True)
class ChangedKeys:
    """The changed values of a table key, with their row counts per bucket."""

    ledger: Ledger
    keys: DataFrame
    by_bucket: dict[int, int]

    @classmethod
    def of(cls, ledger: Ledger, keys: DataFrame) -> "ChangedKeys":
        """Build an instance by counting the rows of `keys` in each bucket.

        `keys` must have the key columns in order, may have duplicates, and should be cheap to read.
        """
        bucket = pmod(F.hash(*keys.columns), lit(ledger.buckets))
        return cls(ledger, keys, dict(keys.groupBy(bucket).count().collect()))

    def rows_in(self, table: str, like: DataFrame) -> DataFrame:
        """Return the committed rows of `table` that match these keys.

        If there are no writes or no keys, return an empty DataFrame with the schema of `like`.
        Buckets without any of the keys are pruned. The rest are prefiltered by key, so only
        probable matches can be shuffled or sorted, regardless of the number of keys.
        """
        writes = self.ledger.live_writes(table)
        if not (writes and self.by_bucket):
            return like.limit(0)
        stored_df = self.ledger.read_writes(table, writes, list(self.by_bucket))
        if keys_are_hash_compatible(stored_df, self.keys, self.keys.columns):
            stored_df, _ = self._filter.split(stored_df, xxhash64(*self.keys.columns))
        lookup_keys = self.ledger.lookup(
            self.keys.distinct(), sum(self.by_bucket.values())
        )
        return stored_df.join(lookup_keys, self.keys.columns, "left_semi")

    @cached_property
    def _filter(self) -> KeyFilter:
        return KeyFilter.of(
            self.keys, xxhash64(*self.keys.columns), sum(self.by_bucket.values())
        )
