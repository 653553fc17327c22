"""Streaming file sources that read tables incrementally as new files arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from tillroll.plans.lines import order_lines
from tillroll.sources.dataset import Dataset
from tillroll.sources.landing import as_glob


@dataclass(frozen=True)
class StreamingDataset(Dataset):
    """A Dataset whose feeds and returns are streams with declared schemas.

    Attributes:
        files_per_batch: The maximum number of files per table in a micro-batch, read oldest first.
            If None, all new files are read.
    """

    files_per_batch: int | None = 10_000

    def declared(self, table: str) -> DataFrame:
        """Read `table` as a stream with its declared schema."""
        reader = self.reader().schema(self.checked_schema(table))
        return reader.parquet(as_glob(self.location(table)))

    def lines(self) -> DataFrame:
        """Return a stream of all order lines; see tillroll.plans.lines.order_lines."""
        return order_lines(self.feeds())

    def landed_lines(self) -> int:
        """Count the order lines currently in the source tables."""
        return order_lines(Dataset(self.spark, self.folder).feeds()).count()

    def reader(self) -> DataStreamReader:
        """Return a stream reader that applies the `files_per_batch` limit."""
        # The default maxFileAge skips newly moved-in files with a modification time over a week old.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader
