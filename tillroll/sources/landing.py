"""Landing locations for files awaiting ingestion.

A landing location takes one of two forms:

* a folder, file or glob of plain files;
* a landing table, at a location ending in `.parquet`, that stores one file per row as
  (path, feed, arrived_at, content). This avoids listing millions of small files.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode
from pyspark.sql.streaming import DataStreamReader

from tillroll.operators.partitioning import repartition_across_cores
from tillroll.schemas import LANDED_FILE

Reader = DataFrameReader | DataStreamReader

# A file in one row is at most 2 GB. With that much input per core, no file can cause a straggler.
_SPLITS_IN_LARGEST_FILE = 16


@dataclass(frozen=True)
class Landing:
    """A source of landed files at `location`.

    Attributes:
        location: Path to a landing table, or a folder, file or glob. May contain spaces.
        feeds: For a landing table, the feeds to read (all if empty). For plain files, at most one
            name, used as their feed label.
    """

    location: str
    feeds: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.is_table and len(self.feeds) > 1:
            raise ValueError(f"plain files belong to one feed, not to {self.feeds}")

    @property
    def is_table(self) -> bool:
        """Whether the files are packed in a landing table."""
        return self.location.rstrip("/").endswith(".parquet")

    @property
    def feed_label(self) -> Column:
        """The literal `feed` column for plain files."""
        return lit(self.feeds[0] if self.feeds else None).cast("string").alias("feed")

    def files(self, spark: SparkSession) -> DataFrame:
        """Return one row per file with path, feed, arrived_at and content.

        Empty plain files have a null `arrived_at`.
        """
        if self.is_table:
            return self._packed_files(spark.read, self.location)
        binary_df = _read_binary_files(spark.read, self.location)
        empty_files = files_without_rows(
            binary_df, binary_df.select(uri_to_path(col("_metadata.file_path")))
        )
        empty_files = empty_files.select(
            "path", self.feed_label, lit(b"").alias("content")
        )
        return self._as_landed(binary_df).unionByName(
            empty_files, allowMissingColumns=True
        )

    def file_stream(self, reader: DataStreamReader) -> DataFrame:
        """Read the files as a stream that picks up new arrivals. Empty plain files are skipped."""
        if self.is_table:
            return self._packed_files(reader, as_glob(self.location))
        return self._as_landed(_read_binary_files(reader, as_glob(self.location)))

    def _packed_files(self, reader: Reader, location: str) -> DataFrame:
        files = reader.schema(LANDED_FILE).parquet(location)
        return files.filter(col("feed").isin(*self.feeds)) if self.feeds else files

    def _as_landed(self, binary_df: DataFrame) -> DataFrame:
        arrived_at = col("modificationTime").cast("timestamp_ntz").alias("arrived_at")
        return binary_df.select("path", self.feed_label, arrived_at, "content")


def as_landing(source: Landing | str) -> Landing:
    """Wrap a path in a Landing, or return an existing Landing unchanged."""
    return source if isinstance(source, Landing) else Landing(str(source))


def repartition_files(files: DataFrame, *extra_keys: str) -> DataFrame:
    """Balance files or file chunks across partitions before parsing."""
    return repartition_across_cores(
        files, "path", *extra_keys, unless_per_core=_SPLITS_IN_LARGEST_FILE
    )


def as_glob(location: str) -> str:
    """Return a glob matching exactly `location`. Streams accept a single file only in this form."""
    parent, slash, name = location.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def uri_to_path(uri: Column) -> Column:
    """Decode Spark's percent-encoded file URI into a `path` column."""
    normalized_uri = regexp_replace(uri, ":///", ":/")
    return url_decode(replace(normalized_uri, lit("+"), lit("%2B"))).alias("path")


def files_without_rows(scan_df: DataFrame, non_empty_files: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `scan_df` that is not in `non_empty_files`.

    Tasks never open empty files, so they appear only in the scan's file listing.
    That listing is converted to a DataFrame without leaving the JVM.
    """
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    all_files = DataFrame(uris.toDF(), spark).select(uri_to_path(col("value")))
    return all_files.join(non_empty_files, "path", "left_anti")


def _read_binary_files(reader: Reader, location: str) -> DataFrame:
    return (
        reader.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", True)
        .load(location)
    )
