"""Access to the retail tables in a folder, each stored as a `<name>.parquet` file or directory."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.sources.landing import Landing
from tillroll.storage.filesystem import SharedPath

RETURNS_TABLE = "order_returns"
QUOTAS_TABLE = "region_quotas"
CSV_FILES_TABLE = "csv_files"
WORKBOOKS_TABLE = "workbook_files"
QUOTA_WORKBOOKS_TABLE = "quota_workbooks"
ORDER_TABLES = {feed: f"orders_{feed}" for feed in schemas.FEEDS}

DECLARED_SCHEMAS = {
    "orders_central": schemas.LOADED_CENTRAL_LINE,
    "orders_west": schemas.LOADED_ORDER_LINE,
    "orders_east": schemas.LOADED_ORDER_LINE,
    "orders_south": schemas.LOADED_ORDER_LINE,
    RETURNS_TABLE: schemas.RECEIVED_RETURN,
}

# Order feeds as delivered, keyed by name. Central still has its raw schema.
Feeds = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a folder. Each table is accessed only on demand."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the storage path of `table`."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def stored(self, table: str) -> DataFrame:
        """Read `table` with all of its columns, in their stored order."""
        return self.spark.read.parquet(self.location(table))

    def declared(self, table: str) -> DataFrame:
        """Read `table` with its declared schema. Raises SchemaError if a column is missing."""
        return self.spark.read.schema(self.checked_schema(table)).parquet(
            self.location(table)
        )

    def checked_schema(self, table: str) -> StructType:
        """Return the declared schema, validating that its columns exist if `table` has files."""
        try:
            schemas.require_columns(
                self.stored(table), DECLARED_SCHEMAS[table].names, table
            )
        except AnalysisException as error:
            if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
        return DECLARED_SCHEMAS[table]

    def feed(self, name: str) -> DataFrame:
        """Read a single order feed."""
        return self.declared(ORDER_TABLES[name])

    def feeds(self) -> Feeds:
        """Read all order feeds, keyed by name."""
        return {name: self.feed(name) for name in ORDER_TABLES}

    def returns(self) -> DataFrame:
        """Read the order returns table."""
        return self.declared(RETURNS_TABLE)

    def quota_sheet(self) -> DataFrame:
        """Read the sales quotas in wide format, with one column per year."""
        return self.stored(QUOTAS_TABLE)

    def csv_landing(self, *feeds: str) -> Landing:
        """Return the CSV landing source for `feeds` (default: all)."""
        return Landing(self.location(CSV_FILES_TABLE), feeds)

    def workbook_landing(self, *feeds: str) -> Landing:
        """Return the landing source of order and returns workbooks for `feeds` (default: all)."""
        return Landing(self.location(WORKBOOKS_TABLE), feeds)

    def register(self, table: str, database: str) -> str:
        """Register `table` as an external table without copying data; return its qualified name."""
        qualified_name = f"{database}.{table}"
        # The catalog would resolve a relative path against the database directory.
        location = SharedPath(self.spark, self.location(table)).location
        self.spark.sql(
            "CREATE TABLE IDENTIFIER(:name) USING parquet LOCATION :location",
            args={"name": qualified_name, "location": location},
        )
        return qualified_name
