from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.support.compare import assert_same_rows, get_physical_plan
from tillroll.schemas import SchemaError
from tillroll.sources.dataset import Dataset
from tillroll.storage import catalog, workspace
from tillroll.storage.filesystem import SharedPath
from tillroll.storage.releases import Releases
from tillroll.streaming.sources import StreamingDataset


@pytest.fixture
def database_folder(spark, tmp_path, database):
    """Set the location of `database` to a path containing a space and return that path."""
    folder = tmp_path / "sales data"
    spark.sql(f"ALTER DATABASE {database} SET LOCATION '{folder}'")
    return folder


def test_overwrite_table_replaces_data_and_schema(spark, database):
    table = f"spark_catalog.{database}.`result`"
    catalog.overwrite_table(spark.range(3), table)
    catalog.overwrite_table(
        spark.sql("SELECT 'Yes' AS `Returned?`"), table, table_format="orc"
    )
    assert catalog.scan_table(spark, table).toArrow().to_pylist() == [
        {"Returned?": "Yes"}
    ]


def test_overwrite_table_ignores_and_preserves_orphaned_directory(
    spark, database, database_folder
):
    orphaned_dir = str(database_folder / "result")
    spark.range(9).write.parquet(orphaned_dir)
    for num_rows in (2, 1):
        catalog.overwrite_table(spark.range(num_rows), f"{database}.result")
        assert spark.table(f"{database}.result").count() == num_rows
    assert spark.read.parquet(orphaned_dir).count() == 9


def test_new_session_resolves_current_table_location(spark, database, database_folder):
    for num_rows in (1, 2, 3):
        # A new database at the same location simulates a session with a fresh catalog.
        spark.sql(f"CREATE DATABASE {database}_{num_rows} LOCATION '{database_folder}'")
        catalog.overwrite_table(spark.range(num_rows), f"{database}_{num_rows}.result")
        location = catalog.current_location(spark, f"{database}.result")
        assert spark.read.parquet(location).count() == num_rows


@pytest.mark.parametrize(
    "write",
    [
        partial(catalog.overwrite_table, partition_by=["part"]),
        partial(catalog.overwrite_partition, column="part", value=1),
    ],
    ids=["table", "partition"],
)
def test_failed_write_preserves_existing_rows(spark, database, write):
    table = f"{database}.result"
    df = spark.range(3).withColumn("part", lit(1))
    catalog.overwrite_table(df, table, partition_by=["part"])
    with pytest.raises(Exception, match="broken"):
        write(df.filter(assert_true(col("id") < 2, "broken").isNull()), table)
    assert_same_rows(spark.table(table), df)
    write(df.limit(1), table)
    assert (
        spark.table(table).count() == 1
        and len(spark.catalog.listTables(database, "draft*")) == 0
    )


def test_ensure_table_recovers_table_missing_from_catalog(
    spark, database, database_folder
):
    df = spark.sql("SELECT 'kept' AS note, 7 AS part")
    df.write.partitionBy("part").parquet(str(database_folder / "history"))
    catalog.ensure_table(spark, f"{database}.history", df.schema, partition_by=["part"])
    assert_same_rows(spark.table(f"{database}.history"), df)


def test_drop_table_is_idempotent(spark, database):
    catalog.overwrite_table(spark.range(3), f"{database}.result")
    for _ in range(2):
        catalog.drop_table(spark, f"{database}.result")
        assert not spark.catalog.tableExists(f"{database}.result")


def test_overwrite_partition_matches_columns_by_name_and_accepts_empty_input(
    spark, database
):
    table = f"{database}.result"
    df = spark.sql(
        "VALUES ('a', 'b', 1), ('a', 'b', 2), ('a', 'b', 3) AS t(x, y, part)"
    )
    catalog.overwrite_table(df, table, partition_by=["part"])

    catalog.overwrite_partition(
        spark.sql("SELECT 'new y' AS y, 'new x' AS x"), table, "part", 1
    )
    catalog.overwrite_partition(df.limit(0), table, "part", 2)
    with pytest.raises(SchemaError, match="extra"):
        catalog.overwrite_partition(df.withColumn("extra", lit(0)), table, "part", 3)
    assert_same_rows(spark.table(table), [("new x", "new y", 1), ("a", "b", 3)])


@pytest.mark.parametrize(
    "write",
    [catalog.append_rows, partial(catalog.overwrite_partition, column="part", value=1)],
    ids=["append", "partition"],
)
def test_task_output_of_killed_write_is_never_published(
    spark, database, database_folder, write
):
    table = f"{database}.result"
    df = spark.sql("SELECT 'once' AS note, 1 AS part")
    catalog.ensure_table(spark, table, df.schema, partition_by=["part"])
    assert spark.table(table).isEmpty()
    # A finished task's output is staged here until the job commits.
    task_folder = (
        database_folder / "result" / "_temporary" / "0" / "task_1_0001_m_000000"
    )
    df.write.partitionBy("part").parquet(str(task_folder))

    write(df, table)
    assert_same_rows(spark.table(table), df)


def test_unsorted_writes_inherit_current_database_and_config(
    spark, database, configure
):
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    original_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        # The second write has more partitions than the per-task limit on open file writers.
        for num_parts in (3, 40):
            df = spark.range(80, numPartitions=1).selectExpr(
                "id", f"nullif(id % {num_parts}, 0) p"
            )
            with catalog.unsorted_writes(df, "result") as unsorted:
                catalog.overwrite_table(unsorted, "result", partition_by=["p"])
            assert_same_rows(spark.table(f"{database}.result"), df)
    finally:
        spark.catalog.setCurrentDatabase(original_database)
    files = spark.table(f"{database}.result").inputFiles()
    assert files and all(file.endswith(".gz.parquet") for file in files)


def test_unsorted_writes_preserve_session_state(spark, database):
    conf = spark.conf.getAll
    views = spark.catalog.listTables("global_temp")
    with workspace.cache_shared(spark.range(23)) as df:
        with pytest.raises(KeyError), catalog.unsorted_writes(
            df, f"{database}.absent"
        ) as unsorted:
            assert (
                spark.conf.getAll == conf
                and "InMemoryRelation" in get_physical_plan(unsorted)
            )
            raise KeyError
        assert "InMemoryRelation" in get_physical_plan(df.filter("id > 1"))
    assert spark.catalog.listTables("global_temp") == views


def test_cache_shared_reads_from_memory_and_unpersists_on_error(spark):
    df = spark.range(17)
    with pytest.raises(KeyError), workspace.cache_shared(df):
        assert "InMemoryRelation" in get_physical_plan(df.filter("id > 1"))
        raise KeyError
    assert "InMemoryRelation" not in get_physical_plan(df.filter("id > 2"))


def test_materialize_writes_to_shared_directory(spark):
    materialized = workspace.materialize(spark.range(5))
    shared_dir = Path(
        workspace.get_shared_directory(spark).location.removeprefix("file:")
    )
    assert materialized.count() == 5
    assert all(
        file.startswith(shared_dir.as_uri()) for file in materialized.inputFiles()
    )


def test_shared_directory_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_directory(mock_spark)


@pytest.mark.parametrize("kind", [Dataset, StreamingDataset])
def test_dataset_rejects_table_missing_declared_columns(
    spark, tangled_dir, tmp_path, kind
):
    west = Dataset(spark, tangled_dir).feed("west")
    west.drop("sales").write.parquet(str(tmp_path / "orders_west.parquet"))
    with pytest.raises(SchemaError, match="orders_west: sales"):
        kind(spark, str(tmp_path)).feed("west")


def test_create_json_fails_if_file_exists(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path)) / "record.json"
    path.create_json({"first": "é"})
    with pytest.raises(FileExistsError):
        path.create_json({"second": 2})
    assert path.read_json() == {"first": "é"}


def test_release_publishes_tables_atomically(spark, database):
    releases = Releases(spark, database)

    def get_published_row_counts():
        return [spark.table(f"{database}.{table}").count() for table in ("a", "b")]

    for num_rows in (1, 2):
        with releases.draft() as draft:
            draft.add("a", spark.range(num_rows))
            draft.add("b", spark.range(num_rows))
            assert get_published_row_counts() == [num_rows - 1] * 2
        assert get_published_row_counts() == [num_rows] * 2

    assert (releases.current(), releases.read("a", 1).count()) == (2, 1)
