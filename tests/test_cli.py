import pytest

from tests.support.compare import assert_matches_sql
from tillroll.cli import main
from tillroll.registry import QUERIES
from tillroll.sources.dataset import QUOTAS_TABLE


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_query_writes_result_to_output_path(spark, tangled_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["query", "top_products", tangled_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), QUERIES["top_products"], tangled_dir
    )


def test_file_job_publishes_to_specified_tables(spark, sample_dir, database):
    table_names = ("detail", "totals", "unreadable")
    main(
        [
            "file-job",
            "--temporary-catalog",
            *(
                f"--{feed}={sample_dir}/csv_files.parquet"
                for feed in ("central", "west", "south")
            ),
            *(
                f"--{feed}={sample_dir}/workbook_files.parquet"
                for feed in ("east", "returns")
            ),
            *(f"--{name}-table={database}.{name}" for name in table_names),
        ]
    )
    assert not any(spark.table(f"{database}.{name}").isEmpty() for name in table_names)
