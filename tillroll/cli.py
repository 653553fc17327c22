"""Command-line interface for running a job or query, locally or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from tillroll.plans import catalog_job, file_job
from tillroll.registry import QUERIES
from tillroll.session import job_session
from tillroll.sources.parsed import UNREADABLE_TABLE


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail sales jobs for Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output", help="write Parquet to this new folder instead of showing rows"
    )

    catalog_parser = add_command("catalog-job", _run_catalog_job)
    catalog_parser.add_argument(
        "source_database", help="the database that holds the input tables"
    )
    for source in fields(catalog_job.CatalogSources):
        catalog_parser.add_argument(
            f"--{source.name}", metavar="TABLE", help="if not the usual name"
        )

    file_parser = add_command("file-job", _run_file_job)
    for feed in fields(file_job.FileSources):
        file_parser.add_argument(f"--{feed.name}", required=True, metavar="LOCATION")
    file_parser.add_argument("--unreadable-table", default=UNREADABLE_TABLE)

    for subparser, job in ((catalog_parser, catalog_job), (file_parser, file_job)):
        subparser.add_argument("--detail-table", default=job.DETAIL_TABLE)
        subparser.add_argument("--totals-table", default=job.TOTALS_TABLE)
        subparser.add_argument(
            "--format", default="parquet", help="the format of the tables"
        )
        subparser.add_argument(
            "--display-names",
            action="store_true",
            help="name the columns like 'Year of Sale'",
        )
        subparser.add_argument(
            "--temporary-catalog",
            action="store_true",
            help="run even though the catalog forgets its tables when the job ends",
        )
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run one query over a folder of tables."""
    result = QUERIES[options.name](job_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _run_catalog_job(options: argparse.Namespace) -> None:
    """Publish the sales detail and the regional totals against quota."""
    default_sources = catalog_job.CatalogSources.in_database(options.source_database)
    overrides = {
        source.name: table if "." in table else f"{options.source_database}.{table}"
        for source in fields(default_sources)
        if (table := getattr(options, source.name))
    }
    catalog_job.run_catalog_job(
        _get_publishing_session(options),
        replace(default_sources, **overrides),
        options.detail_table,
        options.totals_table,
        table_format=options.format,
        display_names=options.display_names,
    )


def _run_file_job(options: argparse.Namespace) -> None:
    """Publish the returns detail and its totals from CSV files and workbooks."""
    locations = (getattr(options, feed.name) for feed in fields(file_job.FileSources))
    file_job.run_file_job(
        _get_publishing_session(options),
        file_job.FileSources(*locations),
        options.detail_table,
        options.totals_table,
        options.unreadable_table,
        table_format=options.format,
        display_names=options.display_names,
    )


def _get_publishing_session(options: argparse.Namespace) -> SparkSession:
    """Return the job session, requiring a persistent catalog unless --temporary-catalog is set."""
    spark = job_session()
    name_parts = options.detail_table.split(".")
    catalog = name_parts[0] if len(name_parts) > 2 else spark.catalog.currentCatalog()
    plugin = spark.conf.get(f"spark.sql.catalog.{catalog}", "builtin")
    is_in_memory = (
        plugin == "builtin"
        and spark.conf.get("spark.sql.catalogImplementation") != "hive"
    )
    if is_in_memory and not options.temporary_catalog:
        raise SystemExit(
            "Spark's in-memory catalog starts empty and forgets its tables when the job ends. "
            "Set spark.sql.catalogImplementation=hive or spark.sql.defaultCatalog, "
            "or pass --temporary-catalog."
        )
    return spark
