"""The command line: list the jobs, run one, query what it stored, or turn CSV files into input tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from ledgerlens.catalog import all_jobs
from ledgerlens.plans.runs import score_customers
from ledgerlens.schemas import INPUT_TABLE_SCHEMAS
from ledgerlens.session import session_builder
from ledgerlens.sources.csv_export import read_csv, write_csv
from ledgerlens.sources.deliveries import read_delivered_files
from ledgerlens.sources.files import Location
from ledgerlens.sources.tables import read_ledger, table_path
from ledgerlens.sources.warehouse import Warehouse


def _handle_list_jobs(arguments: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in all_jobs().items()
        )
    )


def _handle_run_job(arguments: argparse.Namespace) -> None:
    spark = session_builder(arguments.job).getOrCreate()
    job = all_jobs()[arguments.job]
    if "output_dir" in inspect.signature(job).parameters:
        job = partial(job, output_dir=arguments.output)
    if arguments.release:
        if "release_dir" not in inspect.signature(job).parameters:
            raise SystemExit(f"{arguments.job} does not score with a release.")
        job = partial(job, release_dir=arguments.release)
    result_df = job(spark, arguments.data_dir)
    if arguments.output:
        warehouse = Warehouse(spark, arguments.output)
        result_df = warehouse.store("result", result_df)
        if arguments.csv:
            print(
                "CSV written to",
                warehouse.output("result_csv").publish(partial(write_csv, result_df)),
            )
    result_df.show()


def _handle_score(arguments: argparse.Namespace) -> None:
    spark = session_builder("score").getOrCreate()
    scored_df = score_customers(
        read_ledger(spark, arguments.data_dir, check=True),
        Warehouse(spark, arguments.forest_dir),
    )
    Warehouse(spark, arguments.output_dir).store("scored_customers", scored_df).show()


def _handle_list_outdated(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(
        session_builder("outdated").getOrCreate(), arguments.output_dir
    )
    for name in Location(warehouse.spark, warehouse.root).names():
        for folder in warehouse.output(name).outdated_folders():
            print(folder)


def _handle_query(arguments: argparse.Namespace) -> None:
    spark = session_builder("sql").getOrCreate()
    Warehouse(spark, arguments.output_dir).register_views()
    spark.sql(arguments.query).show(truncate=False)


def _handle_load_table(arguments: argparse.Namespace) -> None:
    spark = session_builder(f"load {arguments.table}").getOrCreate()
    if arguments.table == "invoice_files":
        df = read_delivered_files(spark, arguments.source)
    else:
        df = read_csv(spark, arguments.source, INPUT_TABLE_SCHEMAS[arguments.table])
    df.write.mode("append").parquet(table_path(arguments.data_dir, arguments.table))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show every job and what it does").set_defaults(
        command=_handle_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--output",
        help="folder for the result and all that the job stores; reuse it to resume",
    )
    run_parser.add_argument(
        "--csv",
        action="store_true",
        help="with --output, also export the result as CSV",
    )
    run_parser.add_argument(
        "--release",
        help="score with the model and cutoff released in this output folder",
    )
    run_parser.set_defaults(command=_handle_run_job)

    score_parser = subparsers.add_parser(
        "score", help="score the customers of a ledger with a saved forest"
    )
    score_parser.add_argument(
        "forest_dir",
        help="the output folder, or section, in which a job saved its forest",
    )
    score_parser.add_argument("data_dir", help="folder of the table ledger_export")
    score_parser.add_argument(
        "output_dir", help="folder for the table scored_customers"
    )
    score_parser.set_defaults(command=_handle_score)

    outdated_parser = subparsers.add_parser(
        "outdated", help="list the folders of replaced and failed writes"
    )
    outdated_parser.add_argument(
        "output_dir", help="a job's output folder, or a section of it"
    )
    outdated_parser.set_defaults(command=_handle_list_outdated)

    sql_parser = subparsers.add_parser("sql", help="query the tables that a job stored")
    sql_parser.add_argument(
        "output_dir", help="the job's output folder, or a section of it"
    )
    sql_parser.add_argument(
        "query", help="Spark SQL, in which each table goes by its folder name"
    )
    sql_parser.set_defaults(command=_handle_query)

    load_parser = subparsers.add_parser("load", help="add CSV files to an input table")
    load_parser.add_argument(
        "table",
        choices=[name for name in INPUT_TABLE_SCHEMAS if name != "deployed_trees"],
    )
    load_parser.add_argument("source", help="CSV file or folder, with headers")
    load_parser.add_argument("data_dir", help="folder of the input tables")
    load_parser.set_defaults(command=_handle_load_table)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    arguments.command(arguments)
