"""Run one text job on a data folder and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerlens.llm import jobs
from ledgerlens.session import session_builder
from ledgerlens.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and store its result."""
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job
        for name, job in functions
        if job.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m ledgerlens.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "data_dir", help="folder of the tables documents, pages, benchmark and labels"
    )
    parser.add_argument(
        "output_dir", help="folder in which the result is stored under the job's name"
    )
    arguments = parser.parse_args(argv)

    spark = session_builder(arguments.job).getOrCreate()
    job = jobs_by_name[arguments.job]
    options = (
        {"output_dir": arguments.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    Warehouse(spark, arguments.output_dir).store(
        arguments.job, job(spark, arguments.data_dir, **options)
    ).show()


if __name__ == "__main__":
    main()
