"""Run one corpus query on a folder of Parquet tables, from a shell or through spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from tabstack.cli import find_jobs_in_module
from tabstack.llm import queries
from tabstack.session import build_session
from tabstack.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs_in_module(queries)
    help_lines = [
        f"{name:26} {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="tabstack.llm",
        description=__doc__,
        epilog="\n".join(help_lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=jobs, metavar="query", help="one of those listed below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="the folder to write into")
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    args = parser.parse_args(argv)

    job = jobs[args.query]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.output} if accepts_output_dir else {}
    result_df = job(build_session(args.master), args.data, **job_kwargs)
    write_table(result_df, f"{args.output}/{args.query}").show(truncate=40)


if __name__ == "__main__":
    main()
