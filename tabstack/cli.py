"""Run tabstack's queries and jobs from a shell or through spark-submit."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tabstack import plans
from tabstack.passengers.manifests import ingest_by_header
from tabstack.passengers.models import Design
from tabstack.passengers.training import train_from_csv
from tabstack.plans.predicting import score_tables
from tabstack.session import build_session
from tabstack.sources.sinks import write_table

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in all modules of :mod:`tabstack.plans`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= find_jobs_in_module(importlib.import_module(module_info.name))
    return jobs


def find_jobs_in_module(module: ModuleType) -> dict[str, Job]:
    """Return a module's own public functions that require only ``spark`` and ``data_dir``."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        if _required_arguments(job) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        job_docs = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in find_jobs().items()
        }
        print(
            "".join(f"{name:31} {summary}\n" for name, summary in job_docs.items()),
            end="",
        )
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tabstack").setLevel(logging.INFO)
    options.handler(build_session(options.master), options).show(
        options.show, truncate=40
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = options.job
    params = inspect.signature(options.job).parameters
    kwargs = {
        "output_dir": options.output,
        "every": options.every,
        **_get_cli_overrides(options),
    }
    if "design" in params:
        kwargs["design"] = replace(
            params["design"].default, **_get_cli_overrides(options)
        )
    elif unsupported := set(_get_cli_overrides(options)) - set(params):
        raise SystemExit(
            f"{job.__name__} does not take {' or '.join(sorted(unsupported))}"
        )
    result = job(
        spark, options.data, **{name: kwargs[name] for name in kwargs if name in params}
    )
    if options.output and "output_dir" not in params:
        return write_table(result, f"{options.output}/{job.__name__}")
    return result


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    config = Design(**_get_cli_overrides(options))
    return train_from_csv(
        spark, options.train_csv, options.test_csv, options.output, config
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ingest_by_header(spark, options.train_csv, options.test_csv, options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_table(
        score_tables(spark, options.data, options.model), f"{options.output}/scores"
    )


def _get_cli_overrides(options: argparse.Namespace) -> dict[str, int]:
    overrides = {"seed": options.seed, "n_folds": options.folds}
    return {name: value for name, value in overrides.items() if value is not None}


def _required_arguments(job: Job) -> list[str]:
    return [
        p.name
        for p in inspect.signature(job).parameters.values()
        if p.default is p.empty
    ]


def _job_named(name: str) -> Job:
    if job := find_jobs().get(name):
        return job
    raise argparse.ArgumentTypeError(
        f"there is no job '{name}'; the command 'list' shows them all"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabstack", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries and jobs")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=help_text, description=help_text)
        command.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        command.set_defaults(handler=handler)
        return command

    data_help = "the folder of <table>.parquet inputs"
    output_help = "the folder to write into"
    run = add_command("run", _run, "run one query or job on a folder of tables")
    run.add_argument("job", type=_job_named)
    run.add_argument("--data", required=True, help=data_help)
    run.add_argument("--output", help=output_help)
    run.add_argument(
        "--every", help="for streams: keep running, at an interval like '30 seconds'"
    )

    train = add_command("train", _train, "run the whole training job on two CSV inputs")
    ingest = add_command(
        "ingest", _ingest, "turn two CSV inputs into a folder of tables"
    )
    for command in (train, ingest):
        command.add_argument(
            "--train-csv", required=True, help="labelled: a file, folder or glob"
        )
        command.add_argument("--test-csv", required=True, help="unlabelled: likewise")
        command.add_argument("--output", required=True, help=output_help)
    for command in (run, train):
        command.add_argument("--seed", type=int, help="the seed of the learners")
        command.add_argument(
            "--folds", type=int, help="the number of cross-validation folds"
        )

    score = add_command(
        "score", _score, "score both passenger tables with a saved model"
    )
    score.add_argument(
        "--model", required=True, help="the model folder of an earlier job"
    )
    score.add_argument("--data", required=True, help=data_help)
    score.add_argument("--output", required=True, help=output_help)
    return parser
