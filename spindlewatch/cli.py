"""Command-line interface: ``python -m spindlewatch JOB DATA_DIR [options]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from spindlewatch.plans import (
    anomalies,
    audit,
    deliveries,
    evaluation,
    explanation,
    exploration,
    full_run,
    ingest,
    overview,
    preparation,
    scoring,
    training,
    validation,
)
from spindlewatch.session import build_session
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.storage import scratch_scope
from spindlewatch.streaming import exports, feed, monitors

_JOB_MODULES = (
    ingest,
    validation,
    audit,
    exploration,
    preparation,
    training,
    evaluation,
    anomalies,
    scoring,
    explanation,
    overview,
    full_run,
    deliveries,
    exports,
    feed,
    monitors,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_JOB_MODULES)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each scalar job parameter other than ``data_dir`` and ``output_dir``."""
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        if name in ("data_dir", "output_dir") or param_type not in (
            bool,
            int,
            float,
            str,
        ):
            continue
        option_kwargs = (
            {"action": "store_true"} if param_type is bool else {"type": param_type}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=parameter.default, **option_kwargs
        )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="spindlewatch", description="Predictive maintenance on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--output-dir",
            help="folder for the result and all else that the job publishes",
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine instead of a cluster"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, write its result to ``results/JOB.parquet`` in the output directory, and print a preview."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, job = options["job"], jobs[options["job"]]
    spark = build_session(options["local_cores"])
    output = OutputFolder(spark, options["output_dir"])
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        key: value
        for key, value in (options | {"output_dir": output.path}).items()
        if key in job_params
    }
    with scratch_scope():
        result_df = output.write_table(f"results/{name}", job(spark, **job_kwargs))
    result_df.show(truncate=60)
    print(f"Written to {output.path}")
