"""Command-line interface: ``python -m hazeline JOB DATA_DIR OUT_DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from hazeline import plans, streaming
from hazeline.operators.joins import UnknownCityError
from hazeline.session import build_session
from hazeline.sinks.csv_export import write_csv
from hazeline.sinks.outputs import Outputs

PREVIEW_ROWS = 10

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover the batch and streaming air-quality jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(jobs: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter of a simple type."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on Spark and store its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder with the source tables")
        subparser.add_argument(
            "out_dir", help="folder for the result and everything else the job stores"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="also export the result as CSV"
        )
        for option, parameter in list(inspect.signature(job).parameters.items())[2:]:
            flag = "--" + option.replace("_", "-")
            default = parameter.default
            if isinstance(default, bool):
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            elif isinstance(default, int | float):
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
            elif isinstance(default, tuple) and isinstance(default[0], int):
                subparser.add_argument(
                    flag,
                    type=int,
                    nargs="+",
                    default=default,
                    help="default: %(default)s",
                )
            elif default is None and option != "out_dir":
                subparser.add_argument(
                    flag, type=int if parameter.annotation == "int | None" else str
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    program: str = "hazeline",
) -> None:
    """Run one job, write its result under ``OUT_DIR/results`` and print the first rows."""
    options = vars(build_parser(jobs or find_jobs(), program).parse_args(argv))
    job = options.pop("job")
    export_csv = options.pop("csv")
    out_dir = options["out_dir"]
    if "out_dir" not in inspect.signature(job).parameters:
        del options["out_dir"]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)

    spark = build_session()
    results = Outputs(spark, out_dir).within("results")
    try:
        result_df = results.table(job.__name__, job(spark, **options))
    except (AnalysisException, FileExistsError, UnknownCityError) as exc:
        raise SystemExit(f"{program}: {exc}") from exc
    if export_csv:
        write_csv(results, job.__name__, result_df)
    result_df.show(PREVIEW_ROWS)
