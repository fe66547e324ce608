"""The command line: list the jobs, run one, or work from a project folder of CSV files."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from voltscout.operators.report import Provenance
from voltscout.plans import project
from voltscout.plans.catalog import discover_jobs
from voltscout.session import build_session
from voltscout.sources.outputs import Output

# Parsers for --set values, keyed by the type of the parameter's default. Datetimes use ISO 8601.
_READERS = {int: int, float: float, tuple: json.loads}
_PROVENANCE_OPTIONS = ("origin", "dataset_slug", "dataset_url", "download_url")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the voltscout CLI."""
    execute(_build_parser(), argv)


def execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse ``argv`` and run the subcommand. Exit with a one-line error on invalid arguments or missing inputs."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("voltscout").setLevel(logging.INFO)
    try:
        args.handle(args)
    except (ValueError, OSError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_job_parser(
    prog: str, description: str, catalog: Mapping[str, Callable]
) -> tuple[argparse.ArgumentParser, Callable[..., argparse.ArgumentParser]]:
    """Return a parser with ``list`` and ``run`` subcommands for ``catalog``, and a function to add more subcommands."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    parser.set_defaults(catalog=catalog)
    parser.add_argument(
        "--log-level", default="ERROR", help="Spark's log level (default: %(default)s)"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(handle=handler)
        return subparser

    add_command("list", _list)
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=catalog, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="folder for the result and for whatever else the job writes"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser, add_command


def _build_parser() -> argparse.ArgumentParser:
    parser, add_command = build_job_parser("voltscout", __doc__, discover_jobs())
    publish_parser = add_command("publish", _publish)
    for name in _PROVENANCE_OPTIONS:
        publish_parser.add_argument(
            f"--{name.replace('_', '-')}", help="recorded in the report"
        )
    for subparser, target_arg in (
        (publish_parser, "output"),
        (add_command("import", _import), "data_dir"),
    ):
        subparser.add_argument("project_dir")
        subparser.add_argument(target_arg)
        subparser.add_argument(
            "--download-dir",
            help="folder that is searched before the project's own files",
        )
    return parser


def _list(args: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in args.catalog.items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run(args: argparse.Namespace) -> None:
    """Run a job on a data folder."""
    job = args.catalog[args.job]
    options = _parse_job_options(job, args.set, args.output)
    result_df = job(_get_spark_session(args), args.data_dir, **options)
    if args.output:
        result_df = (
            Output.at(result_df.sparkSession, args.output)
            .versions("result")
            .write(result_df)
        )
    result_df.show(truncate=60)


def _publish(args: argparse.Namespace) -> None:
    """Publish the report of a project folder."""
    provenance = Provenance(
        **{name: getattr(args, name) for name in _PROVENANCE_OPTIONS}
    )
    report_df = project.publish_report(
        _get_spark_session(args),
        args.project_dir,
        args.output,
        args.download_dir,
        provenance,
    )
    print(report_df.first().executive_summary)


def _import(args: argparse.Namespace) -> None:
    """Turn a project folder into a new data folder."""
    project.import_project(
        _get_spark_session(args), args.project_dir, args.data_dir, args.download_dir
    )


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    spark = build_session()
    spark.sparkContext.setLogLevel(args.log_level)
    return spark


def _parse_job_options(
    job: Callable, settings: Sequence[str], output: str | None
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` settings into keyword arguments for ``job``."""
    parameters = inspect.signature(job).parameters
    defaults = {
        name: param.default
        for name, param in parameters.items()
        if param.default is not param.empty
    }
    options = {"output_dir": output} if "output_dir" in defaults else {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        is_datetime = parameters[name].annotation.startswith("datetime")
        try:
            options[name] = (
                datetime.fromisoformat(raw_value)
                if is_datetime
                else _READERS.get(type(defaults[name]), str)(raw_value)
            )
        except ValueError:
            raise ValueError(
                f"{raw_value!r} is not a value for {name}, whose default is {defaults[name]}"
            ) from None
    return options
