"""Command-line interface: ``python -m claimtide list``, ``build`` and ``run``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame

from claimtide.plans.build import LAYERS, TESTS, read_latest_test_results
from claimtide.plans.jobs import warehouse_build
from claimtide.quality.suite import all_passed
from claimtide.session import build_session
from claimtide.settings import DEFAULTS, Settings

JOB_PACKAGES = (
    "plans",
    "staging",
    "receivables",
    "denials",
    "cash",
    "integrity",
    "clinical",
    "quality",
    "ingest",
    "streaming",
    "prediction",
    "sharing",
)

Job = Callable[..., DataFrame]


def discover_jobs(package: str) -> dict[str, Job]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = importlib.import_module(f"claimtide.{package}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in discover_jobs(package).items()
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("claimtide").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.command(args)


def _list(_: argparse.Namespace) -> int:
    for package in JOB_PACKAGES:
        print(package)
        for name, job in discover_jobs(package).items():
            print(f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _build(args: argparse.Namespace) -> int:
    settings = _resolve_settings(args, DEFAULTS)
    layers = args.layer or LAYERS
    spark = build_session()
    _show(
        warehouse_build(spark, args.source, args.target, settings, layers, args.files)
    )
    return int(
        args.strict
        and TESTS in layers
        and not all_passed(read_latest_test_results(spark, args.target))
    )


def _run(args: argparse.Namespace) -> int:
    job = get_all_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: value
        for name in ("target", "files", "every")
        if (value := getattr(args, name))
    }
    if unsupported := options.keys() - parameters.keys():
        raise SystemExit(f"{args.job} takes no --{min(unsupported)}")
    if "settings" in parameters:
        options["settings"] = _resolve_settings(args, parameters["settings"].default)
    result = job(build_session(), args.source, **options)
    if args.output:
        result.write.save(args.output, args.format, header=True, escape='"')
    else:
        _show(result)
    return 0


def _show(df: DataFrame) -> None:
    df.show(40, truncate=40)


def _resolve_settings(args: argparse.Namespace, defaults: Settings) -> Settings:
    overrides = {
        field.name: value
        for field in fields(Settings)
        if (value := getattr(args, field.name)) is not None
    }
    try:
        return replace(defaults, **overrides)
    except ValueError as error:
        raise SystemExit(str(error)) from None


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _bounds(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--source",
        required=True,
        help="folder of Parquet tables, or catalog:<namespace>",
    )
    shared.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD; default today",
    )
    shared.add_argument(
        "--bucket-bounds",
        type=_bounds,
        help="last day of each aging bucket, such as 30,60,90",
    )
    shared.add_argument(
        "--min-balance", type=_amount, help="balance that a receivable must exceed"
    )
    shared.add_argument(
        "--denial-lookback-days", type=int, help="how far back the denial mart reaches"
    )
    shared.add_argument(
        "--cash-variance-pct",
        type=_amount,
        help="variance from expected cash that is flagged",
    )
    shared.add_argument(
        "--tolerance", type=_amount, help="largest difference that still reconciles"
    )
    shared.add_argument(
        "--filing-warning-days",
        type=int,
        help="days before a filing deadline that count as soon",
    )
    shared.add_argument(
        "--contract-variance-pct",
        type=_amount,
        help="variance from the contract that is flagged",
    )

    parser = argparse.ArgumentParser(
        prog="claimtide", description="Revenue-cycle and clinical analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all jobs").set_defaults(command=_list)

    build = subparsers.add_parser(
        "build", parents=[shared], help="build and test the warehouse"
    )
    build.add_argument("--target", required=True, help="folder for the stored tables")
    build.add_argument(
        "--files",
        help="folder of the lookups as delimited files; default: the source's tables",
    )
    build.add_argument(
        "--layer",
        action="append",
        choices=LAYERS,
        help="build only this layer; may be repeated",
    )
    build.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a data test fails"
    )
    build.set_defaults(command=_build)

    run = subparsers.add_parser("run", parents=[shared], help="run one job")
    run.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="a name from 'claimtide list'",
    )
    run.add_argument("--target", help="folder for the tables that the job stores")
    run.add_argument("--files", help="folder of delimited files for a loading job")
    run.add_argument(
        "--every", help="keep a stream running at this interval, such as '5 minutes'"
    )
    run.add_argument(
        "--output",
        help="new folder to write the whole result to, instead of showing its first rows",
    )
    run.add_argument(
        "--format",
        default="parquet",
        choices=("parquet", "orc", "csv", "json"),
        help="of the output",
    )
    run.set_defaults(command=_run)
    return parser
