"""``python -m closebook.jobs``: run a backfill, audit, streaming or model job by name.

A job is a public function in ``plans``, ``streaming`` or ``models`` whose required parameters are
``(spark, data_dir)``. Additional parameters of supported types become CLI options. The example
dates in job signatures are ignored: the run date defaults to today, and other dates must be passed
explicitly.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal, InvalidOperation
from zoneinfo import ZoneInfo

from closebook import models, plans, streaming
from closebook.cli import add_settings_arguments, configure_logging
from closebook.functions.clock import BUSINESS_ZONE
from closebook.plans import extracts, handover
from closebook.session import session_builder
from closebook.settings import Settings
from closebook.storage.runs import Run
from closebook.storage.tables import save_table

log = logging.getLogger("closebook.jobs")


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not an amount") from None


def _run(text: str) -> Run:
    schedule, _, run_date = text.partition(":")
    return Run(schedule, date.fromisoformat(run_date))


_OPTIONS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    Decimal: {"type": _amount},
    date: {"type": date.fromisoformat, "required": True},
    datetime: {"type": _instant, "required": True},
    date | None: {"type": date.fromisoformat},
    datetime | None: {"type": _instant},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "*", "default": ()},
    Sequence[datetime]: {"type": _instant, "nargs": "*", "default": ()},
    Sequence[Run]: {
        "type": _run,
        "nargs": "+",
        "required": True,
        "metavar": "SCHEDULE:DATE",
    },
}
_SETTINGS_PARAMS = (
    "data_dir",
    "out_dir",
    "environment",
    "prefix",
    "catalog_schema",
    "refuse_surplus_parts",
    "keep_part_count",
    "report_dir",
)

# These jobs need no data_dir: they read the environment's database, or else the Spark catalog.
_SOURCE_JOBS = {
    job.__name__: job for job in (extracts.table_scan, extracts.snapshot_schema)
}

# These jobs only read the output of other jobs.
_OUTPUT_JOBS = {
    job.__name__: job for job in (handover.hand_over_reports, handover.verify_handover)
}


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` keyword arguments for a job parameter."""
    options = {"default": parameter.default} | _OPTIONS_BY_TYPE[parameter.annotation]
    if parameter.name in ("odate", "run_date"):
        today = datetime.now(ZoneInfo(BUSINESS_ZONE)).date().isoformat()
        return options | {"required": False, "default": today, "help": "default: today"}
    if options.get("required") or parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"help": "default: %(default)s"}


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [p.name for p in parameters if p.default is inspect.Parameter.empty]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_jobs() -> dict[str, Callable]:
    """Return all job functions in ``plans``, ``streaming`` and ``models``, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: function for name, function in functions if _is_job(function)
            }
    return jobs


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook-job", description="Run a job by name."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        add_settings_arguments(subparser)
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.name not in _SETTINGS_PARAMS
                and parameter.annotation in _OPTIONS_BY_TYPE
            ):
                subparser.add_argument(
                    f"--{parameter.name}", **_get_argument_options(parameter)
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it takes no ``out_dir``, save its result to ``results/<job>``."""
    jobs = discover_jobs() | _SOURCE_JOBS | _OUTPUT_JOBS
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        overrides = {
            key: getattr(args, key) for key in ("data_dir", "out_dir", "catalog_schema")
        }
        settings = Settings.load(args.environment, args.settings, **overrides)
    except (ValueError, OSError) as error:
        parser.error(str(error))
    if not settings.data_dir and args.job not in _SOURCE_JOBS | _OUTPUT_JOBS:
        parser.error(f"{args.environment} has no data_dir")

    configure_logging()
    start_time = time.perf_counter()
    job = jobs[args.job]
    spark = session_builder(f"closebook {args.job}").getOrCreate()
    params = vars(args) | {name: getattr(settings, name) for name in _SETTINGS_PARAMS}
    params |= {"spark": spark, "source": settings.source(spark)}
    job_kwargs = {
        name: params[name]
        for name in inspect.signature(job).parameters
        if name in params
    }
    result_df = job(**job_kwargs)
    if "out_dir" not in job_kwargs:
        result_df = save_table(result_df, f"{settings.out_dir}/results/{args.job}")
    row_count = result_df.count()
    log.info(
        "%s: %d rows in %.2f seconds",
        args.job,
        row_count,
        time.perf_counter() - start_time,
    )


if __name__ == "__main__":
    main()
