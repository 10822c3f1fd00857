"""``python -m closebook``: run one report for one date."""

import argparse
import logging
from collections.abc import Sequence

from closebook.functions.labels import REPORTS
from closebook.functions.periods import SCHEDULES
from closebook.plans.reports import RunRequest, require_choice
from closebook.plans.requests import DEV, ENVIRONMENTS
from closebook.session import session_builder
from closebook.settings import DEFAULT_FILE, Settings


def add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the arguments that select an environment and override its input and output locations."""
    parser.add_argument("--environment", "-e", choices=ENVIRONMENTS, default=DEV)
    parser.add_argument(
        "--settings", help=f"the settings file (default: {DEFAULT_FILE})"
    )
    parser.add_argument("--data_dir", help="the folder of the source tables")
    parser.add_argument("--out_dir", help="the folder for all output")
    parser.add_argument(
        "--catalog_schema", help="the catalog schema to publish tables in"
    )


def configure_logging() -> None:
    """Enable INFO-level logging for the ``closebook`` package."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook",
        description="Run a report to styled workbooks and a delivery notice.",
    )
    parser.add_argument(
        "--report_type",
        "-r",
        required=True,
        help=f"{', '.join(REPORTS)}, or one of your templates",
    )
    parser.add_argument("--schedule_type", "-s", required=True, choices=SCHEDULES)
    parser.add_argument(
        "--odate", "-o", help="the run date, like 2024-01-05 (default: today)"
    )
    add_settings_arguments(parser)
    parser.add_argument(
        "--template_dir", help="a folder of <report>_template.sql files"
    )
    parser.add_argument(
        "--prefix", help="the name that starts file names and stands in subjects"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report. Invalid arguments exit with status 2 before Spark starts; failed runs raise."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    override_keys = "data_dir", "out_dir", "catalog_schema", "template_dir", "prefix"
    overrides = {key: getattr(args, key) for key in override_keys}
    try:
        request = RunRequest(
            args.report_type, args.schedule_type, args.odate, args.environment
        )
        settings = Settings.load(args.environment, args.settings, **overrides)
        if not settings.template_dir:
            require_choice("report", request.report_type, REPORTS)
    except (ValueError, OSError) as error:
        parser.error(str(error))

    configure_logging()
    spark = session_builder(f"closebook {request.report_type}").getOrCreate()
    settings.report_job(spark).run(request)
