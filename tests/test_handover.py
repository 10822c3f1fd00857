"""Test the handover export as read by external tools, and its manifest verification."""

import hashlib
import shutil
from datetime import date

import duckdb
import pytest

from closebook import cli, jobs
from closebook.plans.handover import verify_handover
from closebook.session import create_local_df
from closebook.storage.runs import RUN_SCHEMA
from tests.sheets import Workbook


def make_run_rows(spark, ids_by_day: dict[int, list]):
    rows = [
        ("daily", date(2024, 6, day), row_id)
        for day, ids in ids_by_day.items()
        for row_id in ids
    ]
    return create_local_df(spark, rows, f"{RUN_SCHEMA}, id int")


def query(sql: str) -> list[tuple]:
    return duckdb.sql(f"{sql} ORDER BY ALL").fetchall()


def test_handover_command_exports_all_reports_for_environment(spark, odd_dir, tmp_path):
    common_args = [
        "-e",
        "prod",
        "--data_dir",
        odd_dir,
        "--out_dir",
        str(tmp_path / "out"),
    ]
    run_args = ["-r", "cust_loss", "-s", "monthly", "-o", "2024-07-01"]
    cli.main([*run_args, *common_args, "--catalog_schema", "handed_over"])
    for job_name in ("hand_over_reports", "verify_handover"):
        jobs.main([job_name, *common_args, "--folder", str(tmp_path / "audit")])
    runs = query(
        f"SELECT kind, report_type, record_count FROM '{tmp_path}/audit/runs/*.csv'"
    )
    (workbook_path,) = (tmp_path / "audit/workbooks").iterdir()
    assert runs == [
        (kind, "cust_loss", len(Workbook(workbook_path).rows) - 1)
        for kind in ("rows", "workbooks")
    ]
