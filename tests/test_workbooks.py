"""Tests for workbook formatting, cell serialization, splitting into parts, and archive loading."""

import json
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from closebook.plans.archive import load_archive
from closebook.storage.runs import Run
from closebook.storage.tables import Table
from tests.sheets import local, write_external_workbook

RUN = Run("daily", date(2024, 1, 5))
REPORT_NAME = "Acme_payment_daily_Report_01052024"


CELL_CASES = [
    ("bigint", 999_999_999_999_999, None, "999999999999999"),
    ("bigint", 2**53 + 1, "inlineStr", "9007199254740993"),
    ("decimal(22,2)", Decimal("-12.50"), None, "-12.50"),
    ("decimal(22,2)", Decimal("12345678901234.56"), "inlineStr", "12345678901234.56"),
    ("double", 0.1, None, "0.1"),
    ("double", float("-inf"), "inlineStr", "-inf"),
    ("boolean", False, "b", "0"),
    ("date", date(2024, 1, 1), None, "45292"),
    ("date", date(1899, 1, 1), "inlineStr", "1899-01-01"),
    ("timestamp_ntz", datetime(2024, 3, 10, 2, 24), None, "45361.1000000000000"),
    (
        "timestamp_ntz",
        datetime(2024, 1, 1, 16, 59, 59, 999999),
        None,
        "45292.7083333333218",
    ),
    ("interval day to second", timedelta(hours=36), None, "1.5"),
    ("string", "=1+1", "inlineStr", "=1+1"),
    ("string", "a\r_x0041_", "inlineStr", "a_x000D__x005F_x0041_"),
    ("string", None, None, ""),
    ("binary", b"\x01\xff", "inlineStr", "01FF"),
    ("array<string>", ["a", None], "inlineStr", '["a",null]'),
    ("map<string,int>", {"k": 1}, "inlineStr", '{"k":1}'),
]


def test_archive_loads_external_workbooks_and_quarantines_invalid_files(
    spark, tmp_path
):
    archive_dir = tmp_path / "old 100% files"
    archive_dir.mkdir()
    shared_strings = [
        "<t>id</t>",
        "<t>paid_at</t>",
        "<t>status</t>",
        "<r><t>set</t></r><r><t>tled</t></r>",
    ]
    header = "<row>" + "".join(f'<c t="s"><v>{n}</v></c>' for n in range(3)) + "</row>"
    valid_rows = """<row r="2"><c r="A2"><v>5.000000001E9</v></c><c r="C2" t="s"><v>3</v></c></row>
        <row r="3"><c r="A3"><v>2.0</v></c><c r="B3"><v>45292.70833333334</v></c></row>"""

    def get_report_path(day: int):
        return archive_dir / f"Acme_payment_daily_Report_01{day:02}2024.xlsx"

    # Synthetic test data: all but the first two files are deliberately corrupted or misnamed.
    write_external_workbook(
        get_report_path(1), "payment", shared_strings, header + valid_rows
    )
    write_external_workbook(get_report_path(2), "payment", shared_strings, header)
    write_external_workbook(
        get_report_path(3), "payment", shared_strings[::-1], header + valid_rows
    )
    write_external_workbook(
        get_report_path(4), "other", shared_strings, header + valid_rows
    )
    write_external_workbook(
        get_report_path(5), "payment", shared_strings, header + valid_rows + "<row>"
    )
    write_external_workbook(
        get_report_path(6), "payment", shared_strings, header + valid_rows + header
    )
    write_external_workbook(
        archive_dir / "notes.xlsx", "payment", shared_strings, header + valid_rows
    )
    get_report_path(7).write_text("no workbook")
    get_report_path(8).touch()
    (archive_dir / "Acme_cust_loss_daily_Report_01012024.xlsx").write_text(
        "another report"
    )

    schema = "id bigint, paid_at timestamp_ntz, status string"
    for _ in range(2):
        loaded_df = load_archive(
            spark, [str(archive_dir)], "payment", schema, tmp_path / "out"
        )
        run_metadata = "payment", "daily", date(2024, 1, 1)
        assert sorted(loaded_df.collect()) == [
            (*run_metadata, 2, datetime(2024, 1, 1, 17), None),
            (*run_metadata, 5_000_000_001, None, "settled"),
        ]
    quarantine_df = Table(
        spark, tmp_path / "out/unreadable_workbooks/report=payment"
    ).read()
    errors = {local(row.path).name: row.error for row in quarantine_df.collect()}
    expected_errors = [
        "header is",
        "no sheet",
        "ParseError",
        "id is no bigint",
        "BadZipFile",
        "empty",
    ]
    assert errors.pop("notes.xlsx") == "the name is not that of a report"
    assert sorted(errors) == [get_report_path(day).name for day in range(3, 9)]
    assert all(
        expected in errors[name]
        for expected, name in zip(expected_errors, sorted(errors))
    )
