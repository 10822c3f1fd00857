"""Synthetic source tables for tests. All names, addresses and corrupted text are fictitious."""

import random
import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.sources.tables import SCHEMAS

EDGE_CASE_TEXT = [
    "",
    " ",
    "  padded  ",
    "NULL",
    "\\N",
    "ends in \\",
    '"quoted", twice ""',
    "=1+1",
    "00420",
    "# no comment",
    "<b>&amp;]]>",
    "line\nbreak",
    "sent\r\nagain\r",
    'nul\x00 after a quote" \x07\x1b\x7f',
    "_x000D_ _x005F_x0041\x01",
    "\ufeffmark \ufffe\uffff\x85\u2028",
    "reçu ヌモ 🚗",
    "🚗" * 32_766 + "_x0041_",
]
RUN_DATES = [
    "2024-1-5",
    "2024-01-15",
    "2024-02-29",
    "2024-3-10",
    "2024-11-03",
    "2024-06-01",
]
BAD_RUN_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-01-05\n",
    " 2024-01-05",
    "２０２４-1-5",
    "2024-01",
]

# Fixed run dates, DST transitions, and month and year boundaries.
_DAYS = [
    date.fromisoformat(day)
    for day in """2022-12-31 2023-01-01 2023-01-31 2023-03-12 2023-07-01 2023-09-30 2023-11-05
    2023-12-01 2023-12-31 2024-01-01 2024-01-14 2024-01-15 2024-02-29 2024-03-01 2024-03-09
    2024-03-10 2024-03-16 2024-04-30 2024-05-15 2024-06-01 2024-06-30 2024-07-01 2024-11-03
    2024-11-04 2024-12-28 2025-01-01 2025-01-04""".split()
]
_BOUNDARY_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0, -1, -0.5, -1e-6, 1e-6, 600, 600.000001)
]

# Synthetic examples of user-defined report templates in standard SQL.
LEGACY_TEMPLATES = {
    "payment": """-- The desk's list from #start_time#; settled money only
        SELECT DISTINCT payment_id AS "payment_id", "customer_id", paid_at, amount FROM payments
        WHERE status = 'settled' AND paid_at BETWEEN '#start_time#' AND '#end_time#'
        ORDER BY "payment_id";""",
    "cust_loss": """SELECT customer_id, sum(t.amount) AS "to_date_amount",
               sum(CASE WHEN booked_at >= '#start_time#' THEN t.amount END) AS "amount"
        FROM (SELECT DISTINCT * FROM claim_transactions WHERE booked_at <= '#end_time#') t
        LEFT JOIN claims USING (claim_id)
        GROUP BY customer_id HAVING max(booked_at) >= '#start_time#'""",
}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_source_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from rows using a source table's schema."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Append one Parquet file to each of the given tables in ``data_dir``."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows), data_dir / f"{name}.parquet/{uuid.uuid4()}.parquet"
        )
    return str(data_dir)


class _RandomValues(random.Random):
    """Generate low-cardinality random values so that keys, timestamps and amounts collide."""

    def pick(self, *values):
        return None if self.random() < 0.08 else self.choice(values)

    def key(self, num_keys: int) -> int | None:
        """Return a skewed foreign key: 0 a third of the time, else a valid, orphan or null key."""
        return 0 if self.random() < 1 / 3 else self.pick(*range(-2, num_keys + 2))

    def moment(self) -> datetime:
        start = datetime.combine(self.choice(_DAYS), datetime.min.time())
        hours = self.choice([0, 0, 1.5, 2.5, 12, 17, 17, 18, 14 * 24])
        return start + timedelta(hours=hours) + self.choice(_BOUNDARY_OFFSETS)

    def instant(self) -> datetime:
        zone = self.choice(
            [timezone.utc, ZoneInfo("America/Chicago"), ZoneInfo("America/Chicago")]
        )
        return (
            self.moment()
            .replace(tzinfo=zone, fold=self.randint(0, 1))
            .astimezone(timezone.utc)
        )

    def amount(self) -> Decimal | None:
        amounts = (
            "0 0.01 -0.01 50 50 50 -50 2500 5000 9999.99 10000 -10000 9999999999.99"
        )
        return self.pick(*map(Decimal, amounts.split()))

    def status(self) -> str | None:
        return self.pick(
            "settled", "settled", "settled", "failed", "pending", "Settled", ""
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 40
        return self.sample(with_duplicates, len(with_duplicates))


def _make_request(rng: _RandomValues, n: int) -> dict:
    return {
        "request_id": n,
        "submitted_at": rng.instant(),
        "environment": rng.pick(
            "dev", "prod", "prod", "prod", "prod", "PROD", "", "staging"
        ),
        "report_type": rng.pick(*["payment", "cust_loss"] * 4, "payment "),
        "schedule_type": rng.pick(*["daily", "weekly", "monthly"] * 3, "Daily"),
        "odate": rng.pick("", None, rng.choice(RUN_DATES), rng.choice(BAD_RUN_DATES)),
    }


def _make_policy(rng: _RandomValues, n: int) -> dict:
    start = rng.choice(_DAYS) + timedelta(rng.choice([0, 0, 1, 31]))
    cancelled_on = start + timedelta(rng.choice([-1, 0, 1, 31, 89, 90, 400]))
    return {
        "policy_id": n,
        "customer_id": rng.key(60),
        "prior_policy_id": (
            n - 1 if n < 70 else rng.pick(n, n + 1, n - 1, rng.randrange(210))
        ),
        "term_start": rng.pick(start),
        "term_end": rng.pick(
            *(start + timedelta(days) for days in (-5, 0, 1, 31, 31, 182, 365))
        ),
        "cancelled_on": rng.pick(None, cancelled_on),
        "premium": rng.pick(Decimal("0.01"), Decimal("600"), Decimal("1234.56")),
        "autopay": rng.pick(True, False),
        "driving_score": rng.pick(
            0.0, 1 / 3, 71.5, 1e300, *map(float, ("nan", "inf", "-inf"))
        ),
        "coverages": rng.pick(
            [], ["glass"], ["glass", None, "GLASS", "glass", "all"], ['a"\\\n']
        ),
        "vehicle": rng.pick(
            {"body": rng.pick("van", "coupé"), "model_year": rng.pick(0, 2020)}
        ),
    }


def _make_payment(rng: _RandomValues, n: int) -> dict:
    return {
        "payment_id": n if n % 50 else 2**63 - 1 - n,
        "customer_id": rng.key(60),
        "policy_id": rng.key(200),
        "paid_at": rng.pick(rng.moment()),
        "amount": rng.amount(),
        "pay_method": rng.pick(
            "check", " CHECK ", "\tcheck", "Chèque", "", "  ", "unknown"
        ),
        "status": rng.status(),
        "bank_ref": rng.pick(f"P{rng.randrange(400)}"),
        "memo": rng.pick(*EDGE_CASE_TEXT),
        "loaded_at": rng.instant(),
    }


def _make_change(rng: _RandomValues, n: int, payments: list[dict]) -> dict:
    payment = rng.choice(
        [payments[1], rng.choice(payments[:90]), {"payment_id": -(n % 9)}]
    )
    change = {
        name: payment.get(name)
        for name in ("customer_id", "paid_at", "amount", "status")
    }
    updates = {"paid_at": rng.pick(rng.moment())}, {"amount": rng.amount()}, {}
    return {
        **change,
        **rng.choice([*updates, {"status": rng.status()}]),
        "change_id": n - 20,
        "payment_id": payment["payment_id"],
        "op": rng.pick("insert", "update", "update", "update", "delete", "UPDATE"),
        "changed_at": rng.instant(),
    }


def _make_bank_line(rng: _RandomValues, n: int) -> dict:
    invalid_timestamps = [
        "2024-01-15T24:00:00Z",
        "2024-01-15T23:59:60Z",
        "2023-02-29T00:00:00Z",
        "",
    ]
    invalid_amounts = ["50", "+50.00", "50.001", "12345678901.00", "５0.00", "50.00\n"]
    amounts = ["50.00"] * 5 + ["-0.00", "0050.00", "9999999999.99"]
    timestamp = f"{rng.instant():%Y-%m-%dT%H:%M:%SZ}"
    fields = [
        rng.choice([f"P{rng.randrange(420)}"] * 8 + ["", "p1"]),
        rng.choice(
            [timestamp] * 8 + [timestamp + "\n", rng.choice(invalid_timestamps)]
        ),
        rng.choice([*amounts, rng.choice(invalid_amounts)]),
        rng.choice(EDGE_CASE_TEXT[:-1]),
        "extra",
    ]
    line = "|".join(fields[: rng.choice([4] * 10 + [0, 3, 5])])
    return {"line_id": n, "file_name": f"settle_{n % 3}.txt", "raw_line": line}


def _make_claim(rng: _RandomValues, n: int) -> dict:
    return {
        "claim_id": n,
        "customer_id": rng.key(60) if n else 1,
        "policy_id": rng.key(200),
        "loss_at": rng.pick(rng.moment()),
        "reported_at": rng.pick(rng.moment()),
        "cause": rng.pick("crash", "glass"),
        "injured": rng.pick(True, False),
        "description": rng.pick(*EDGE_CASE_TEXT),
    }


def _make_status(rng: _RandomValues, n: int) -> dict:
    return {
        "status_id": n,
        "claim_id": rng.key(120),
        "status": rng.pick("open", "closed", "closed", "Closed", "reopened"),
        "changed_at": rng.pick(rng.moment()),
    }


def _make_transaction(rng: _RandomValues, n: int) -> dict:
    return {
        "txn_id": n,
        "claim_id": rng.key(120),
        "coverage_type_id": rng.key(4),
        "kind": rng.pick(
            "payment", "payment", "reserve", "reserve", "recovery", "Payment"
        ),
        "amount": rng.amount(),
        "booked_at": rng.pick(rng.moment()),
        "loaded_at": rng.instant(),
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all source tables. The only invariant is that rows sharing an ID are identical."""
    rng = _RandomValues(seed)
    payments = [_make_payment(rng, n) for n in range(900)]
    bank_lines = [_make_bank_line(rng, n) for n in range(300)]
    return {
        "report_requests": [_make_request(rng, n) for n in range(500)],
        "report_settings": [
            {
                "environment": "dev",
                "email": "dev@example.com",
                "email_list": rng.pick(None, []),
            },
            {
                "environment": "prod",
                "email_list": ["a@example.com", None, "a@example.com", ""],
            },
        ],
        "report_templates": [],
        "source_templates": [
            {"file_name": f"{report}_template.sql", "sql_text": text}
            for report, text in LEGACY_TEMPLATES.items()
        ],
        "coverage_types": [
            {
                "coverage_type_id": n,
                "typecode": code,
                "coverage_name": name,
                "retired": n == 1,
            }
            for n, (code, name) in enumerate(
                [
                    ("glass", " Glass "),
                    ("all", " Glass "),
                    ("unknown", None),
                    ("tow", "ヌモ"),
                ]
            )
        ],
        "policyholders": [
            {
                "customer_id": n,
                "customer_name": rng.pick(*EDGE_CASE_TEXT[:-1]),
                "merged_into_id": (
                    n + 1 if n < 25 else rng.pick(n, n - 1, rng.randrange(64))
                ),
            }
            for n in range(60)
        ],
        "policies": [_make_policy(rng, n) for n in range(200)],
        "payments": rng.with_copies(payments),
        "payment_changes": rng.with_copies(
            [_make_change(rng, n, payments) for n in range(400)]
        ),
        "bank_lines": bank_lines
        + [{**line, "line_id": -1 - n} for n, line in enumerate(bank_lines[:30])],
        "claims": [_make_claim(rng, n) for n in range(120)],
        "claim_statuses": rng.with_copies([_make_status(rng, n) for n in range(400)]),
        "claim_transactions": rng.with_copies(
            [_make_transaction(rng, n) for n in range(900)]
        ),
    }
