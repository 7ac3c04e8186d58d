"""A synthetic loan book full of edge cases: hot keys, nulls, ties, duplicates, boundary values and corrupted text."""

import csv
import io
from datetime import date
from pathlib import Path
from random import Random

from loanloom.entities import BRANCHES, CUSTOMERS, ENTITIES, LOANS, Entity
from tests.samples import at_hour, update, write_exports

_MISSING_IDS = [None, "", "  ", "\t"]
_DATES = [
    "2021-12-31",
    "2022-01-01",
    "2022-06-30",
    "2023-07-01T08:00",
    "2024-02-29",
    "2024-09-30",
    "2024-12-31",
]
_DATES += [
    "2025-01-01",
    "2025-02-28",
    "2025-05-30",
    "2025-05-31",
    "2025-10-01",
    "2025-10-02",
    "2025-11-30",
]
_BAD_DATES = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    " 2024-01-01",
    "05/03/2024",
    "2024-3-5",
]
_BAD_NUMBERS = [None, "", " \t", "N/A", "1,200.00", "1e15", "٣", "true", "NaN", "1.5f"]
_MONEY = [
    "0",
    "-0.004",
    "-5",
    "0.01",
    "100",
    "100.005",
    " 2.5e3\t",
    "+.5",
    "1200",
    "50000",
    "9999999999.99",
]
_WORDS = [
    None,
    "",
    "self-EMPLOYED",
    " o'neil ",
    "ÉLAN  vital",
    "иван_2ND",
    "a\tb",
    "SELF-employed",
    "${x} \\ %",
]
_NAMES = [
    "ann lee",
    "ANN LEE",
    "anne lee",
    "ann le",
    "an le",
    "ánn lee",
    "ann  lee",
    "bo",
    "b",
    "c",
    "",
    None,
]

CHOICES = {
    "loan_id": [*(f"L{number}" for number in range(60)), *[" l1 "] * 30, *_MISSING_IDS],
    "customer_id": [
        *(f"C{number}" for number in range(30)),
        *["c1"] * 16,
        *_MISSING_IDS,
    ],
    "branch_id": ["B1", "b1 ", "B1", "B2", "B2", "B3", "B4", "B9", None, ""],
    "loan_product": [None, "", "mortgage", " MORTGAGE", "micro-business", "farmer's"],
    "disbursement_date": [*_DATES * 2, "2025-12-01", "0001-01-01", *_BAD_DATES],
    "maturity_date": [
        *_DATES,
        *["2025-12-01", "2026-03-31", "2099-12-31"] * 4,
        *_BAD_DATES,
    ],
    "loan_amount": [*_MONEY * 3, *_BAD_NUMBERS],
    "interest_rate": [
        *["12", "12.125", "13", "14.5"] * 6,
        "0",
        "-1",
        "999.99",
        "999.995",
        *_BAD_NUMBERS,
    ],
    "installment_amount": [*_MONEY * 3, *_BAD_NUMBERS],
    "outstanding_balance": [*_MONEY * 3, *_BAD_NUMBERS],
    "loan_status": [None, "", " closed ", 'said "no",\r\nthen\nleft', "🙂" * 200],
    "days_past_due": [
        None,
        "x",
        "-3",
        "0",
        "0",
        "0.99",
        "1",
        "29.99",
        "30",
        "59.99",
        "59.995",
        "60",
        "400",
        "10000",
    ],
    "amount_overdue": [*_MONEY, *_BAD_NUMBERS],
    "delinquency_start_date": [*_DATES[:3], *_BAD_DATES],
    "default_flag": [
        None,
        "0",
        "1",
        "1.0",
        "TRUE",
        "false",
        "0.5",
        "1.5",
        "-2.5",
        "3e9",
        "yes",
    ],
    "customer_name": _NAMES,
    "gender": [None, "male", " Female ", "M"],
    "dob": [
        "1900-01-01",
        "1980-05-05",
        "2004-02-29",
        "2007-05-30",
        "2030-01-01",
        *_BAD_DATES,
    ],
    "marital_status": _WORDS[:4],
    "employment_status": _WORDS,
    "income_bracket": [None, "Low", "LOW", " Low"],
    "region": _WORDS[:3],
    "credit_score": [None, "650", "650.5", "651.5", "-1", "0", "n/a", "2147483647"],
    "branch_name": _WORDS,
    "country": _WORDS[:3],
    "manager_name": _WORDS[:4],
    "opened_date": ["1999-01-01", "2024-09-30 09:00", *_BAD_DATES[:3]],
    "branch_type": _WORDS[:4],
    "filename": ["a.csv", "A.csv", "b c.csv"],
}
_EXTRACT_DATES = [
    date(2023, 7, 31),
    date(2024, 2, 29),
    date(2024, 3, 15),
    date(2024, 3, 31),
    date(2025, 5, 31),
]


def write_edge_case_book(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    extracts = [
        row | {"extract_date": rng.choice(_EXTRACT_DATES)}
        for row in _rows(rng, LOANS, 500)
    ]
    return write_exports(
        output_dir,
        raw_loans=_rows(rng, LOANS, 400),
        raw_customers=_rows(rng, CUSTOMERS, 60),
        raw_branches=_rows(rng, BRANCHES, 8),
        csv_files=_landing(rng),
        loan_extracts=[*extracts, {"loan_id": " ", "extract_date": date(2024, 1, 31)}],
        loan_updates=_generate_feed(rng, LOANS, 90),
        customer_updates=_generate_feed(rng, CUSTOMERS, 50),
        load_events=_generate_load_log(rng),
        loan_payments=_generate_ledger(rng),
    )


def _rows(rng: Random, entity: Entity, count: int) -> list[dict]:
    rows = [
        {
            column: rng.choice(CHOICES[column])
            for column in (*entity.columns, "filename")
        }
        for _ in range(count)
    ]
    return rows + rows[: count // 8]


def _generate_feed(rng: Random, entity: Entity, count: int) -> list[dict]:
    messages = [
        update(
            row,
            update_id,
            rng.choice([None, *range(0, 72, 6)]),
            received=rng.randrange(0, 96, 6),
        )
        for update_id, row in enumerate(_rows(rng, entity, count))
    ]
    return rng.sample(messages, len(messages)) + messages[: count // 4]


def _generate_load_log(rng: Random) -> list[dict]:
    events = [
        {
            "event_id": event_id,
            "load_id": rng.randrange(8),
            "table_name": rng.choice(
                ["loans", "customers", "location"] * 3 + ["Loans", None]
            ),
            "status": rng.choice(["completed"] * 4 + ["started", "failed", None]),
            "event_at": at_hour(rng.randrange(100)),
        }
        for event_id in range(90)
    ]
    return events + events[:10]


def _generate_ledger(rng: Random) -> list[dict]:
    entries = [
        {
            "payment_id": payment_id,
            "reverses_id": rng.randrange(700) if payment_id % 9 == 0 else None,
            "loan_id": rng.choice([*CHOICES["loan_id"], *["POOLED"] * 10]),
            "entry_type": rng.choice(
                ["repayment", " Repayment "] * 3
                + ["recovery", "WRITE_OFF", "reversal", None]
            ),
            "paid_on": rng.choice(
                [
                    *_DATES,
                    *map(str, _EXTRACT_DATES * 2),
                    "1900-01-01",
                    "2099-12-31",
                    *_BAD_DATES,
                ]
            ),
            "amount": rng.choice(CHOICES["loan_amount"]),
            "principal": rng.choice(CHOICES["loan_amount"]),
        }
        for payment_id in range(600)
    ]
    return entries + entries[:60]


def _landing(rng: Random) -> list[dict]:
    files = {
        f"{delivery}/{entity.folder}/{name}": _generate_drifted_csv(rng, entity)
        for delivery, entities in (
            ("d1", ENTITIES[:1]),
            ("d2", ENTITIES),
            ("d3", ENTITIES[:2]),
        )
        for entity in entities
        for name in ("plain.csv", "second (2).csv", "_hidden.csv", "odd [1]%20+#.csv")
    }
    sample_csv = files["d2/fact_db/plain.csv"]
    files |= dict.fromkeys(
        [
            "d3/fact_db/old/x.csv",
            "d3/fact_db/x.CSV",
            "d3/location/x.csv.tmp",
            "d4/x/y.csv",
        ],
        sample_csv,
    )
    files |= {
        "d3/fact_db/empty.csv": "",
        "d3/fact_db/blank.csv": "\r\n\n",
        "d3/customer/header.csv": "Customer ID",
    }
    return [
        {"path": path, "modified_at": at_hour(0), "content": content}
        for path, content in files.items()
    ]


def _generate_drifted_csv(rng: Random, entity: Entity) -> str:
    columns = rng.sample(entity.columns, len(entity.columns) - rng.randrange(2))
    format_header = rng.choice(
        [str, str.upper, lambda name: name.replace("_", " ").title()]
    )
    extra_columns = {
        "Seen At": ["2024-01-01", "2024-01-01 10:00:00"],
        "isOk": ["TRUE", ""],
        "#": ["7"],
        "filename": ["-1.5"],
    }
    extra_columns = dict(
        rng.sample(
            [*extra_columns.items(), (entity.key.title(), ["ignored"])],
            rng.choice([0, 3]),
        )
    )
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "", "\ufeff", "\r\n"]))

    def write_row(fields: list) -> None:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerow(fields)

    write_row([*map(format_header, columns), *extra_columns])
    for row in _rows(rng, entity, 10):
        fields = [
            *(row[column] for column in columns),
            *map(rng.choice, extra_columns.values()),
        ]
        write_row(rng.choice([fields] * 8 + [fields[:-1], [*fields, ""], []]))
    return buffer.getvalue()
