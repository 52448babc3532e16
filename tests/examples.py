"""Handwritten ledger test data with known expected results."""

import json
from datetime import datetime

# One month of purchases as (name, price, times), with a known best model for a budget of 500.
ONE_MONTH_EXPENSES = (
    ("Almuerzo", 18, "12:35 12:50 13:10 12:45 13:00"),
    ("Cena", 20, "20:15 20:40 21:05 20:30"),
    ("Transporte", 3, "07:20 18:10 07:25 18:20 07:15 18:30 07:35 18:05"),
    ("Cafe", 5, "10:15 10:30 16:20 10:10 16:30 11:00"),
    ("Snack", 5, "16:45 17:10 16:55"),
    ("Dulces", 4, "15:30 15:45"),
    ("Refresco", 7, "16:20 16:10"),
    ("Agua", 1, "09:40 09:30"),
    ("Taxi", 35, "22:00"),
    ("Cine", 30, "19:30"),
)


def make_expense(
    name="tea", amount=2, date="2025-03-01", time="10:00", frequency=None, **overrides
) -> dict:
    """Build a raw ledger row, for account 1 by default."""
    fields = {
        "expense_name": name,
        "amount": amount,
        "txn_date": date,
        "txn_time": time,
    }
    fields["frequency"] = frequency
    raw_fields = {
        column: None if value is None else str(value)
        for column, value in fields.items()
    }
    return {"account_id": 1, **raw_fields, **overrides}


def numbered(rows, id_column: str = "line_id") -> list[dict]:
    """Add a sequential `id_column` to the rows, starting at 1."""
    return [{id_column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def make_month_of_expenses() -> list[dict]:
    """Expand `ONE_MONTH_EXPENSES` into raw ledger rows."""
    return numbered(
        make_expense(name, price, "2026-05-04", time)
        for name, price, times in ONE_MONTH_EXPENSES
        for time in times.split()
    )


def submission(submission_id: int, day: int = 1, **fields) -> dict:
    """Build an expense for account 1, submitted and received on the given day of March 2025."""
    sent_at = datetime(2025, 3, day, 12)
    return make_expense(
        submission_id=submission_id, submitted_at=sent_at, received_at=sent_at, **fields
    )


def make_request(request_id: int, day: int = 1, **fields) -> dict:
    """Build an expense scoring request for account 1."""
    sent_at = datetime(2025, 3, day, 12)
    return make_expense(
        request_id=request_id, requested_at=sent_at, received_at=sent_at, **fields
    )


def command(
    command_id: int, kind: str, day: int = 1, account_id: int = 1, budget=None
) -> tuple:
    """Build a command row for an account."""
    sent_at = datetime(2025, 3, day, 12)
    return command_id, account_id, sent_at, sent_at, kind, budget


def make_saved_model(
    account_id: int, features, centroids, labels=(), **extra_fields
) -> tuple:
    """Build a saved model row as (account ID, model JSON)."""
    model = {"features": features, "centroids": centroids, **extra_fields}
    return account_id, json.dumps(
        {**model, "cluster_categories": dict(enumerate(labels))}
    )
