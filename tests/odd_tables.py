"""Edge-case input tables, skewed so that one account holds a third of the rows.

All invalid values, malformed files and corrupt models are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from pennytrail.schema import FEATURES
from tests.examples import make_saved_model

NAMES = [
    "tea",
    "tea",
    " tea\n",
    "Tea",
    "bus",
    "é",
    "é",
    "🧾",
    "\uffee",
    'a,"b"\r\n\\',
    "NA",
    "",
    None,
]
NUMBERS = [
    "2",
    "2",
    "3.5",
    "12",
    "25",
    "25.",
    "40",
    "+1e3",
    "-2.5",
    "0",
    " 7 ",
    "1e-3",
    "NaN",
    "",
    None,
]
DATES = [
    "2025-02-28",
    "2025-2-3",
    "2025-03-01",
    "2025-03-09",
    "0001-01-01",
    "9999-12-31",
]
DATES += ["1582-10-10", "2025-02-30", " 2025-03-01", "", None]
TIMES = ["08:15", "8:5", "12:00", "23:59", " 09:50", "37", "-1.5", "24:00", "", None]
COMMANDS = [
    "reset",
    "load_starter",
    "set_budget",
    "set_budget",
    "train",
    "Reset",
    " reset",
    None,
]

FILES = [
    "id,nombre,monto,fecha,hora,frecuencia\n1,tea,2,2025-03-01,8:5,9\n1,tea,2,2025-03-01,8:5,9",
    '\ufeffhora,Monto,nombre,Frecuencia\r\n\r\n37,"1e2","a\r\nb",NA\r\n,,,\r\n1,2,3,4,5\r\n',
    'nombre,horaDecimal,hora,monto,frecuencia\ntea,7:30,9:00,2,1\ntea\n"cut,',
    "nombre\n",
    "",
    None,
]

MODELS = [
    make_saved_model(
        0,
        list(FEATURES),
        [[k * 5, 12, k, k * 20, k] for k in range(7)],
        ["primary"],
        budget=90,
    ),
    make_saved_model(
        1, ["frequency", "amount", "frequency"], [[1, 2, 3], [3, 25, 1]], ["MICRO", ""]
    ),
    make_saved_model(2, ["hour_decimal"], [[12], [12], [1e9]], trained=False),
    make_saved_model(3, ["amount"], [[1]], budget="500"),
    make_saved_model(4, ["amount", "weekday"], [[1, 2]]),
    make_saved_model(5, ["amount"], [[1], []]),
    make_saved_model(6, [], [[]]),
    (7, '{"centroids": [[1'),
    (8, None),
    make_saved_model(99, ["amount"], [[1], [2]]),
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(8)
    choice = rng.choice

    def random_account_id() -> int:
        return 0 if rng.random() < 1 / 3 else int(rng.expovariate(0.15)) + 1

    def random_fields() -> tuple:
        return choice(NAMES), choice(NUMBERS), choice(DATES), choice(TIMES)

    def random_timestamp() -> datetime:
        return datetime(2025, 3, 31, 23, 59, 59) + timedelta(seconds=rng.randrange(4))

    def make_ledger(n_rows: int) -> list[tuple]:
        return [
            (i, random_account_id(), choice(NUMBERS), *random_fields(), choice(NUMBERS))
            for i in range(n_rows)
        ]

    def make_messages(n_unique: int, make_payload) -> list[tuple]:
        rows = [
            (
                i,
                random_account_id(),
                random_timestamp(),
                random_timestamp(),
                *make_payload(),
            )
            for i in range(n_unique)
        ]
        return rows + rows[::5]

    return {
        "accounts": [(i, choice([*NUMBERS, "100", "900"])) for i in range(0, 40, 2)],
        "history_expenses": make_ledger(600),
        "current_expenses": make_ledger(300),
        "starter_expenses": [(row[0], *row[2:]) for row in make_ledger(12)],
        "expense_submissions": make_messages(400, random_fields),
        "score_requests": make_messages(
            300, lambda: (*random_fields(), choice(NUMBERS), choice(NUMBERS))
        ),
        "account_commands": make_messages(
            40, lambda: (choice(COMMANDS), choice(NUMBERS))
        ),
        "saved_models": MODELS,
        "ledger_files": [
            (i, random_account_id(), random_timestamp(), choice(FILES))
            for i in range(40)
        ],
    }
