"""Edge-case rows for every rule. All texts, chats and replies are synthetic test data."""

from __future__ import annotations

import hashlib
import math
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweir.sources.tables import SCHEMAS
from tests.builders import (
    make_ledger_entry,
    make_grid_page,
    make_message,
    make_text_page,
)

LARGE_ID = 1 << 40
DUPLICATE_TX_ID = hashlib.md5(
    b"2025-01-06 00:00:00|EPICERIE DU COIN|100.00"
).hexdigest()[:12]
ZERO_AMOUNT_TX_ID = hashlib.md5(b"2025-01-07 00:00:00|FERRY GRATUIT|0.00").hexdigest()[
    :12
]

LEDGER_ROWS = [
    # Duplicates with widely separated IDs, and amounts on and just outside the bounds of their 15% tolerance.
    make_ledger_entry(-1, "2025-01-06", "EPICERIE DU COIN", -100.0),
    make_ledger_entry(LARGE_ID, "2025-01-06", " EPICERIE DU\xa0|\tCOIN ", -100.0),
    *[
        make_ledger_entry(-2 - n, "2025-01-06", "MANDAT", -amount)
        for n, amount in enumerate([85.0, 84.99, 115.0, 115.01, 50.0])
    ],
    make_ledger_entry(LARGE_ID + 1, "2025-01-06", "mandat devises", -50.0),
    make_ledger_entry(-10, "2025-01-07", "FERRY GRATUIT", 0.0),
    # Exactly 7 and 30 days after the duplicates; half-euro amounts; accented characters; a trailing newline.
    make_ledger_entry(-11, "2025-01-13", "crêperie 旅館 🙂" * 9, -2.5),
    make_ledger_entry(
        -12, "2025-02-05", "CREPERIE CB**12 ABCDEF É12345 123456_ 12", -3.5
    ),
    make_ledger_entry(-13, "2025-02-05", "REMISE CHQ\n", 0.5),
    make_ledger_entry(-14, "2025-02-06", " | ", -0.4),
    make_ledger_entry(-15, "2025-02-06", "Recapitulatif", -1.0),
    make_ledger_entry(-16, "2025-02-06", "RÉCAPITULATIF", -1.0),
    make_ledger_entry(
        -17, "2025-02-07", "ON THE WRONG SIDE", -9.0, debit=None, credit=9.0
    ),
    make_ledger_entry(
        -18, "2025-02-07", "BOTH SIDES", 1.0, debit=2.0, credit=3.0, tx_type="BOTH"
    ),
    # The earliest and latest valid dates, and invalid rows.
    make_ledger_entry(
        -20,
        "2020-01-01",
        "LOYER",
        -10.0,
        loaded_at=datetime(2020, 12, 31, 23, 30, tzinfo=timezone.utc),
    ),
    make_ledger_entry(-21, "2028-01-01", "PRLV FIBRE", -15.0),
    make_ledger_entry(
        -22,
        "2028-01-02",
        "\xa0\t",
        -1.0,
        amount=math.nan,
        tx_type="debit",
        account_id=2,
    ),
    make_ledger_entry(
        -23, None, None, -1.0, amount=-math.inf, tx_type=None, account_id=2
    ),
    # An account with a single credit, and one whose metrics fall exactly on scoring thresholds.
    make_ledger_entry(-24, "2025-03-01", "VIREMENT XRAVU", 50.0, account_id=3),
    *[
        make_ledger_entry(
            -30 - n, f"2025-0{n}-01", "VIREMENT XRAVU", 400.0 + 300 * n, account_id=4
        )
        for n in (1, 2, 3)
    ],
    *[
        make_ledger_entry(
            -40 - n, f"2025-0{n}-02", "RETRAIT", -300.0 - 300 * n, account_id=4
        )
        for n in (1, 2, 3)
    ],
]

TEXT_PAGE = [
    "DETAIL DES OPERATIONS",
    "orphan note",
    "\xa003/01 CARTE 02/01 03/01 - 1 200,50 €",
    None,
    "after a blank line",
    "04/01 RECU 04/01 04/01 12,00",
    "virement told by the second line",
    "solde au 04/01",
    "not attached",
    "05/01 UNREADABLE 05/01 05/01 1\xa0200,00",
    "29/02 NO SUCH DAY 30/02 00/13 + 0,00",
    "06/01 LAST ON THE PAGE 06/01 06/01 7,00",
]
SAVINGS_PAGE = [
    "01/09 VIR 1234567 01/09 01/09 - 1 700,00 €",
    "x" * 59,
    "31/08 Interets acquis 31/08 31/08 3,2",
    "01/03 SOLDE REPORTE 01/03 01/03 5,00",
    "02/03 VIR 02/03 02/03 1,2,3",
    "03/03 VIR 03/03 03/03 -0,00",
    "x" * 60,
    "04/03 NOTE ON A FAR PAGE 04/03 04/03 8,00",
]
STATEMENT_LINES = [
    *make_text_page("releve_920250131-1.pdf", 1, TEXT_PAGE) * 2,
    *make_text_page("releve_920250131-1.pdf", 2, ["does not continue across pages"]),
    *make_text_page("cover.pdf", 2, TEXT_PAGE),
    *make_text_page("livret_20250831-1.pdf", 1, SAVINGS_PAGE, "savings"),
    *make_text_page(
        "livret_20250831-1.pdf", 5000, ["first line of a far page"], "savings"
    ),
    *make_text_page("livret_120250831-1.pdf", 1, SAVINGS_PAGE, "savings"),
]
PACKED_TEXTS = "A\nSOLDE AU\n01/02/2022\nB\n\nC\nD"
GRID_ROWS = [
    None,
    ["01/02", "too short", "01/02"],
    [
        "01/02\n02/02\n03/02",
        PACKED_TEXTS,
        "31/02",
        None,
        "1,00\n0,00",
        "2,50\n\xa0\n1\xa0000,00",
    ],
    ["04/02\n05/02", "only one text", "", ""],
]

FIGURES = {
    "dscr": 0.0,
    "savings_rate": 0.2,
    "avg_3m_income": 1800.0,
    "avg_3m_spend": None,
    "credit_score": 60.0,
}
REPORTS = [
    "a: 1\nb:2:3\n a :last\n: no key\n## 1.\n## 2. X ## Y\r\nSavings rate 23, CREDIT SCORE 9 or 69.5\n\n## 2. X ## Y",
    "Avg 55 income 1,800 or income 🙂 2100\nincome 1800, dscr 12",
    "credit score" + "🙂" * 118 + "751",
    None,
]
REPLIES = [
    '{ "Suspicion" : "high",\n"action": "review", "reason": "3 times"}',
    '{"suspicion": "LOW", "action": "ÉCARTER", "reason": "2 times"}',
    '{"suspicion": "LOW", "action": "MONITOR", "reason": "no number"}',
    '{"name": "lookup", "arguments": {"level": "HIGH"}}',
    "\xa0highly flagrant " + "é" * 200,
    None,
]
LOOKUPS = [
    {"figure_name": "Épargne (a.b)", "figure_value": 1000.0},
    {"figure_name": None, "figure_value": 50.0},
    {"figure_name": "net", "figure_value": None},
]
MESSAGES = [
    *[
        make_message(
            -9,
            "user",
            "Show my SCORE, is anything odd at the epicerie?",
            monthly_cost=0.0,
        )
    ]
    * 2,
    make_message(
        -8,
        "assistant",
        "ÉPARGNE (A.B): 3 mois, 1,200 ou 60",
        tools_used=["x"],
        tool_figures=LOOKUPS,
    ),
    make_message(-7, "assistant", None),
    make_message(-6, "user", "\xa0", monthly_cost=10.0),
    *[make_message(-5 + n, "assistant", f"line {n}") for n in range(4)],
    make_message(LARGE_ID, "user", "l'en-cours à venir ?"),
    make_message(
        -20, "user", "Can I afford it?", chat_id=-2, account_id=99, monthly_cost=5.0
    ),
]

EDGE_CASE_ROWS = {
    "bank_transactions": LEDGER_ROWS,
    "statement_lines": STATEMENT_LINES,
    "statement_grids": [
        *make_grid_page("old.pdf", 1, GRID_ROWS) * 2,
        *make_grid_page("releve_920250131-1.pdf", 1, GRID_ROWS),
    ],
    "savings_movements": [
        {
            "movement_id": movement_id,
            "account_id": account_id,
            "movement_date": movement_date,
            "amount": amount,
        }
        | {
            "description": "VIR",
            "short_label": "VIR",
            "tx_type": "CREDIT" if amount > 0 else "DEBIT",
        }
        for movement_id, account_id, movement_date, amount in [
            (LARGE_ID, 1, date(2024, 10, 1), 100.0),
            (-1, 1, date(2024, 10, 1), -500.0),
            (-2, 1, date(2024, 11, 1), 100.01),
            (-3, 5, date(2024, 8, 1), 0.0),
        ]
    ],
    "anomaly_labels": [
        {
            "label_no": -n,
            "account_id": 1,
            "tx_id": tx_id,
            "is_anomaly": label,
            "your_note": ' "a",\r\n\\b\n',
        }
        for n, (tx_id, label) in enumerate(
            [
                (DUPLICATE_TX_ID, "?"),
                (DUPLICATE_TX_ID, "0"),
                (DUPLICATE_TX_ID, "1"),
                (ZERO_AMOUNT_TX_ID, None),
            ],
            1,
        )
    ],
    "category_corrections": [
        {
            "correction_no": -n,
            "account_id": account_id,
            "tx_id": DUPLICATE_TX_ID,
            "correct_category": category,
        }
        for n, (account_id, category) in enumerate(
            [(1, "\xa0"), (1, "\tÉté "), (1, "RENT"), (6, None)], 1
        )
    ],
    "manual_labels": [
        {
            "sheet_row": -n,
            "account_id": 1,
            "description": "MANDAT",
            "category": category,
        }
        for n, category in enumerate(["GROCERIES", "TRANSFER", " TRANSFER"], 1)
    ],
    "loan_requests": [
        {"request_id": -1, "account_id": 1},
        {
            "request_id": -2,
            "account_id": 4,
            "annual_rate_pct": 0.0,
            "property_price": 1000.0,
            "deposit": 100.0,
        },
        {"request_id": -3, "account_id": 99, "annual_rate_pct": -1.0, "term_years": 10},
        {"request_id": -4, "account_id": 99, "property_price": 0.0, "deposit": 5.0},
    ],
    "advisor_messages": MESSAGES,
    "loan_reports": [
        {
            "report_id": -n,
            "account_id": 1,
            "given_figures": FIGURES,
            "report_text": text,
        }
        for n, text in enumerate(REPORTS, 1)
    ],
    "verdict_replies": [
        {
            "reply_id": -n,
            "account_id": 1,
            "tx_id": DUPLICATE_TX_ID,
            "amount_eur": 2.5,
            "reply_text": text,
        }
        for n, text in enumerate(REPLIES, 1)
    ],
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables to ``target_dir``, appending each table's edge-case rows."""
    for name in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            EDGE_CASE_ROWS.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )
