"""Synthetic input tables covering the edge cases that the schemas allow.

The data has nulls and inconsistent spellings in every column, duplicate rows and keys, tied timestamps and malformed
text. It is also skewed: one ticket, one customer and one object key each account for a third of their table.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow.parquet as pq

from tests import builders
from ticketmill.operators.skew import HOT_KEY_ROWS_CONF
from ticketmill.schema import (
    MESSAGE_SCHEMA,
    TICKET_COLUMNS,
    TICKET_SCHEMA,
    UPDATE_SCHEMA,
    UPLOAD_SCHEMA,
)

# Force small inputs through the large-table code paths: disable auto-broadcast and lower the hot key threshold.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_CONF: "15",
}

_EDGE_CASE_HOURS = [0.0, -3.0, math.nan, math.inf, -math.inf, 1e-6, 1e12]
_EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\",
    "#x",
    "🙂",
]
_SENTIMENTS = [
    "very_negative",
    "Very Negative",
    "NEGATIVE",
    "neutral",
    "positive",
    "VERY_POSITIVE",
    " positive",
]
_CHOICES = {
    "priority": ["low", "LOW", "high", " high", None],
    "status": [
        "resolved",
        "RESOLVED",
        "resolved",
        "open",
        "in_progress",
        " resolved",
        "",
        None,
    ],
    "channel": ["chat", "téléphone", "web form", None],
    "customer_segment": ["individual", "small_business", "small business", None],
    "sla_plan": [
        "standard",
        "Gold",
        "gold",
        "PLATINUM",
        "platinum",
        "gold ",
        "trial",
        None,
    ],
    "region": [
        "eu",
        "EU",
        "eu",
        " eu",
        "NA",
        "n/a",
        "",
        " ",
        "007",
        "a=b%20",
        "océanie",
        "日本",
        "..",
        "null",
        None,
    ],
    "product_area": ["billing", "billing", "BILLING", "mobile  app", None],
    "issue_type": ["defect", "how_to", "data loss", None],
    "platform": ["iOS", "web", None],
    "resolution_time_hours": [
        None,
        None,
        None,
        *_EDGE_CASE_HOURS,
        4.0,
        8.0,
        24.0,
        48.0,
        72.0,
    ],
    "reopened": [0, 0, 1, 7, None],
    "resolution_summary": [None, "Pending", *_EDGE_CASE_TEXTS],
    "csat_score": [None, 1, 2, 3, 4, 5, 0, -1, 6, 2**31 - 1],
    "customer_sentiment": [*_SENTIMENTS, None],
    "agent_first_reply": [
        "Reply in 4 hours",
        "reply  in\t48 HOURS ",
        " \r\n",
        "",
        "Merci",
        "\N{NO-BREAK SPACE}",
        None,
    ],
    "extra_col": [0, 1, None],
}
_EDGE_CASE_TIMESTAMPS = [
    None,
    "unknown",
    "2024-02-30T00:00:00",
    "2024-03-01 10:00:00",
    "2024-03-01t10:00:00",
    "2024-03-01T24:00:00",
    "2024-03-01T10:00:00\n",
    "0001-01-01T00:00:00",
    "1969-12-31T23:59:59",
    "2025-06-30T16:00:00",
    "2052-01-01T00:00:00",
    "9999-06-01T00:00:00",
]
_WORDS = "invoice Login café СБОЙ 遅い crash refund slow page".split()
_OBJECT_KEYS = [
    "raw/a.csv",
    "raw/a.csv/b.csv",
    "raw/_hidden/.x",
    "raw/é 100%+[1].gz",
    "raw//double",
    "raw/../up.csv",
    "raw/",
    f"raw/{'long' * 80}.csv",
    "raw/%zz",
    "raw2/c.csv",
    "RAW/d.csv",
    "processed/raw/e.csv",
    "processed",
    "",
]
_EDGE_CASE_PAYLOADS = [
    "",
    "ping",
    "null",
    "[]",
    '{"Records": [{"s3": {"buck',
    '{"Records": []} trailing',
    '{"Records": {}}',
    '{"Records": null}',
    '{"records": [{}]}',
    '{"Records": [null, 1, {}, {"s3": {"object": {"key": "raw/a.csv"}}}]}',
    '{"Records": [{"s3": {"bucket": {"name": "store"}, "object": {"key": "raw/%zz"}}}]}',
]


def _random_ticket(rng: random.Random, num_ids: int) -> dict:
    row = {name: rng.choice(choices) for name, choices in _CHOICES.items()}
    if rng.random() < 0.5:
        row["resolution_time_hours"] = round(rng.expovariate(1 / 30), 1)
    created_at = datetime(2024, 11, 20) + timedelta(
        hours=rng.choice([0, 12, 24]) * rng.randrange(70)
    )
    ticket_refs = (
        f"#T{rng.randrange(num_ids + 20)}"
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2]))
    )
    text = " ".join([*rng.sample(_WORDS, rng.randrange(5)), *ticket_refs])
    return row | {
        "ticket_id": rng.choices(
            ["T7", None, f"T{rng.randrange(num_ids)}"], [33, 3, 64]
        )[0],
        "customer_id": rng.choices(
            ["C0", None, "", f"C{rng.randrange(60)}"], [33, 3, 2, 62]
        )[0],
        "created_at": (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.15
            else created_at.isoformat()
        ),
        "initial_message": None if rng.random() < 0.05 else text,
    }


def _random_csv_content(rng: random.Random) -> str:
    base_columns = list(TICKET_COLUMNS)
    upper_columns = [name.upper() for name in base_columns]
    extended_columns = [*base_columns, "a.b c", "region", ""]
    columns = rng.choice(
        [
            base_columns,
            base_columns[::-1],
            upper_columns,
            extended_columns,
            base_columns[1:-3],
            base_columns[3:],
        ]
    )
    dates = ["2024-01-31", "2024-01-31 10:00:00.5Z"]
    rows = [
        _random_ticket(rng, 50) | {"a.b c": rng.choice(dates)}
        for _ in range(rng.randrange(6))
    ]
    for row in rows[:1]:
        row["csat_score"] = rng.choice(["4.0", "+4", " 4", "3000000000"])
        row["reopened"] = rng.choice(["TRUE", "1"])
    text = builders.csv_text(
        *rows, columns=columns, line_end=rng.choice(["\n", "\r\n", "\n\n"])
    )
    suffix = rng.choice(
        ["", "", "T9,short", '""\n', "x," * 30, builders.csv_text(columns=columns)]
    )
    return rng.choice(["", "", "\N{BYTE ORDER MARK}", "\r\n"]) + text + suffix


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    tickets = [_random_ticket(rng, 600) for _ in range(700)]
    delays = [-0.0001, 0, 1, 1.0001, 50]
    updates = [
        builders.version(
            i, hour=rng.randrange(40) / 4, delay_hours=rng.choice(delays), **row
        )
        for i, row in enumerate(
            [*(_random_ticket(rng, 700) for _ in range(300)), *tickets[:40]]
        )
    ]
    contents = [
        "",
        "\n",
        "a plain note",
        "a;b\n1;2\n",
        *(_random_csv_content(rng) for _ in range(30)),
    ]
    keys = [
        *_OBJECT_KEYS,
        *["raw/again.csv"] * 25,
        *(f"raw/2025/{i}.csv" for i in range(30)),
    ]
    uploads = [
        builders.upload(900 - i, key, rng.choice(contents), rng.randrange(30) * 900)
        for i, key in enumerate(keys)
    ]
    notifications = [
        (
            builders.make_s3_notification(
                quote_plus(row["object_key"], "/"),
                "raw/lost.csv",
                sequencer=rng.choice("AB"),
            ),
            (row["uploaded_at"] - builders.START).total_seconds()
            + rng.choice([-1, 0, 5, 900, 900.5]),
        )
        for row in [*uploads[: len(_OBJECT_KEYS)], *rng.choices(uploads, k=60)]
    ]
    payloads = [
        *notifications,
        *((payload, 0) for payload in _EDGE_CASE_PAYLOADS),
        (json.dumps(notifications[0][0]), 0),
    ]
    tables = {
        "tickets": ([*tickets, *tickets[:60]], TICKET_SCHEMA),
        "ticket_updates": ([*updates, *updates[:30]], UPDATE_SCHEMA),
        "upload_files": (uploads, UPLOAD_SCHEMA),
        "upload_events": (
            [builders.make_message(i, *payload) for i, payload in enumerate(payloads)],
            MESSAGE_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            builders.arrow_table(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
