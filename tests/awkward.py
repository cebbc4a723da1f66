"""Generate a small dataset from a few edge-case values, so that ties, duplicates and boundary cases are common.

All names, contact details and malformed strings are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    catalogue,
    make_change,
    make_message,
    make_participant,
    stored_row,
    view,
    write_dataset,
)

TENANTS = ["db_practice_a"] * 4 + [
    "db_practice_old",
    "dbXpracticeY1",
    "DB_PRACTICE_A",
    "007",
    "å/b=c %",
    "",
]
CAMPAIGNS = [1, 1, 1, 2, 10, 0, -1, None, 2**62]
LINKS = [
    *["sms"] * 4,
    *(
        "SMS",
        "sms ",
        "vår",
        "va\u030ar",
        "var",
        None,
        "",
        " ",
        "TOTAL",
        "total",
        "SUBTOTAL",
        "TOTAL (2 links)",
    ),
    *(
        'tip,"a friend"',
        "two\r\nlines",
        "back\\slash\\",
        '""',
        "#1",
        "\ufffd",
        "\U0001f600",
        "x" * 1500,
    ),
]
IDS = [*range(1, 60), 0, -3, 2**63 - 1]

RECEIPTS = [
    *(
        None,
        None,
        "",
        "4",
        "null",
        '"text"',
        "someone@example.test",
        '[{"parts":2}]',
        "{}",
    ),
    *(
        '{"parts":2}',
        '{"parts":"3abc"}',
        '{"parts":" -1.5e1x"}',
        '{"parts":".5"}',
        '{"parts":"two"}',
        '{"parts":1E1}',
    ),
    *(
        '{"parts":null}',
        '{"parts":true}',
        '{"parts":[2]}',
        '{"Parts":2}',
        '{"sms":{"parts":4}}',
        '{"parts":""}',
    ),
    *(
        '{"parts":1,"parts":5}',
        '{"parts":1,"x":[],"parts":6}',
        '{"p\\u0061rts":"\\u0037"}',
        '\n{ "parts" : 8 }\t',
    ),
    *(
        '{"parts":2',
        '{"parts":2} x',
        '{"parts":2},1',
        '{"x":[],"parts":2}]',
        "{'parts':2}",
        '{"parts":2,}',
    ),
    *('{"parts":02}', '{"parts":NaN}', '{"note":"\\"parts\\":9"}', '{"parts":"1\n"}'),
]
PARTICIPANT_VALUES = {
    "telephone": [
        None,
        None,
        "",
        "n/a",
        "000",
        "070-1",
        "0701",
        "+46 701",
        *(f"07{n}" for n in range(20)),
    ],
    "name": [None, None, None, "", " Kim ", 'O"Neil, A\\', "two\nlines", "\r", "null"],
    "email": [
        None,
        None,
        None,
        "",
        "none",
        "A@x.test",
        " a@x.test ",
        "Å@x.test",
        *(f"{n}@x.test" for n in range(12)),
    ],
    "status": [
        *["PAID"] * 5,
        "paid",
        "PÁID",
        "PAID ",
        "ERROR",
        "déclined",
        "PENDING",
        "pending",
        "",
        " ",
        None,
    ],
    "custom_text4": [
        None,
        None,
        "ACTIVE",
        "ACTIVE",
        "áctive",
        " ACTIVE",
        "INACTIVE",
        "",
    ],
    "report_download_email": RECEIPTS,
    "sms_parts": [None, None, 0, 1, 3, -2, 2**31 - 1],
    "coupon_send": [None, 0, 1, 1, 2],
    "amount": [
        None,
        "0.00",
        "0.01",
        "2.01",
        "100.00",
        "100.00",
        "350.50",
        "-20.25",
        "9999999999999999.99",
    ],
    "time_spent": [None, 0, 1, 31, 60, 60, 90_000, -7, -200_000, 2**31 - 1],
    "points_scored": [
        None,
        "",
        " ",
        "0",
        "7",
        "007",
        " 7 ",
        "-3",
        "12",
        "7\n",
        "1e3",
        "9" * 18,
        "9" * 19,
        "\u0663",
    ],
}
PAYLOADS = [
    *(
        None,
        "",
        "[]",
        "7",
        "{}",
        '{"campaign_id":1',
        '{"created":"2025-02-01 10:00:00"} x',
        "{'created':1}",
    ),
    '{"created":{"a":1,"a":2}}',
    *(
        f'{{{members},"created":"2025-02-01 10:00:00"}}'
        for members in (
            *(
                '"campaign_id":"1"',
                '"campaign_id":1.0',
                '"campaign_id":1e2',
                '"campaign_id":true',
                '"view_r":7',
            ),
            *(
                '"participant_id":9223372036854775808',
                '"participant_id":-9223372036854775808',
                '"view_r":["a"]',
            ),
            *(
                '"campaign_id":"x","campaign_id":2',
                '"campaign_id":2,"campaign_id":null',
                '"Campaign_id":"x"',
            ),
            *(
                '"view_r":{"a":1,"a":2}',
                '"extra":{"a":1,"a":2}',
                '"view_r":" v\\u00e5r\\n"',
                '"unreadable":"x"',
            ),
        )
    ),
    *(
        json.dumps({"campaign_id": 1, "view_r": "late", "created": created})
        for created in (
            *(
                None,
                20250201,
                "2025-02-30 10:00:00",
                "2025-02-01 24:00:00",
                "2025-02-01 10:00:60",
                "2025-02-01",
            ),
            *(
                "2025-02-01T10:00:00",
                "2025-02-01 10:00:00.1234567",
                "2025-02-01 10:00:00\n",
                "0000-01-01 00:00:00",
            ),
            *(
                "2025-02-01 23:59:59.5",
                "2024-02-29 00:00:00.000001",
                "2025-02-01 11:30:00",
                "2025-02-01 11:29:59.9",
            ),
            "0202-02-01 10:00:00",
        )
    ),
]
DISPLAY_VALUES = {
    "money_received": [
        "250.50",
        "0",
        "-3.5",
        "1 250,00",
        "1.005",
        "1" * 17,
        "5.",
        " 5",
        "5\n",
        None,
    ],
    "avarage_payment": ["0", "87.63", "NaN", "0" * 40 + "1", None],
    "conversion_rate": ["12.50%", "0%", "NaN%", "12.50", "%", None],
    "answers_percentage": ["0.00%", "-1%", "1%%", None],
    "games_finished": ["03", "0", "-1", "9" * 19, "", None],
    "engagement_time": [
        "00:01:30.5",
        "125:00:00",
        "0s",
        "2m 5s",
        "00:60:00",
        "0:01:00",
        "9999999:00:00",
        None,
    ],
}

_DAYS = [
    *["2025-02-01"] * 6,
    "2025-01-31",
    "2025-01-26",
    "2025-01-05",
    "2025-02-02",
    "2025-02-08",
    "2025-02-09",
]
_SECONDS = [
    0,
    0,
    30,
    60,
    60.5,
    1860,
    3600,
    3660.5,
    7200,
    7200.000001,
    82_800,
    86_398.999999,
    86_399,
    86_399.5,
]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return datetime.fromisoformat(choice(_DAYS)) + timedelta(
            seconds=choice(_SECONDS)
        )

    def random_nullable_timestamp() -> datetime | None:
        return None if rng.random() < 0.07 else random_timestamp()

    def sample_columns(values_by_column: dict[str, list]) -> dict:
        return {name: choice(values) for name, values in values_by_column.items()}

    def random_view() -> dict:
        participant_id = choice([None, None, 1, 999, *rng.sample(IDS, 5)])
        return view(
            choice(CAMPAIGNS),
            choice(LINKS),
            participant_id,
            random_nullable_timestamp(),
            choice(TENANTS),
        )

    def random_change(change_id: int) -> dict:
        op = choice(["update", "update", "update", "insert", "delete", "DELETE"])
        event = make_change(
            change_id,
            choice([1, 1, 999, *IDS[:12]]),
            random_timestamp(),
            op,
            choice(TENANTS),
            created=random_nullable_timestamp(),
        )
        return event | sample_columns(PARTICIPANT_VALUES)

    def random_stored_row() -> dict:
        metrics = {
            name: choice([None, 0, 1, 1]) for name in ("views", "leads", "paid_leads")
        }
        metadata = dict(
            date=random_timestamp(),
            campaign_id=choice([0, 1, 2]),
            created=choice(["2025-02-02", "2025-02-03"]),
        )
        return stored_row(
            choice(TENANTS),
            choice(_DAYS),
            choice(LINKS) or "",
            **metadata,
            **metrics,
            **sample_columns(DISPLAY_VALUES),
        )

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    reload_times = [
        datetime(2025, 1, 31, 23, 57) + timedelta(seconds=30 * n + (n > 11) / 2)
        for n in range(24)
    ]
    steady_traffic_times = [
        datetime(2025, 1, 5, 9) + timedelta(days=n // 11) for n in range(11 * 16)
    ]
    payloads = PAYLOADS + [json.dumps(random_view(), default=str) for _ in range(80)]
    listed_tenants = [
        *dict.fromkeys(TENANTS),
        "db_practice_a",
        "db_practice_quiet",
        "db_practice_gone",
        "db_practice_a ",
    ]
    tenant_list_bodies = {
        "active": json.dumps(listed_tenants, indent=2),
        "empty": " [\n] ",
        "mixed": '["007", 7]',
        "hole": "[null]",
    }
    tenant_list_bodies |= {
        "comma": '["007",]',
        "object": "{}",
        "trailing": '["007"] x',
        "quotes": "['007']",
        "blank": "",
    }
    return write_dataset(
        folder,
        page_views=add_duplicates_and_shuffle(
            [random_view() for _ in range(900)]
            + [view(2, "sms", 5, created, "db_practice_a") for created in reload_times]
            + [
                view(3, "radio", None, created, "db_practice_a")
                for created in steady_traffic_times
            ]
        ),
        participants=[
            make_participant(
                participant_id,
                tenant,
                created=random_nullable_timestamp(),
                **sample_columns(PARTICIPANT_VALUES),
            )
            for tenant in [*dict.fromkeys(TENANTS), "db_practice_quiet"]
            for participant_id in IDS
        ],
        participant_changes=add_duplicates_and_shuffle(
            [random_change(change_id) for change_id in range(300)]
        ),
        view_messages=add_duplicates_and_shuffle(
            [
                make_message(n, payload, tenant=choice(TENANTS))
                for n, payload in enumerate(payloads)
            ]
        ),
        stored_reports=add_duplicates_and_shuffle(
            [random_stored_row() for _ in range(400)]
            + [stored_row("db_practice_quiet")]
        ),
        tenants=[
            dict(tenant=name, online=name != "dbXpracticeY1")
            for name in dict.fromkeys(listed_tenants[:-2])
        ],
        tenant_columns=[
            *catalogue("db_practice_a"),
            *catalogue("db_practice_quiet"),
            *catalogue("dbXpracticeY1"),
            *catalogue(
                "db_practice_old",
                without=("participant.telephone", "participant.time_spent"),
            ),
            *catalogue("DB_PRACTICE_A", without=("view.view_r",)),
            *catalogue("007", without=("dashboard_report", "participant.status")),
            *catalogue("", without=("participant.amount", "participant.sms_parts")),
        ],
        tenant_lists=[
            dict(list_name=name, body=body) for name, body in tenant_list_bodies.items()
        ],
    )
