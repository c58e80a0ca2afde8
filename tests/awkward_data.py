"""A small synthetic archive covering the edge cases that the table contracts allow.

Timestamps fall on a coarse grid with one microsecond of jitter, so ties and exact boundaries are
common. Keys are skewed: one card, customer and device account for about half of the rows. Every
optional field is sometimes null, empty or differently cased.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import cardholder, entry, line, message, payment, update
from txwatch.schemas import WATCHLIST_ENTRY_SCHEMA

_NAN, _INFINITY = float("nan"), float("inf")
_CARDS = ["HOT"] * 8 + ["A1", "B2", "C3", "D4", "E5", "a1", "", "F 6"]
_CUSTOMERS = ["BIG"] * 6 + ["C1", "C2", "C3", "c1", "", "NOBODY"]
_DEVICES = ["SHARED"] * 5 + ["D1", "D2", "HOT", "", None]
_AMOUNTS = (
    [5.0] * 8 + [50.0] * 4 + [100.0, 100.01, 499.99, 500.0, 9000.0, 0.0, -7.5, None]
)
_EMAILS = [
    "a@mail.test",
    "b@mail.test",
    "c@mail.test",
    "d@mail.test",
    "e@mail.test",
    " ",
    None,
]
# Dates around the replay restarts, the reporting time and a daylight saving time transition.
_DAYS = [
    datetime(2025, 3, *day_hour)
    for day_hour in ((2, 6), (9, 6), (10, 6), (15, 23), (16, 23))
]
_FEED_DAYS = [datetime(2025, 3, 18, 23), datetime(2025, 3, 19, 2)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def generate_timestamp(days: list[datetime]) -> datetime:
        minutes = choice([0, 0, 2, 2, 4, 10, 12, 30, 60, 60, 62, 70, 120])
        return choice(days) + timedelta(
            minutes=minutes, microseconds=choice([0, 0, 0, 1, -1])
        )

    def generate_payment(days: list[datetime]) -> dict:
        time = generate_timestamp(days)
        with_offset = (time + timedelta(hours=5, minutes=30)).isoformat() + "+05:30"
        raw_timestamp = choice(
            [time.isoformat()] * 12
            + [with_offset, f" {time}Z ", None, "soon", "1970-01-01"]
        )
        return payment(
            transaction_id=choice(
                ["", f"T{rng.randrange(400)}", f"T{rng.randrange(400)}"]
            ),
            customer_id=choice(_CUSTOMERS),
            card_number=choice(_CARDS),
            merchant_id=choice(["M1", "M1", "M2", "m 2", ""]),
            merchant_name=choice(["Shop", "<b>Shop & Co</b>", "Ünï", None]),
            merchant_category=choice(["RETAIL", "retail", None]),
            amount=choice(_AMOUNTS * 2 + [_NAN, _INFINITY]),
            currency=choice(["EUR", "EUR", "EUR", "eur", None]),
            payment_channel=choice(["POS", "atm", "ONLINE", "MOBILE", "online", None]),
            device_id=choice(_DEVICES),
            city=choice(["Northtown", "", None]),
            country=choice(["DE", "DE", "de", "FR", None]),
            transaction_timestamp=raw_timestamp,
            is_international=choice([True, False, None]),
            status=choice(["APPROVED"] * 4 + ["DECLINED"] * 3 + ["approved", None]),
            kafka_partition=choice([0, 0, 1, 2]),
            kafka_timestamp=choice([time, time, generate_timestamp(days)]),
        )

    def generate_entry(days: list[datetime]) -> dict:
        return entry(
            choice(["hot", "HOT", "a1", "B2", "shared", "m2", "big", "f6", "", None]),
            choice([generate_timestamp(days)] * 5 + [None]),
            watch_type=choice(
                ["card", "Card ", "device", "MERCHANT", "customer", None]
            ),
            status=choice(["active", "ACTIVE", "inactive", "active ", None]),
            risk_level=choice(["high", "Low", None]),
            source_file=choice(["/a.json", "/b.json"]),
            ingestion_timestamp=generate_timestamp(days[1:]),
        )

    def generate_line() -> dict:
        fields = {
            k: v
            for k, v in generate_entry(_FEED_DAYS).items()
            if k in WATCHLIST_ENTRY_SCHEMA.names
        }
        schema_drift_cases = [
            {},
            {},
            {"city": ["x", 1]},
            {"Status": None},
            {"score": choice([1, 0.5])},
        ]
        text = json.dumps(fields | choice(schema_drift_cases))
        text = choice([text] * 6 + [text[:-5], f"[{text}]", f"{text} x", "", "  "])
        landed_at = generate_timestamp(_FEED_DAYS)
        return line(text, f"list {landed_at:%d+%H:%%}.json", landed_at)

    def generate_message() -> dict:
        value = choice(
            [generate_payment(_FEED_DAYS)] * 8
            + [duplicate_payment] * 3
            + [None, "", "[]", "{}", b"{\xff"]
        )
        return message(
            value,
            kafka_partition=choice([0, 0, 1]),
            kafka_timestamp=generate_timestamp(_FEED_DAYS),
        )

    def generate_customer() -> dict:
        return {
            "customer_id": choice(_CUSTOMERS[4:-1]),
            "limit": choice([50.0, 100.0, 100.0, 0.0, 4.0, None, _NAN]),
            "first_name": choice(["Robin", "<Sam>", None]),
            "last_name": choice(["Example", None]),
            "email": choice(_EMAILS),
            "risk_score": choice([-1, 69, 70, 70, 100, None]),
            "customer_segment": choice(["STANDARD", "PRIVATE", None]),
        }

    duplicate_payment = generate_payment(_FEED_DAYS)
    updates = [
        update(
            generate_timestamp(_DAYS),
            choice(["UPSERT"] * 4 + ["DELETE"]),
            **generate_customer(),
        )
        for _ in range(80)
    ]
    labels = [
        {
            "transaction_id": f"T{rng.randrange(60)}",
            "is_fraud": choice([True, False]),
            "decided_at": choice(_DAYS),
        }
        for _ in range(120)
    ]
    return {
        "card_payments": [generate_payment(_DAYS) for _ in range(900)],
        "card_messages": [generate_message() for _ in range(150)],
        "watchlist_entries": [generate_entry(_DAYS) for _ in range(50)],
        "watchlist_lines": [generate_line() for _ in range(40)],
        "cardholders": [
            cardholder(None),
            *(cardholder(**generate_customer()) for _ in range(14)),
        ],
        "cardholder_updates": updates + updates[:10],
        "fraud_labels": labels,
        "mailbox_faults": [
            {
                "email": email,
                "failing_attempts": attempts,
                "reply_text": choice(["550 no", None]),
            }
            for email, attempts in zip(_EMAILS, (2, None, 0, 3), strict=False)
        ],
    }
