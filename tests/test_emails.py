"""Verify rendered emails against expected values computed in Python from the alerts."""

import html
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.builders import cardholder, entry, payment
from tests.comparison import assert_same_rows, collect_records
from txwatch.plans import notifications


def shown(*values: str | None) -> str:
    text = ", ".join("N/A" if value is None else value for value in values)
    return html.escape(text).replace("&#x27;", "&#39;")


def format_expected_amount(amount: float | None, currency: str | None) -> str:
    value = (
        Decimal(str(amount))
        if amount is not None and math.isfinite(amount)
        else Decimal(0)
    )
    rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return f"{rounded} {'USD' if currency is None else currency}"


def parts(message: dict) -> tuple:
    """Return a message's data columns, then the recipient name and table cells from its body."""
    *columns, _, body = message.values()
    recipient_name = re.search("Hello (.*?),</p>", body)[1]
    return *columns, recipient_name, *re.findall("<td>(.*?)</td>", body, re.DOTALL)


def fraud_parts(alert: dict) -> tuple:
    card = alert["card_number"]
    timestamp = alert["transaction_timestamp"]
    masked = f"****{card[-4:]}"
    amount = format_expected_amount(alert["amount"], alert["currency"])

    def mask_card_number(column: str) -> str:
        return shown(alert[column].replace(card, masked) if card else alert[column])

    return (
        *(alert["alert_id"], alert["customer_email"], masked, amount),
        shown(alert["merchant_name"]),
        shown(alert["customer_name"] or "cardholder"),
        mask_card_number("alert_id"),
        *map(shown, (alert["alert_type"], alert["risk_level"], masked, amount)),
        *map(shown, (alert["merchant_name"], alert["merchant_category"])),
        shown(alert["transaction_city"], alert["transaction_country"]),
        *map(shown, (timestamp and f"{timestamp} UTC", alert["payment_channel"])),
        mask_card_number("watchlist_id"),
        *map(
            shown, (alert["watch_type"], alert["reason_description"], alert["action"])
        ),
        shown(alert["watchlist_city"], alert["watchlist_country"]),
    )


def high_value_parts(alert: dict) -> tuple:
    amounts = [
        format_expected_amount(alert[f"transaction_{n}"], alert["currency"])
        for n in ("amount", "limit")
    ]
    merchant_and_location = shown(alert["merchant_name"]), shown(
        alert["city"], alert["country"]
    )
    return (
        *(alert["alert_id"], alert["customer_email"], *amounts, *merchant_and_location),
        shown(alert["customer_name"] or "cardholder"),
        *map(shown, (alert["alert_id"], alert["transaction_id"], *amounts)),
        *merchant_and_location,
        shown(alert["transaction_timestamp"]),
    )


def test_fraud_messages(spark, awkward):
    messages = collect_records(
        notifications.render_fraud_messages(spark, awkward.folder)
    )
    alerts = collect_records(awkward.fraud_alerts(awkward.payments()))
    assert_same_rows(map(parts, messages), map(fraud_parts, alerts))


def test_high_value_messages(spark, awkward):
    messages = collect_records(
        notifications.render_high_value_messages(spark, awkward.folder)
    )
    alerts = collect_records(awkward.high_value_alerts(awkward.payments()))
    assert_same_rows(map(parts, messages), map(high_value_parts, alerts))


def test_messages_escape_html_and_mask_card_number(spark, tables):
    # Synthetic card number, with a synthetic HTML injection payload in every text field.
    card = "4000123412345678"
    payload = "<script>'%s\"</script>"
    fields = ["transaction_id", "merchant_name", "currency", "city", "payment_channel"]
    tables.add(
        "card_payments", payment(card_number=card, **dict.fromkeys(fields, payload))
    )
    tables.add("watchlist_entries", entry(card, reason_description=payload))
    tables.add("cardholders", cardholder(limit=1.0, first_name=payload))
    for job in (
        notifications.render_fraud_messages,
        notifications.render_high_value_messages,
    ):
        [message] = collect_records(job(spark, tables.folder))
        assert payload in message["subject"]
        assert "<script" not in message["body"] and "&amp;" not in message["body"]
        assert card not in message["body"] + message["subject"]
