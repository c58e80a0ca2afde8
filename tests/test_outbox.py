"""Once-per-alert email delivery across failures and restarts. No real email is sent."""

import smtplib
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tests.builders import at, cardholder, entry, payment
from tests.comparison import rows
from tests.costs import measured
from txwatch.plans import alerting, notifications
from txwatch.streaming import progress
from txwatch.streaming.outbox import FRAUD_MAIL, HIGH_VALUE_MAIL, Outbox
from txwatch.streaming.transports import DryRun, Smtp


@dataclass
class RecordingTransport:
    """Fake transport that records send attempts and rejects emails to the customer FULL."""

    handed: list[tuple] = field(default_factory=list)
    is_down: bool = False
    fails_after: int | None = None

    def send(self, messages: DataFrame) -> DataFrame:
        if self.is_down:
            raise ConnectionError("the relay is down")
        self.handed += rows(messages, "alert_id", "attempt")
        if self.fails_after and len(self.handed) >= self.fails_after:
            raise ConnectionError("the relay went down")
        is_full = col("recipient").startswith("FULL")
        return messages.withColumns(
            {"accepted": ~is_full, "reply": when(is_full, "552 full")}
        )


def over_limit(name: str, customer: str = "C1") -> dict:
    return payment(transaction_id=name, customer_id=customer, amount=500.0)


@pytest.fixture(autouse=True)
def customers(tables):
    tables.add(
        "cardholders", cardholder(), cardholder("FULL"), cardholder("BLANK", email="  ")
    )


def test_no_alert_id_is_sent_twice(spark, tables, warehouse):
    transport = RecordingTransport()
    for transaction_ids in (["a", "a"], ["a", "b"], []):
        tables.add("card_payments", *map(over_limit, transaction_ids))
        notifications.high_value_notification_sink(
            spark, tables.folder, warehouse.root, transport
        )
    outbox = Outbox(warehouse, HIGH_VALUE_MAIL, transport)
    outbox.deliver(warehouse.read(HIGH_VALUE_MAIL.alerts), batch_id=1)
    assert transport.handed == [("ALERT-a", 1), ("ALERT-b", 1)]
    assert rows(outbox.first_outcomes(), "status") == [("SENT",), ("SENT",)]


def test_sink_shares_alerts_table_with_alert_job(spark, tables, warehouse):
    tables.add(
        "card_payments",
        *(payment(transaction_id=card, card_number=card) for card in "AB"),
    )
    tables.add("watchlist_entries", entry("A"))
    alerting.fraud_alerts(spark, tables.folder, warehouse.root)
    tables.add("watchlist_entries", entry("B"))
    sent = notifications.fraud_notification_sink(spark, tables.folder, warehouse.root)
    expected = [("FRAUD-A-A",), ("FRAUD-B-B",)]
    assert (
        rows(sent, "alert_id")
        == rows(warehouse.read(FRAUD_MAIL.alerts), "alert_id")
        == expected
    )


def test_restart_recovers_from_failure_before_send(spark, tables, warehouse):
    def run_sink(transport: RecordingTransport) -> DataFrame:
        job = notifications.high_value_notification_sink
        return job(spark, tables.folder, warehouse.root, transport)

    tables.add("card_payments", over_limit("a"))
    with pytest.raises(StreamingQueryException, match="the relay is down"):
        run_sink(RecordingTransport(is_down=True))
    assert rows(run_sink(RecordingTransport()), "alert_id", "status") == [
        ("ALERT-a", "SENT")
    ]
    assert warehouse.read(HIGH_VALUE_MAIL.messages).count() == 1


def test_retries_only_rejected_emails_before_dead_lettering(tables, warehouse):
    tables.add(
        "card_payments",
        over_limit("a"),
        over_limit("b", "FULL"),
        over_limit("c", "BLANK"),
    )
    transport = RecordingTransport()
    for _ in range(2):
        outbox = Outbox(warehouse, HIGH_VALUE_MAIL, transport)
        outbox.deliver(tables.high_value_alerts(tables.payments()), batch_id=0)
        outbox.retry(max_attempts=3)
    assert transport.handed == [
        ("ALERT-a", 1),
        ("ALERT-b", 1),
        ("ALERT-b", 2),
        ("ALERT-b", 3),
    ]
    assert rows(outbox.tally()) == [("high_value", 0, 3, 1, 2)]
    assert rows(
        warehouse.read(HIGH_VALUE_MAIL.dead_letters), "alert_id", "failure", "reply"
    ) == [
        ("ALERT-b", "REFUSED", "552 full"),
        ("ALERT-c", "NO_RECIPIENT", None),
    ]


def test_retries_with_exponential_backoff_before_dead_lettering(tables, warehouse):
    tables.add("card_payments", over_limit("a", "FULL"))
    outbox = Outbox(
        warehouse,
        HIGH_VALUE_MAIL,
        transport := RecordingTransport(),
        retry_after=timedelta(hours=1),
    )
    outbox.deliver(tables.high_value_alerts(tables.payments()), batch_id=0)
    for minutes, attempts, dead_letters in [(50, 1, 0), (70, 2, 0), (130, 3, 1)]:
        outbox.retry(
            max_attempts=3, clock=datetime.now(UTC) + timedelta(minutes=minutes)
        )
        assert len(transport.handed) == attempts
        assert warehouse.read(HIGH_VALUE_MAIL.dead_letters).count() == dead_letters


def smtp(password: str, host: str = "mail.test") -> Smtp:
    """Build an SMTP transport with a fake client and dummy credentials."""

    class FakeClient:
        def __init__(self, host, port, timeout):
            if host == "down.test":
                raise ConnectionRefusedError("nobody is listening")
            self.is_encrypted = False

        def starttls(self, context):
            self.is_encrypted = True

        def login(self, username, provided_password):
            if not self.is_encrypted or provided_password != "made-up":
                raise smtplib.SMTPAuthenticationError(535, b"bad credentials")

        def send_message(self, email):
            assert email.get_content_type() == "text/html" and email["Bcc"] is None
            if email["To"].startswith("FULL"):
                raise smtplib.SMTPRecipientsRefused({email["To"]: (552, b"full")})
            if "hang-up" in email["Subject"]:
                raise smtplib.SMTPServerDisconnected("gone")

        def quit(self):
            pass

    return Smtp(
        host, "alerts@bank.test", "user", password, connections=1, client=FakeClient
    )


def test_smtp_failure_does_not_block_other_emails(tables, warehouse):
    transaction_ids = ["a", "hang-up", "b\nBcc: x@mail.test"]
    tables.add(
        "card_payments", *map(over_limit, transaction_ids), over_limit("full", "FULL")
    )
    outbox = Outbox(warehouse, HIGH_VALUE_MAIL, smtp("made-up"))
    outbox.deliver(tables.high_value_alerts(tables.payments()), batch_id=0)
    failed = outbox.first_outcomes().filter("status = 'FAILED'")
    assert rows(failed, "alert_id") == [("ALERT-full",), ("ALERT-hang-up",)]
    assert rows(outbox.tally(), "sent") == [(2,)]


def test_invalid_credentials_fail_job_without_consuming_attempts(tables, warehouse):
    tables.add("card_payments", over_limit("a"))
    outbox = Outbox(warehouse, HIGH_VALUE_MAIL, smtp("wrong"))
    with pytest.raises(PythonException, match="bad credentials"):
        outbox.deliver(tables.high_value_alerts(tables.payments()), batch_id=0)
    assert outbox.first_outcomes().isEmpty()


def test_delivery_counts_match_sink_when_customers_share_alert_id(spark, tables):
    tables.add("mailbox_faults", {"email": "FULL@mail.test"})
    next_week = {"kafka_timestamp": at(days=7)}
    tables.add(
        "card_payments", over_limit("", "FULL"), over_limit("", "C1") | next_week
    )
    outcomes = notifications.high_value_notification_sink(spark, tables.folder)
    assert rows(outcomes, "recipient", "status") == [("C1@mail.test", "SENT")]
    delivery_counts = notifications.delivery_tally(spark, tables.folder)
    assert rows(delivery_counts.filter("total > 0")) == [("high_value", 0, 1, 1, 0)]


def test_smtp_outage_fails_job_without_consuming_attempts(spark, tables, warehouse):
    tables.add("card_payments", over_limit("a"), over_limit("b"))
    run = partial(
        notifications.high_value_notification_sink, spark, tables.folder, warehouse.root
    )
    with pytest.raises(StreamingQueryException, match="nobody is listening"):
        run(smtp("made-up", "down.test"))
    run(smtp("made-up"))
    outcomes = rows(
        warehouse.read(HIGH_VALUE_MAIL.deliveries), "alert_id", "status", "attempt"
    )
    assert outcomes == [("ALERT-a", "SENT", 1), ("ALERT-b", "SENT", 1)]
    counters = dict(rows(progress.counters(warehouse), "counter", "value"))
    assert counters == {"total": 2, "sent": 2, "failed": 0}


def test_partial_failure_resends_at_most_one_chunk(tables, warehouse):
    tables.add("card_payments", *(over_limit(str(number)) for number in range(30)))
    alerts = tables.high_value_alerts(tables.payments())
    with pytest.raises(ConnectionError):
        Outbox(
            warehouse, HIGH_VALUE_MAIL, RecordingTransport(fails_after=30), 10
        ).deliver(alerts, 0)
    recorded_count = warehouse.read(HIGH_VALUE_MAIL.deliveries).count()
    outbox = Outbox(
        warehouse, HIGH_VALUE_MAIL, transport := RecordingTransport(), emails_per_step=7
    )
    outbox.deliver(alerts, 0)
    assert recorded_count >= 15 and len(transport.handed) == 30 - recorded_count
    assert rows(outbox.first_outcomes(), "alert_id") == rows(alerts, "alert_id")


def test_attempts_are_counted_per_email_and_capped_at_three(tables, expect):
    failures_by_customer = {"ZERO": 0, "TWO": 2, "THREE": 3, "ALWAYS": None}
    for customer, attempts in failures_by_customer.items():
        fault = {
            "email": f"{customer}@mail.test",
            "failing_attempts": attempts,
            "reply_text": "no",
        }
        tables.add("mailbox_faults", fault)
        tables.add("cardholders", cardholder(customer))
    customer_ids = [*failures_by_customer, "TWO", "BLANK"]
    tables.add(
        "card_payments",
        *(over_limit(str(n), name) for n, name in enumerate(customer_ids)),
    )
    expect(
        "notification_retries",
        *[
            (1, "SENT", None),
            (3, "SENT", None),
            (3, "SENT", None),
            (0, "NO_RECIPIENT", None),
        ],
        *[(3, "GAVE_UP", "no")] * 2,
        columns="attempts status last_reply",
    )


def test_extra_chunks_do_not_rescan_messages_or_faults(spark, tables, warehouse):
    addresses = [f"{name}@mail.test" for name in ["C1", *range(999)]]
    tables.add(
        "mailbox_faults",
        *({"email": email, "failing_attempts": 1} for email in addresses),
    )
    tables.add(
        "card_payments",
        *(over_limit(str(n)) for n in range(59)),
        over_limit("x", "BLANK"),
    )
    records_read = []
    for layer, chunk_size in [("few_steps", 30), ("many_steps", 12)]:
        mail_config = replace(HIGH_VALUE_MAIL, layer=layer)
        outbox = Outbox(
            warehouse, mail_config, DryRun(tables.read("mailbox_faults")), chunk_size
        )
        with measured(spark) as metrics:
            outbox.deliver(tables.high_value_alerts(tables.payments()), batch_id=0)
            outbox.retry(max_attempts=2)
        records_read.append(metrics["inputRecords"])
        outcomes = rows(outbox.final_outcomes(), "attempts", "status")
        assert outcomes == [(0, "NO_RECIPIENT"), *[(2, "SENT")] * 59]
    assert records_read[1] < records_read[0] + 60


def test_empty_chunk_does_not_block_other_chunks(tables, warehouse):
    tables.add("card_payments", *map(over_limit, "abcdef"))
    outbox = Outbox(
        warehouse, HIGH_VALUE_MAIL, transport := RecordingTransport(), emails_per_step=1
    )
    for _ in range(2):
        outbox.deliver(tables.high_value_alerts(tables.payments()), batch_id=0)
    assert sorted(transport.handed) == [(f"ALERT-{name}", 1) for name in "abcdef"]
