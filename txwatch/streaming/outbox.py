"""Outbox for alert emails: one email per alert id, with every delivery attempt recorded."""

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, unix_micros

from txwatch import tables
from txwatch.functions.times import to_microseconds
from txwatch.operators import alerts, emails
from txwatch.storage.scratch import cached, materialize_partitions
from txwatch.storage.warehouse import Table, Warehouse
from txwatch.streaming.runner import Counters, for_each_batch
from txwatch.streaming.transports import PreparingTransport, Transport

# Number of deliveries table versions reserved for each batch, one per step.
_STEPS_PER_BATCH = 1_000_000

_MESSAGE_SCHEMA = "alert_id string, recipient string, subject string, body string"
_OUTCOME_SCHEMA = """alert_id string, recipient string, subject string, batch_id bigint, attempt int,
    status string, failure string, reply string, recorded_at timestamp_ltz"""


@dataclass(frozen=True)
class Mailing:
    """Email configuration for one alert type: its source table, renderer and outbox tables."""

    name: str
    alert_type: str
    alerts: Table
    render: Callable[[DataFrame], DataFrame]
    layer: str = "outbox"

    @property
    def messages(self) -> Table:
        return replace(
            self._table("messages", "One email per alert id"), bucket_by="alert_id"
        )

    @property
    def deliveries(self) -> Table:
        return self._table("deliveries", "What became of each email in its batch")

    @property
    def retries(self) -> Table:
        return self._table("retries", "Later attempts at refused emails")

    @property
    def dead_letters(self) -> Table:
        return self._table("dead_letters", "Emails that cannot be delivered")

    def _table(self, suffix: str, comment: str) -> Table:
        return Table(f"{self.layer}.{self.name}_{suffix}", comment)


FRAUD_MAIL = Mailing("fraud", alerts.FRAUD, tables.FRAUD_ALERTS, emails.fraud_messages)
HIGH_VALUE_MAIL = Mailing(
    "high_value",
    alerts.HIGH_VALUE,
    tables.HIGH_VALUE_ALERTS,
    emails.high_value_messages,
)


class Outbox:
    """Persists each email before sending it and never repeats an attempt with a recorded outcome.

    Outcomes are committed in steps of about `emails_per_step`, so a failure resends at most one
    step. Refused emails are retried with exponential backoff that starts at `retry_after` and
    doubles with each further refusal.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        mailing: Mailing,
        transport: Transport,
        emails_per_step: int = 50_000,
        retry_after: timedelta = timedelta(0),
    ) -> None:
        self._warehouse = warehouse
        self._mailing = mailing
        self._transport = transport
        self._emails_per_step = emails_per_step
        self._retry_after = retry_after
        self._messages = warehouse.versioned(mailing.messages, _MESSAGE_SCHEMA)
        self._deliveries = warehouse.versioned(mailing.deliveries, _OUTCOME_SCHEMA)
        self._retries = warehouse.versioned(mailing.retries, _OUTCOME_SCHEMA)

    def deliver_new_alerts(self, max_attempts: int = 1) -> None:
        """Deliver the alerts that were stored since the last call."""

        def resume_previous_stream() -> int:
            """Finish sending the last batch and return the next batch id.

            A rebuild starts a new alert stream, which must resume where the old one stopped.
            """
            if self._next_batch():
                self._send(self._next_batch() - 1)
            return self._next_batch()

        def process_batch(batch: DataFrame, batch_id: int) -> Counters:
            counters = self.deliver(batch, first_batch_id + batch_id)
            if max_attempts > 1:
                self.retry(max_attempts)
            return counters

        job_table = replace(self._mailing.messages, is_derived=True)
        first_batch_id = self._warehouse.pinned(
            "first_batch", resume_previous_stream, of=job_table
        )
        if max_attempts > 1 and self._next_batch():
            self.retry(max_attempts)
        for_each_batch(
            self._warehouse.stream(self._mailing.alerts),
            self._warehouse,
            job_table,
            process_batch,
        )

    def deliver(self, batch: DataFrame, batch_id: int) -> Counters:
        """Attempt one email per alert id not seen in earlier batches; return this call's counts."""
        if batch_id not in self._messages.versions():
            with cached(emails.deduplicate_alerts(batch)) as unique_alerts:
                new_alerts = self._messages.unseen(unique_alerts, before=batch_id)
                self._messages.append(self._mailing.render(new_alerts), batch_id)
        return self._send(batch_id)

    def retry(self, max_attempts: int = 3, clock: datetime | None = None) -> None:
        """Retry refused emails whose backoff has elapsed, up to `max_attempts` total attempts.

        Undeliverable emails then go to the dead-letter table. Emails not yet due at `clock`
        (default: now) are left for a later call, so no job blocks on them.
        """
        is_retryable = col("failure").eqNullSafe("REFUSED") & (
            col("attempt") < max_attempts
        )
        is_due = self._is_due(clock or datetime.now(UTC))
        for _ in range(1, max_attempts):
            due = self._last_outcomes().filter(is_retryable & is_due)
            with cached(due.select("alert_id", "batch_id", "attempt")) as pending:
                if not (num_steps := self._steps_for(pending)):
                    break
                retry_messages = pending.join(
                    self._messages.near(pending).read(), "alert_id"
                )
                for chunk in self._split(retry_messages, num_steps):
                    self._retries.append(self._attempt(chunk))
        dead_letters = self._warehouse.versioned(
            self._mailing.dead_letters, _OUTCOME_SCHEMA
        )
        dead_letters.replace(
            self._last_outcomes().filter("status = 'FAILED'").filter(~is_retryable)
        )

    def first_outcomes(self) -> DataFrame:
        """Return each email's outcome before any retries: SENT, or FAILED with a reason."""
        outcomes = self._deliveries.read()
        return outcomes.select("alert_id", "recipient", "subject", "status", "failure")

    def final_outcomes(self) -> DataFrame:
        """Return each email's attempt count and status after `retry`: SENT, NO_RECIPIENT or GAVE_UP."""
        return self._last_outcomes().select(
            "alert_id",
            lit(self._mailing.alert_type).alias("alert_type"),
            "recipient",
            expr("attempt AS attempts"),
            expr(
                "if(failure = 'REFUSED', 'GAVE_UP', coalesce(failure, status)) AS status"
            ),
            expr("reply AS last_reply"),
        )

    def tally(self) -> DataFrame:
        """Count attempted, sent and failed emails per batch, with zeros for empty batches."""
        batches = self._warehouse.spark.range(self._next_batch(), numPartitions=1).toDF(
            "batch_id"
        )
        outcomes = self._deliveries.read().unionByName(
            batches, allowMissingColumns=True
        )
        return outcomes.groupBy(lit(self._mailing.name).alias("sink"), "batch_id").agg(
            *_delivery_counts()
        )

    def _send(self, batch_id: int) -> Counters:
        messages = self._messages.read_version(batch_id).withColumns(
            {"batch_id": lit(batch_id).cast("long"), "attempt": lit(0)}
        )
        num_steps = self._warehouse.pinned(
            f"steps-{batch_id}",
            lambda: self._steps_for(messages),
            of=self._mailing.deliveries,
        )
        counters = Counter()
        first_version = batch_id * _STEPS_PER_BATCH
        committed_version = max(self._deliveries.versions(), default=-1)
        if committed_version >= first_version + num_steps - 1:
            return counters
        for version, chunk in enumerate(
            self._split(messages, num_steps), first_version
        ):
            if version > committed_version:
                observation = Observation()
                self._deliveries.append(
                    self._attempt(chunk).observe(observation, *_delivery_counts()),
                    version,
                )
                counters.update(observation.get)
        return counters

    def _is_due(self, now: datetime) -> Column:
        if not self._retry_after:
            return lit(True)
        elapsed_micros = unix_micros(lit(now)) - unix_micros("recorded_at")
        return elapsed_micros >= to_microseconds(self._retry_after) * F.pow(
            2.0, col("attempt") - 1
        )

    def _next_batch(self) -> int:
        return max(self._messages.versions(), default=-1) + 1

    def _steps_for(self, messages: DataFrame) -> int:
        return ceil(messages.count() / self._emails_per_step)

    def _split(self, messages: DataFrame, num_steps: int) -> Iterable[DataFrame]:
        """Partition messages by step, so no step scans another's rows or repeats a lookup."""
        if num_steps < 2:
            return [messages] * num_steps
        if isinstance(self._transport, PreparingTransport):
            messages = self._transport.prepare(messages)
        return materialize_partitions(
            messages, pmod(F.hash("alert_id"), lit(num_steps)), num_steps
        )

    def _attempt(self, messages: DataFrame) -> DataFrame:
        """Attempt each message that has a recipient once, and return outcomes for all messages."""
        with_recipient = messages.filter("recipient IS NOT NULL")
        send_results = self._transport.send(
            with_recipient.withColumn("attempt", col("attempt") + 1)
        )
        without_recipient = messages.filter("recipient IS NULL")
        return _as_outcomes(
            send_results.unionByName(without_recipient, allowMissingColumns=True)
        )

    def _last_outcomes(self) -> DataFrame:
        retries = self._retries.read()
        latest_attempt = max_by(struct(*retries.columns), "attempt").alias("last")
        latest_retries = (
            retries.groupBy("alert_id").agg(latest_attempt).select("last.*")
        )
        return (
            self._deliveries.read()
            .join(latest_retries, "alert_id", "left_anti")
            .unionByName(latest_retries)
        )


def _as_outcomes(attempts: DataFrame) -> DataFrame:
    return attempts.selectExpr(
        "*",
        "if(accepted, 'SENT', 'FAILED') AS status",
        "CASE WHEN recipient IS NULL THEN 'NO_RECIPIENT' WHEN NOT accepted THEN 'REFUSED' END"
        " AS failure",
        "current_timestamp() AS recorded_at",
    )


def _delivery_counts() -> list[Column]:
    return [
        expr("count(status) AS total"),
        expr("count_if(status = 'SENT') AS sent"),
        expr("count_if(status = 'FAILED') AS failed"),
    ]
