"""Email transports. The caller selects a transport and supplies its credentials."""

import hashlib
import smtplib
import ssl
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from email.message import EmailMessage
from typing import Any, Protocol, runtime_checkable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from txwatch.operators.skew import join_dimension

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Transport(Protocol):
    def send(self, messages: DataFrame) -> DataFrame:
        """Send the messages and return them with `accepted` and `reply` (failure reason) columns.

        Each input row has an `alert_id`, `recipient`, `subject`, `body` and `attempt` number.
        The outbox evaluates the result once.
        """


@runtime_checkable
class PreparingTransport(Transport, Protocol):
    """A transport that can run its table lookups once instead of at every delivery step."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Return all messages enriched with the columns `send` needs. May drop `body`.

        The outbox calls this once, and only for messages that take multiple delivery steps.
        Implementations must not send anything or depend on the `attempt` number.
        """


@dataclass(frozen=True)
class DryRun:
    """Simulates delivery, accepting every message unless the mailbox faults table rejects it."""

    faults: DataFrame

    def prepare(self, messages: DataFrame) -> DataFrame:
        return self._with_faults(messages.drop("body"))

    def send(self, messages: DataFrame) -> DataFrame:
        is_rejected = expr(
            "fault IS NOT NULL AND (attempt > fault.failing_attempts) IS NOT TRUE"
        )
        result_columns = {
            "accepted": ~is_rejected,
            "reply": when(is_rejected, col("fault.reply_text")),
        }
        enriched = (
            messages if "fault" in messages.columns else self._with_faults(messages)
        )
        return enriched.withColumns(result_columns).drop("fault")

    def _with_faults(self, messages: DataFrame) -> DataFrame:
        faults = self.faults.selectExpr(
            "email AS recipient", "struct(failing_attempts, reply_text) AS fault"
        )
        return join_dimension(
            messages, faults, "recipient", "left", spread_by=["alert_id"]
        )


@dataclass(frozen=True)
class Smtp:
    """Sends email over SMTP with STARTTLS, using `connections` tasks that each log in once.

    A task that fails after sending but before its results are recorded resends on retry. The
    Message-ID is derived from the alert id, so receiving servers can deduplicate. Keep
    `spark.speculation` disabled.
    """

    host: str
    sender: str
    username: str = field(repr=False)
    password: str = field(repr=False)
    port: int = 587
    connections: int = 8
    timeout_seconds: float = 30.0
    client: Callable[..., smtplib.SMTP] = smtplib.SMTP

    def send(self, messages: DataFrame) -> DataFrame:
        schema = (
            StructType(list(messages.schema))
            .add("accepted", "boolean")
            .add("reply", "string")
        )
        return messages.repartition(self.connections, "alert_id").mapInArrow(
            self._send_all, schema
        )

    def _send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = _Connection(self)
        try:
            for batch in batches:
                replies = pa.array(map(connection.send, batch.to_pylist()), pa.string())
                batch = batch.append_column("accepted", replies.is_null())
                yield batch.append_column("reply", replies)
        finally:
            connection.close()


class _Connection:
    """A per-task SMTP session, opened lazily and reopened after a connection failure."""

    def __init__(self, settings: Smtp) -> None:
        self._settings = settings
        self._client: smtplib.SMTP | None = None

    def send(self, message: dict[str, Any]) -> str | None:
        """Send one message and return the failure reason, or None if it was accepted.

        Errors opening the session are not specific to the message, so they fail the job instead.
        """
        client = self._connected()
        try:
            client.send_message(self._email(message))
        except (smtplib.SMTPRecipientsRefused, ValueError) as rejection:
            return repr(rejection)
        except OSError as error:
            self.close()
            return repr(error)
        return None

    def close(self) -> None:
        client, self._client = self._client, None
        if client is not None:
            with suppress(OSError):
                client.quit()

    def _connected(self) -> smtplib.SMTP:
        if self._client is None:
            settings = self._settings
            client = settings.client(
                settings.host, settings.port, timeout=settings.timeout_seconds
            )
            client.starttls(context=ssl.create_default_context())
            client.login(settings.username, settings.password)
            self._client = client
        return self._client

    def _email(self, message: dict[str, Any]) -> EmailMessage:
        sender = self._settings.sender
        # The alert id may contain a card number, so hash it before using it in a header.
        digest = hashlib.sha256(message["alert_id"].encode()).hexdigest()[:32]
        email = EmailMessage()
        email["Message-ID"] = f"<{digest}@{sender.rpartition('@')[2]}>"
        email["From"] = sender
        email["To"] = message["recipient"]
        email["Subject"] = " ".join(message["subject"].split())
        email.set_content(message["body"], subtype="html")
        return email
