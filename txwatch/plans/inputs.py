"""Input tables and derived DataFrames shared by multiple jobs."""

from functools import cached_property

from pyspark.sql import DataFrame

from txwatch import stored, tables
from txwatch.operators import alerts
from txwatch.operators.payments import accepted_payments, decode_envelope
from txwatch.operators.watchlist import normalize_watchlist
from txwatch.schemas import ARCHIVE_SCHEMAS
from txwatch.sources.archive import Archive
from txwatch.sources.kafka import to_kafka_records
from txwatch.storage.warehouse import Warehouse


class Inputs(Archive):
    """Archive reader with accessors for payments, the watchlist, customers and derived alerts.

    The folder may also be a warehouse root. In that case, payments, watchlist entries and merged
    customers are read from the warehouse, and all other tables fall back to its linked archive.
    """

    def read(self, name: str) -> DataFrame:
        if not self._root:
            return super().read(name)
        if name == "card_payments":
            return stored.payments(self._root).select(*ARCHIVE_SCHEMAS[name].names)
        if name == "watchlist_entries":
            return _to_archive_schema(self._root.read(tables.RAW_WATCHLIST))
        merged = name == "cardholders" and stored.cardholders(self._root)
        return merged or self._archive_of_root().read(name)

    def stream(self, name: str) -> DataFrame:
        if not self._root:
            return super().stream(name)
        if name == "card_payments":
            return stored.payment_stream(self._root).select(
                *ARCHIVE_SCHEMAS[name].names
            )
        if name == "watchlist_entries":
            return _to_archive_schema(self._root.stream(tables.RAW_WATCHLIST))
        return self._archive_of_root().stream(name)

    def lend_to(self, warehouse: Warehouse) -> None:
        """Link this archive to the warehouse as the fallback for tables it does not contain."""
        warehouse.pinned("archive", lambda: self.folder)

    def payments(self) -> DataFrame:
        return self.read("card_payments")

    def payment_stream(self) -> DataFrame:
        return self.stream("card_payments")

    def cardholders(self) -> DataFrame:
        return self.read("cardholders")

    def watchlist(self) -> DataFrame:
        """Read and normalize the stored watchlist entries."""
        return normalize_watchlist(self.read("watchlist_entries"))

    def watchlist_stream(self) -> DataFrame:
        return normalize_watchlist(self.stream("watchlist_entries"))

    def topic(self) -> DataFrame:
        """Replay the archived Kafka topic as a stream."""
        return to_kafka_records(self.stream("card_messages"))

    def decoded_messages(self) -> DataFrame:
        return decode_envelope(to_kafka_records(self.read("card_messages")))

    def accepted_message_stream(self) -> DataFrame:
        """Stream the valid payments from the archived Kafka topic."""
        return accepted_payments(decode_envelope(self.topic()))

    def fraud_alerts(self, payments: DataFrame) -> DataFrame:
        """Build fraud alerts by matching the given payments against the full stored watchlist."""
        matches = alerts.watchlist_matches(
            payments, self.watchlist(), skew_from=self.payments()
        )
        return alerts.fraud_alerts(
            matches, self.cardholders(), skew_from=self.payments()
        )

    def high_value_alerts(self, payments: DataFrame) -> DataFrame:
        return alerts.high_value_alerts(
            payments, self.cardholders(), skew_from=self.payments()
        )

    def counted_fraud_alerts(self) -> DataFrame:
        return alerts.counted_fraud_alerts(
            self.payments(), self.watchlist(), self.cardholders()
        )

    def counted_high_value_alerts(self) -> DataFrame:
        return alerts.counted_high_value_alerts(self.payments(), self.cardholders())

    def screened_payments(self) -> DataFrame:
        """Return all payments with a flag for each alert type."""
        return alerts.with_alert_flags(
            self.payments(), self.watchlist(), self.cardholders()
        )

    @cached_property
    def _root(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.folder)
        return warehouse if tables.PAYMENTS in warehouse else None

    def _archive_of_root(self) -> Archive:
        def raise_missing_archive() -> str:
            raise LookupError(
                f"{self.folder} holds only payments and watchlist entries"
            )

        return Archive(self.spark, self._root.pinned("archive", raise_missing_archive))


def _to_archive_schema(raw_entries: DataFrame) -> DataFrame:
    return raw_entries.withColumnRenamed("_rescued_data", "rescued_data")
