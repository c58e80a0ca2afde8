"""End-to-end pipeline from the payment and watchlist feeds to customer email notifications.

topic ─► bronze ─► silver payments ─┬─► minute counts
                                    ├─► sliding counts
                                    ├─► high-value alerts ─► outbox
                                    ▼
files ─► bronze ─► silver watchlist ─► fraud alerts ───────► outbox
"""

from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from txwatch import stored, tables
from txwatch.operators import lateness, windows
from txwatch.operators.alerts import MatchConfig
from txwatch.session import in_parallel
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming import layers
from txwatch.streaming.layers import Lookup, Rules
from txwatch.streaming.outbox import FRAUD_MAIL, HIGH_VALUE_MAIL, Mailing, Outbox
from txwatch.streaming.transports import Transport


@dataclass(frozen=True)
class Pipeline:
    """Configures and runs the pipeline, including its optional stages.

    Attributes:
        warehouse: stores the tables. In a `LiveWarehouse`, jobs started by an update keep running.
        transport: sends customer emails. If None, no emails are written.
        attempts: maximum number of delivery attempts per email.
        retry_after: initial backoff for a refused email. Later updates retry it once it is due.
        counts_traffic: whether to maintain the minute and sliding window counts.
        quarantines: whether to quarantine the messages that the quality rules drop.
        recovers: whether to repair quarantined messages and process them as payments.
        drops_copies: whether to deduplicate re-sent payments before counting and alerting.
        bytes_per_batch: jobs without a watermark commit a backlog in batches of this size, so a
            failure reprocesses only one batch. Watermarked jobs read the backlog in a single
            batch, since splitting it could make its own rows late.
        clock: a fixed processing time.

    The first update pins `recovers` and `drops_copies`, which determine what downstream jobs read.
    """

    warehouse: Warehouse
    transport: Transport | None = None
    attempts: int = 1
    matching: MatchConfig = MatchConfig()
    counts_traffic: bool = True
    quarantines: bool = False
    recovers: bool = False
    drops_copies: bool = False
    bytes_per_batch: int = 2**40
    clock: datetime | None = None
    retry_after: timedelta = timedelta(0)

    def update(
        self, topic: DataFrame, watchlist_folder: str, cardholders: Lookup
    ) -> None:
        """Incrementally process new data through every layer.

        Independent jobs run in parallel. If one fails, its error is raised after the other jobs in
        its stage finish. Every job checkpoints its progress, so the next update completes the work.
        """

        def ingest_and_clean_payments() -> None:
            layers.ingest_messages(self.warehouse, topic, self.clock)
            self._clean_payments()

        def ingest_and_clean_watchlist() -> None:
            layers.ingest_watchlist(self.warehouse, watchlist_folder, self.clock)
            self._clean_watchlist()

        self._refuse_other_feed()
        in_parallel(
            self.warehouse.spark, ingest_and_clean_payments, ingest_and_clean_watchlist
        )
        self._alert_and_count(cardholders)

    def catch_up(self, cardholders: Lookup) -> None:
        """Process data already in bronze through the downstream layers."""
        self._refuse_other_feed()
        in_parallel(self.warehouse.spark, self._clean_payments, self._clean_watchlist)
        self._alert_and_count(cardholders)

    def rebuild(self, rules: Rules, cardholders: Lookup) -> None:
        """Rebuild silver and gold from bronze with new rules, which also apply to later updates.

        The old tables stay active until the new ones are complete. No emails are sent; the next
        update sends them for alert ids that do not have one yet.
        """
        settings = {
            "rules": list(map(asdict, rules)),
            "kept_messages": self.warehouse.rewritten_folder(tables.RAW_MESSAGES),
        }
        quarantine_enabled = self.quarantines or tables.QUARANTINE in self.warehouse
        with self.warehouse.rebuilding(settings) as staging:
            pipeline = replace(
                self, warehouse=staging, transport=None, quarantines=quarantine_enabled
            )
            pipeline.catch_up(cardholders)

    def repair_counts(self) -> DataFrame:
        """Backfill late payments into the minute counts and return the corrected windows."""
        counts = self.warehouse.read(tables.MINUTE_COUNTS)
        recomputed_counts = windows.tumbling_count(stored.payments(self.warehouse))
        corrections = materialize(lateness.count_corrections(counts, recomputed_counts))
        if not corrections.isEmpty():
            unchanged = counts.join(corrections, "window_start", "left_anti")
            repaired = unchanged.union(corrections.select(*counts.columns))
            self.warehouse.rewrite(tables.MINUTE_COUNTS, repaired)
        return corrections

    def _refuse_other_feed(self) -> None:
        """Raise if the payment feed config differs from the one pinned by the first update.

        A job switched to another source table would treat all its rows as new and alert again.
        """
        feed_config = {"recovers": self.recovers, "drops_copies": self.drops_copies}
        pinned_config = stored.pin_payment_feed_config(self.warehouse, **feed_config)
        if feed_config != pinned_config:
            raise ValueError(
                f"{self.warehouse.root} was first updated with {pinned_config}, not {feed_config}"
            )

    def _clean_payments(self) -> None:
        warehouse = self.warehouse
        rules = stored.rules(self.warehouse)
        raw = stored.raw_message_stream(warehouse, self.bytes_per_batch)

        def quarantine_and_recover() -> None:
            if self.quarantines or self.recovers:
                layers.quarantine_messages(warehouse, raw, rules)
            if self.recovers:
                quarantined = warehouse.stream(tables.QUARANTINE)
                layers.recover_payments(warehouse, quarantined, rules, self.clock)

        in_parallel(
            warehouse.spark,
            lambda: layers.clean_payments(warehouse, raw, rules, self.clock),
            quarantine_and_recover,
        )
        if self.drops_copies:
            valid_payments = stored.payment_stream(
                warehouse, self.bytes_per_batch, with_copies=True
            )
            layers.drop_copies(warehouse, valid_payments)

    def _clean_watchlist(self) -> None:
        raw = self.warehouse.stream(tables.RAW_WATCHLIST)
        layers.clean_watchlist(self.warehouse, raw, self.clock)

    def _alert_and_count(self, cardholders: Lookup) -> None:
        warehouse = self.warehouse

        def alert_on_fraud() -> None:
            layers.raise_fraud_alerts(
                warehouse,
                stored.payment_stream(warehouse),
                warehouse.stream(tables.WATCHLIST),
                cardholders,
                lambda: stored.payments(warehouse),
                self.matching,
                self.clock,
            )
            self._notify(FRAUD_MAIL)

        def alert_on_high_values() -> None:
            payments = stored.payment_stream(warehouse, self.bytes_per_batch)
            layers.raise_high_value_alerts(warehouse, payments, cardholders, self.clock)
            self._notify(HIGH_VALUE_MAIL)

        jobs = [alert_on_fraud, alert_on_high_values]
        if self.counts_traffic:
            for count_fn in (layers.count_minutes, layers.count_sliding_windows):
                jobs.append(
                    partial(count_fn, warehouse, stored.payment_stream(warehouse))
                )
        in_parallel(warehouse.spark, *jobs)

    def _notify(self, mailing: Mailing) -> None:
        if self.transport is not None:
            outbox = Outbox(
                self.warehouse, mailing, self.transport, retry_after=self.retry_after
            )
            outbox.deliver_new_alerts(self.attempts)
