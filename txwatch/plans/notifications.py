"""Render and deliver alert emails.

Jobs default to a dry run that sends nothing and simulates outcomes from `mailbox_faults`. Pass a
transport to send real emails.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, lit, size

from txwatch.operators import emails
from txwatch.operators.skew import join_dimension, row_identity_columns
from txwatch.plans import alerting
from txwatch.plans.inputs import Inputs
from txwatch.plans.shared_sql import STORED_CTES
from txwatch.plans.traffic import RESTARTS
from txwatch.session import in_parallel
from txwatch.sources.replay import split_by_arrival
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming.outbox import FRAUD_MAIL, HIGH_VALUE_MAIL, Mailing, Outbox
from txwatch.streaming.transports import DryRun, Transport

_MESSAGES = f"""{STORED_CTES}, alerts AS (
    SELECT *, 'fraud' AS sink FROM fraud
    UNION ALL BY NAME
    SELECT *, 'high_value' AS sink FROM high_value
), messages AS (
    SELECT m.*, f.*,
        CASE WHEN recipient IS NULL THEN 'NO_RECIPIENT'
            WHEN email IS NOT NULL AND coalesce(failing_attempts, 1) >= 1 THEN 'REFUSED'
        END AS failure,
        if(failure IS NULL, 'SENT', 'FAILED') AS status
    FROM (
        SELECT sink, alert_type, alert_id, min(transaction_id) AS transaction_id,
            min(customer_email) FILTER (trim(customer_email, ' ') <> '') AS recipient,
            min(kafka_timestamp) AS first_arrival
        FROM alerts GROUP BY ALL
    ) m LEFT JOIN mailbox_faults f ON recipient = email
)"""


def render_fraud_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the email for each fraud alert without sending it.

    Card numbers are masked to their last four characters, and feed text is escaped to prevent
    markup injection.
    """
    inputs = Inputs(spark, data_dir)
    return emails.fraud_messages(inputs.fraud_alerts(inputs.payments()))


def render_high_value_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the email for each high-value alert without sending it.

    The email shows the amount next to the limit so the customer can easily compare them.
    """
    inputs = Inputs(spark, data_dir)
    return emails.high_value_messages(inputs.high_value_alerts(inputs.payments()))


def fraud_notification_sink(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Email customers about new fraud alerts and return each email's delivery status.

    Emails are deduplicated by alert ID, and a refused email does not block the others.
    """
    return _deliver_mailing(
        Inputs(spark, data_dir), root, FRAUD_MAIL, transport
    ).first_outcomes()


FRAUD_NOTIFICATION_SINK_SQL = f"""{_MESSAGES}
SELECT alert_id, recipient,
    'Please check payment ' || transaction_id || ' (' || alert_type || ')' AS subject,
    status, failure
FROM messages WHERE sink = 'fraud'"""


def high_value_notification_sink(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Email customers about new high-value alerts and return each email's delivery status.

    Emails are deduplicated by alert ID, and a refused email does not block the others.
    """
    return _deliver_mailing(
        Inputs(spark, data_dir), root, HIGH_VALUE_MAIL, transport
    ).first_outcomes()


HIGH_VALUE_NOTIFICATION_SINK_SQL = f"""{_MESSAGES}
SELECT alert_id, recipient, 'Payment ' || transaction_id || ' is above your limit' AS subject,
    status, failure
FROM messages WHERE sink = 'high_value'"""


def delivery_tally(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cuts: Sequence[datetime] = RESTARTS,
) -> DataFrame:
    """Replay both mailings in batches (three by default) and count sent and failed emails in each.

    Many failures in one batch suggest a problem with the mail server, not individual mailboxes.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)

    def deliver_in_batches(mailing: Mailing) -> DataFrame:
        outbox = Outbox(
            warehouse, replace(mailing, layer="replay"), _dry_run_transport(inputs)
        )
        for batch_id, batch_df in enumerate(_alert_batches(inputs, mailing, cuts)):
            outbox.deliver(batch_df, batch_id)
        return outbox.tally()

    return _for_both_mailings(spark, deliver_in_batches)


DELIVERY_TALLY_SQL = f"""{_MESSAGES}, batches AS (
    SELECT sink, unnest(range(3)) AS batch_id FROM (VALUES ('fraud'), ('high_value')) sinks(sink)
)
SELECT b.sink, batch_id, count(status) AS total, count(*) FILTER (status = 'SENT') AS sent,
    count(failure) AS failed
FROM batches b LEFT JOIN messages m ON b.sink = m.sink
    AND batch_id = (first_arrival >= '2025-03-10')::INT + (first_arrival >= '2025-03-11')::INT
GROUP BY ALL"""


def notification_retries(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Retry each refused email up to twice and dead-letter those that still fail.

    Many refusals are transient. Customers with dead-lettered emails must be contacted another way.
    """

    def deliver_and_retry(mailing: Mailing) -> DataFrame:
        outbox = _deliver_mailing(Inputs(spark, data_dir), root, mailing, transport)
        outbox.retry()
        return outbox.final_outcomes()

    return _for_both_mailings(spark, deliver_and_retry)


NOTIFICATION_RETRIES_SQL = f"""{_MESSAGES}, judged AS (
    SELECT *, if(failure = 'REFUSED', coalesce(failing_attempts, 3), 0) AS refusals FROM messages
)
SELECT alert_id, alert_type, recipient,
    if(recipient IS NULL, 0, least(refusals, 2) + 1) AS attempts,
    CASE WHEN recipient IS NULL THEN 'NO_RECIPIENT' WHEN refusals >= 3 THEN 'GAVE_UP' ELSE 'SENT'
    END AS status,
    if(refusals >= 3, reply_text, NULL) AS last_reply
FROM judged"""


def _deliver_mailing(
    data: Inputs, root: str | None, mailing: Mailing, transport: Transport | None
) -> Outbox:
    warehouse = Warehouse(data.spark, root)
    run_alert_job = (
        alerting.fraud_alerts if mailing is FRAUD_MAIL else alerting.high_value_alerts
    )
    run_alert_job(data.spark, data.folder, warehouse.root)
    outbox = Outbox(warehouse, mailing, transport or _dry_run_transport(data))
    outbox.deliver_new_alerts()
    return outbox


def _build_alerts(data: Inputs, mailing: Mailing, payments: DataFrame) -> DataFrame:
    generate_alerts = (
        data.fraud_alerts if mailing is FRAUD_MAIL else data.high_value_alerts
    )
    return generate_alerts(payments)


def _alert_batches(
    data: Inputs, mailing: Mailing, cuts: Sequence[datetime]
) -> list[DataFrame]:
    """Split payments into batches by arrival time and return the alerts for each batch.

    Each batch also includes rows from other batches that share one of its alert IDs, so the batch
    boundaries never affect an alert's recipient.
    """
    payment_batches = split_by_arrival(data.payments(), "kafka_timestamp", cuts)
    alert_batches = (
        _build_alerts(data, mailing, payments_df).withColumn(
            "instalment", lit(batch_id)
        )
        for batch_id, payments_df in enumerate(payment_batches)
    )
    # Materialize in one job so all batches reuse the customer and watchlist broadcast or shuffle.
    alerts_df = materialize(reduce(DataFrame.union, alert_batches))
    batches_by_alert_df = alerts_df.groupBy("alert_id").agg(
        collect_set("instalment").alias("instalments")
    )
    cross_batch_ids_df = materialize(
        batches_by_alert_df.filter(size("instalments") > 1)
    )

    def build_batch(batch_id: int) -> DataFrame:
        in_batch = col("instalment") == batch_id
        ids_df = cross_batch_ids_df.filter(array_contains("instalments", batch_id))
        other_batches_df = alerts_df.filter(~in_batch)
        matched_df = join_dimension(
            other_batches_df,
            ids_df,
            "alert_id",
            "left_semi",
            spread_by=row_identity_columns(other_batches_df),
        )
        return alerts_df.filter(in_batch).unionByName(matched_df).drop("instalment")

    return [build_batch(batch_id) for batch_id in range(len(payment_batches))]


def _dry_run_transport(data: Inputs) -> Transport:
    return DryRun(data.read("mailbox_faults"))


def _for_both_mailings(
    spark: SparkSession, job: Callable[[Mailing], DataFrame]
) -> DataFrame:
    fraud_df, high_value_df = in_parallel(
        spark, partial(job, FRAUD_MAIL), partial(job, HIGH_VALUE_MAIL)
    )
    return fraud_df.union(high_value_df)
