"""Render customer emails as columns, HTML-escaping each value once and masking card numbers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    trim,
    when,
    xxhash64,
    zip_with,
)

from txwatch.functions.money import format_amount
from txwatch.functions.text import escape_html, mask_card_number
from txwatch.functions.times import format_utc_timestamp
from txwatch.operators.ordered import first_row_per_group

_MISSING = "N/A"
_DEFAULT_CUSTOMER_NAME = "cardholder"
_ADVICE = (
    "If this payment was yours, there is nothing to do. If it was not, please call the number on "
    "the back of your card straight away. We never ask for your PIN or password by email."
)


def fraud_messages(alerts: DataFrame) -> DataFrame:
    """Build one email per fraud alert."""

    def mask_card_in_id(id_col: str) -> Column:
        return replace(id_col, "card_number", "card_text")

    details = {
        "Alert": mask_card_in_id("alert_id"),
        "Kind of alert": "alert_type",
        "Risk level": "risk_level",
        "Card": "card_text",
        "Amount": "amount_text",
        "Merchant": "merchant_name",
        "Category": "merchant_category",
        "Place": _format_location("transaction_city", "transaction_country"),
        "Time": format_utc_timestamp("transaction_timestamp"),
        "Channel": "payment_channel",
        "Listed id": mask_card_in_id("watchlist_id"),
        "Listed as": "watch_type",
        "Listed because": "reason_description",
        "Action": "action",
        "Reported in": _format_location("watchlist_city", "watchlist_country"),
    }
    intro = "A card of yours that is on our fraud watchlist was used for a payment."
    formatted_cols = {
        "card_text": mask_card_number("card_number"),
        "amount_text": format_amount("amount", "currency"),
    }
    return alerts.withColumns(formatted_cols).select(
        "alert_id",
        col("customer_email").alias("recipient"),
        *formatted_cols,
        _format_value("merchant_name").alias("merchant_html"),
        format_string(
            "Please check payment %s (%s)", "transaction_id", "alert_type"
        ).alias("subject"),
        _render_body(intro, details).alias("body"),
    )


def high_value_messages(alerts: DataFrame) -> DataFrame:
    """Build one email per high-value alert."""
    details = {
        "Alert": "alert_id",
        "Payment": "transaction_id",
        "Amount": "amount_text",
        "Your limit": "limit_text",
        "Merchant": "merchant_name",
        "Place": _format_location("city", "country"),
        "Time": "transaction_timestamp",
    }
    intro = "A payment with your card was above the limit set for your account."
    formatted_cols = {
        "amount_text": format_amount("transaction_amount", "currency"),
        "limit_text": format_amount("transaction_limit", "currency"),
    }
    return alerts.withColumns(formatted_cols).select(
        "alert_id",
        col("customer_email").alias("recipient"),
        *formatted_cols,
        _format_value("merchant_name").alias("merchant_html"),
        _format_value(details["Place"]).alias("location_html"),
        format_string("Payment %s is above your limit", "transaction_id").alias(
            "subject"
        ),
        _render_body(intro, details).alias("body"),
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate by `alert_id`, preferring the smallest non-blank email address, if any."""
    non_blank_email = when(trim("customer_email") != "", col("customer_email"))
    normalized = alerts.withColumn("customer_email", non_blank_email)
    # The hash is a deterministic tie-breaker between corrections of the same payment.
    order = asc_nulls_last("customer_email"), xxhash64(
        *alerts.drop("alert_timestamp").columns
    )
    return first_row_per_group(normalized, ["alert_id"], *order)


def _render_body(intro: str, details: Mapping[str, Column | str]) -> Column:
    def render_row(label: Column, value: Column) -> Column:
        return concat(
            lit("<tr><th>"),
            label,
            lit("</th><td>"),
            _format_value(value),
            lit("</td></tr>"),
        )

    name = when(col("customer_name") != "", escape_html("customer_name")).otherwise(
        _DEFAULT_CUSTOMER_NAME
    )
    rows = zip_with(lit(list(details)), array(*details.values()), render_row)
    return concat(
        lit("<html><body><p>Hello "),
        name,
        lit(f",</p><p>{intro}</p><table>"),
        array_join(rows, ""),
        lit(f"</table><p>{_ADVICE}</p></body></html>"),
    )


def _format_location(city_col: str, country_col: str) -> Column:
    return concat_ws(
        ", ", *(coalesce(part, lit(_MISSING)) for part in (city_col, country_col))
    )


def _format_value(value: Column | str) -> Column:
    return coalesce(escape_html(value), lit(_MISSING))
