"""Shared DuckDB CTEs and expressions used by the `*_SQL` constants.

The archived tables must be registered as views with the same names. Timestamps are returned in
UTC, without a time zone.
"""

from txwatch.schemas import PAYMENT_SCHEMA, WATCHLIST_ENTRY_SCHEMA

_TYPED_FIELD_SQL = {
    "amount": """CASE WHEN json_type(payload, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR (payload ->> '$.amount') IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast(payload ->> '$.amount' AS DOUBLE) END""",
    "is_international": """CASE WHEN json_type(payload, '$.is_international') = 'BOOLEAN'
        THEN (payload ->> '$.is_international') = 'true' END""",
}
_PAYMENT_FIELDS_SQL = ", ".join(
    _TYPED_FIELD_SQL.get(name, f"payload ->> '$.{name}'") + f" AS {name}"
    for name in PAYMENT_SCHEMA.names
)
_ENTRY_FIELDS_SQL = ", ".join(
    f"if(json_type(payload, '$.{name}') IN ('OBJECT', 'ARRAY'), NULL, payload ->> '$.{name}')"
    f" AS {name}"
    for name in WATCHLIST_ENTRY_SCHEMA.names
)

LISTING_TIME_SQL = r"""CASE WHEN regexp_full_match(effective_from, '\d\d-\w{3}-\d{4} \d\d:\d\d:\d\d')
    THEN try_strptime(effective_from, '%d-%b-%Y %H:%M:%S') END"""

FINITE_TOTAL_SQL = "round(sum(amount) FILTER (isfinite(amount)), 5)"

# CTEs for stored payments and watchlist entries, plus the derived alerts and window counts.
STORED_CTES = rf"""
WITH RECURSIVE payments AS (
    SELECT * REPLACE (timezone('UTC', kafka_timestamp) AS kafka_timestamp),
        CASE
            WHEN NOT regexp_matches(transaction_timestamp, '^ *\d{{4}}-\d\d-\d\d') THEN NULL
            WHEN regexp_matches(transaction_timestamp, ':.*(Z|[+-][\d:]+) *$')
                THEN timezone('UTC', try_cast(trim(transaction_timestamp) AS TIMESTAMPTZ))
            ELSE try_cast(trim(transaction_timestamp) AS TIMESTAMP)
        END AS event_time
    FROM card_payments
), timed AS (
    SELECT * FROM payments WHERE event_time IS NOT NULL
), watchlist AS (
    SELECT * REPLACE (
        upper(watchlist_id) AS watchlist_id, upper(status) AS status,
        upper(risk_level) AS risk_level, upper(action) AS action,
        {LISTING_TIME_SQL} AS effective_from,
        timezone('UTC', ingestion_timestamp) AS ingestion_timestamp)
    FROM watchlist_entries
), fraud AS (
    SELECT 'FRAUD-' || transaction_id || '-' || watchlist_id AS alert_id,
        'FRAUD_WATCHLIST_MATCH' AS alert_type, p.*, email AS customer_email,
        concat_ws(' ', first_name, last_name) AS customer_name,
        w.* EXCLUDE (status, city, country), w.city AS watchlist_city,
        w.country AS watchlist_country
    FROM payments p
    JOIN watchlist w ON card_number = watchlist_id
    JOIN cardholders c ON p.customer_id = c.customer_id
), high_value AS (
    SELECT 'ALERT-' || transaction_id AS alert_id, 'HIGH_VALUE_TRANSACTION' AS alert_type, p.*,
        email AS customer_email, concat_ws(' ', first_name, last_name) AS customer_name,
        transaction_limit
    FROM payments p
    JOIN cardholders c ON p.customer_id = c.customer_id AND amount > transaction_limit
), watermark AS (
    SELECT max(event_time) - INTERVAL 5 MINUTE FROM timed
), minutes AS (
    SELECT date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS transaction_count
    FROM timed WHERE window_end <= (FROM watermark) GROUP BY ALL
), slides AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(back) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end
    FROM (SELECT *, unnest(range(5)) AS back FROM timed) WHERE window_end <= (FROM watermark)
)"""

# Matches one hex-encoded UTF-8 character, which may be truncated.
_UTF8_HEX_PATTERN = "[CD].(?:[89AB].)?|E.(?:[89AB].){0,2}|F[0-4](?:[89AB].){0,3}|.."

# CTEs that parse the raw payment and watchlist feeds.
FEED_CTES = rf"""
WITH decoded AS (
    SELECT *, coalesce(try(decode(message_value)), array_to_string(
        [coalesce(try(decode(unhex(code))), chr(65533))
         FOR code IN regexp_extract_all(hex(message_value), '{_UTF8_HEX_PATTERN}')], '')) AS value
    FROM card_messages
), messages AS (
    SELECT {_PAYMENT_FIELDS_SQL}, kafka_topic, kafka_partition, kafka_offset,
        timezone('UTC', kafka_timestamp) AS kafka_timestamp, value, payload
    FROM (SELECT *, if(try(json_type(value)) = 'OBJECT', value, NULL) AS payload FROM decoded)
), accepted AS (
    SELECT * EXCLUDE (value, payload) FROM messages
    WHERE (transaction_id || customer_id || card_number || merchant_id) IS NOT NULL
), lines AS (
    SELECT {_ENTRY_FIELDS_SQL}, *, NOT regexp_matches(line_text, '\S') AS is_blank
    FROM (SELECT *, if(try(json_type(line_text)) = 'OBJECT', line_text, NULL) AS payload
          FROM watchlist_lines)
), members AS (
    SELECT file_name, line_number, field_name, json_type(payload -> field_name) AS json_type,
        payload ->> field_name AS value_text, field_name IN {WATCHLIST_ENTRY_SCHEMA.names} AS is_known
    FROM (SELECT *, unnest(json_keys(payload)) AS field_name FROM lines)
), strays AS (
    SELECT * FROM members WHERE NOT is_known OR json_type IN ('OBJECT', 'ARRAY')
)"""
