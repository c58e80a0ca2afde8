"""Graph analysis of cards connected by shared payment devices."""

from pyspark.sql import DataFrame, SparkSession

from txwatch.operators import graph
from txwatch.plans.inputs import Inputs

_LINKS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT card_number, device_id,
        (card_number IN (SELECT upper(watchlist_id) FROM watchlist_entries)) IS TRUE AS is_listed
    FROM card_payments
    WHERE payment_channel IN ('ONLINE', 'MOBILE') AND card_number <> '' AND device_id <> ''
), neighbours AS (
    SELECT DISTINCT a.card_number, b.card_number AS neighbour
    FROM links a JOIN links b USING (device_id) WHERE a.card_number <> b.card_number
)"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud rings as connected components of cards that share devices.

    A watchlisted card makes its whole ring suspicious, so each ring includes a count of such cards.
    """
    return graph.find_fraud_rings(_load_device_links(spark, data_dir))


FRAUD_RINGS_SQL = f"""{_LINKS}, reached AS (
    SELECT card_number, card_number AS origin FROM neighbours
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (card_number)
    WHERE origin < neighbour
), members AS (
    SELECT card_number, min(origin) AS ring_id FROM reached GROUP BY ALL
), rings AS (
    SELECT ring_id, count(DISTINCT card_number) AS ring_cards,
        count(DISTINCT device_id) AS ring_devices,
        count(DISTINCT card_number) FILTER (is_listed) AS listed_cards
    FROM members JOIN links USING (card_number) GROUP BY ALL
)
SELECT * FROM members JOIN rings USING (ring_id)"""


def watchlist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's distance to the nearest watchlisted card, in shared-device hops.

    Cards one hop away are the strongest candidates for the watchlist.
    """
    return graph.distances_to_listed_cards(_load_device_links(spark, data_dir))


WATCHLIST_DISTANCE_SQL = f"""{_LINKS},
reached(card_number, hops, nearest_listed) USING KEY (card_number) AS (
    SELECT DISTINCT card_number, 0, card_number FROM links WHERE is_listed
    UNION ALL
    SELECT neighbour, hops + 1, min(nearest_listed) FROM reached JOIN neighbours USING (card_number)
    WHERE neighbour NOT IN (SELECT card_number FROM recurring.reached) GROUP BY neighbour, hops
)
SELECT * FROM reached"""


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score card and device risk using personalized PageRank seeded with watchlisted cards.

    Unlike hop distance, the score increases with more links and is diluted by high-degree devices.
    """
    return graph.propagate_risk(_load_device_links(spark, data_dir))


RISK_PROPAGATION_SQL = f"""{_LINKS}, edges AS (
    SELECT 'CARD' AS node_type, card_number AS node_id, is_listed::DOUBLE AS start,
        'DEVICE' AS from_type, device_id AS from_id
    FROM links
    UNION ALL
    SELECT 'DEVICE', device_id, 0, 'CARD', card_number FROM links
), scores AS (
    SELECT 0 AS step, node_type, node_id, start AS risk, count(*) AS degree FROM edges GROUP BY ALL
    UNION ALL
    SELECT step + 1, e.node_type, e.node_id, 0.15 * start + 0.85 * sum(risk / degree), count(*)
    FROM edges e JOIN scores s ON from_type = s.node_type AND from_id = s.node_id
    WHERE step < 10 GROUP BY step, e.node_type, e.node_id, start
)
SELECT node_type, node_id, risk FROM scores WHERE step = 10"""


def _load_device_links(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Inputs(spark, data_dir)
    return graph.device_links(data.payments(), data.watchlist())
