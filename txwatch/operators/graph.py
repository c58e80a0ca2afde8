"""Card-device graph algorithms: fraud rings, shortest paths and risk propagation.

No step collects adjacency lists or generates card pairs per device, so cost stays linear in the
number of edges even when millions of cards share a default device id. Iterations are checkpointed
to shared storage, so losing an executor only repeats the work since the last checkpoint.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from txwatch.operators.payments import REMOTE_CHANNELS
from txwatch.operators.skew import (
    find_hot_keys,
    join_dimension,
    replicate_per_salt,
    with_salt,
    salts_per_key,
)
from txwatch.operators.watchlist import listed_cards
from txwatch.storage.scratch import materialize, scratch_folder

_LINK = ("card_number", "device_id")
_NODE = ["node_type", "node_id"]
_STEPS_PER_CHECKPOINT = 5


def device_links(payments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return distinct card-device pairs from remote payments, with the card's `is_listed` flag."""
    remote_payments = payments.filter(col("payment_channel").isin(*REMOTE_CHANNELS))
    pairs = (
        remote_payments.filter("card_number != '' AND device_id != ''")
        .select(*_LINK)
        .distinct()
    )
    links = join_dimension(
        pairs,
        listed_cards(watchlist),
        "card_number",
        "left",
        spread_by=_LINK,
        skew_from=remote_payments,
    )
    return materialize(links.fillna(False, "is_listed"))


def find_fraud_rings(links: DataFrame) -> DataFrame:
    """Return each card connected to another through shared devices, with its ring id and size."""
    # Linking each card to its device's minimum card number preserves connectivity with few edges.
    hubs = links.groupBy("device_id").agg(F.min("card_number").alias("hub"))
    hub_links = materialize(join_dimension(links, hubs, "device_id", spread_by=_LINK))
    components = connected_components(
        hub_links.filter("card_number != hub").select("card_number", "hub")
    )
    # Attribute each device to its hub card only, so it is counted exactly once in its ring.
    cards = hub_links.groupBy("card_number").agg(
        expr("count_if(card_number = hub) AS devices"),
        expr("bool_or(is_listed) AS is_listed"),
    )
    members = cards.join(components.toDF("card_number", "ring_id"), "card_number")
    members = materialize(members)
    ring_stats = members.groupBy("ring_id").agg(
        expr("count(*) AS ring_cards"),
        expr("sum(devices) AS ring_devices"),
        expr("count_if(is_listed) AS listed_cards"),
    )
    members_with_stats = join_dimension(
        members, ring_stats, "ring_id", spread_by=["card_number"]
    )
    return members_with_stats.select("card_number", *ring_stats.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its connected component as `root`.

    The graph must be undirected with no self-loops. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond", until every component is a
    star. The edge count never grows, and a path of length n takes about log(n) iterations.
    """

    def with_min_neighbour(pairs: DataFrame) -> DataFrame:
        min_neighbours = pairs.groupBy("node").agg(
            expr("least(node, min(neighbour)) AS smallest")
        )
        return join_dimension(pairs, min_neighbours, "node", spread_by=["neighbour"])

    edges = edges.toDF("node", "neighbour")
    while True:
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        # Convergence check: in a star, every edge has its neighbourhood's minimum as an endpoint.
        observation = Observation()
        unconverged_count = expr(
            "count_if(smallest NOT IN (node, neighbour)) AS loose_edges"
        )
        edges = materialize(
            with_min_neighbour(symmetric_edges)
            .observe(observation, unconverged_count)
            .filter("neighbour > node")
            .selectExpr("neighbour AS node", "smallest AS neighbour")
        )
        if not observation.get.get("loose_edges"):
            break
        small_star = with_min_neighbour(edges).selectExpr(
            "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
        )
        edges = materialize(small_star.distinct())
    members = edges.selectExpr(
        "explode(array(node, neighbour)) AS node", "neighbour AS root"
    )
    return members.distinct()


def distances_to_listed_cards(links: DataFrame) -> DataFrame:
    """Return each reachable card's nearest watchlisted card and hop count over shared devices.

    Runs a multi-source breadth-first search, breaking ties by smallest card number. Each iteration
    writes the shrinking set of remaining links, with the newly visited cards marked.
    """
    spark = links.sparkSession
    scratch_dir = scratch_folder(links.sparkSession)
    salts = {key: salts_per_key(find_hot_keys(links, [key]), [key]) for key in _LINK}

    def with_min_per_key(
        rows: DataFrame, sources: DataFrame, key: str, value_col: str, output_col: str
    ):
        min_values = (
            sources.filter(isnotnull(value_col))
            .groupBy(key)
            .agg(F.min(value_col).alias(output_col))
        )
        salted = with_salt(rows, salts[key], _LINK)
        replicated = replicate_per_salt(min_values, salts[key])
        return salted.join(replicated, [key, "salt"], "left").drop("salt")

    # A device used by only one card cannot connect it to another.
    shared_devices = links.groupBy("device_id").count().filter("count > 1")
    remaining = (
        join_dimension(links, shared_devices, "device_id", "left", spread_by=_LINK)
        .filter("is_listed OR count > 1")
        .selectExpr(*_LINK, "if(is_listed, card_number, NULL) AS nearest_listed")
    )
    reader = spark.read.schema(remaining.schema)
    for hops in count():
        remaining.write.parquet(f"{scratch_dir}/hops={hops}")
        checkpoint = reader.parquet(f"{scratch_dir}/hops={hops}")
        if checkpoint.filter("nearest_listed IS NOT NULL").isEmpty():
            break
        unvisited = checkpoint.filter("nearest_listed IS NULL").select(*_LINK)
        candidates = with_min_per_key(
            unvisited, checkpoint, "device_id", "nearest_listed", "offer"
        )
        # Each device is traversed once, so null it out and keep its rows only to mark visited cards.
        remaining = with_min_per_key(
            candidates, candidates, "card_number", "offer", "nearest_listed"
        ).selectExpr(
            "card_number",
            "if(offer IS NULL, device_id, NULL) AS device_id",
            "nearest_listed",
        )
    visited = spark.read.parquet(scratch_dir).filter("nearest_listed IS NOT NULL")
    return visited.select("card_number", "hops", "nearest_listed").distinct()


def propagate_risk(
    links: DataFrame, num_iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score every card and device with personalised PageRank seeded from watchlisted cards.

    In each iteration, nodes split their risk evenly among their neighbours and watchlisted cards
    receive the restart mass, so the total risk always equals the number of watchlisted cards.
    """
    edges = links.selectExpr("""stack(2,
           'CARD', card_number, 'DEVICE', device_id, 0D,
           'DEVICE', device_id, 'CARD', card_number, double(is_listed)
           ) AS (node_type, node_id, to_type, to_id, start)""")
    salts = salts_per_key(find_hot_keys(edges, _NODE), _NODE)
    edges = with_salt(edges, salts, ["to_id"])

    def aggregate_messages(messages: DataFrame, risk_expr: str) -> DataFrame:
        # A node receives one message per neighbour, so the message count is its degree.
        received = messages.groupBy("to_type", "to_id").agg(
            expr(risk_expr), F.count("*")
        )
        return received.toDF(*_NODE, "risk", "degree")

    scores = aggregate_messages(edges, "max(start)")
    for iteration in range(1, num_iterations + 1):
        messages = edges.join(replicate_per_salt(scores, salts), [*_NODE, "salt"])
        scores = aggregate_messages(
            messages, f"(1 - {damping}D) * max(start) + {damping}D * sum(risk / degree)"
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.drop("degree")
