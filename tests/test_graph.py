"""Test graph algorithms on topologies the sample data lacks: long chains and many components."""

from itertools import pairwise
from random import Random

import pytest

from tests.builders import entry, create_dataframe, payment
from tests.comparison import rows
from txwatch.operators import graph
from txwatch.plans import networks


def test_connected_components_match_disjoint_set_reference(spark):
    rng = Random(1)
    chain = list(pairwise(rng.sample(range(100), 100)))
    star = [(399, leaf) for leaf in range(300, 399)]
    edges = (
        chain + star + star + [tuple(rng.sample(range(100, 300), 2)) for _ in range(90)]
    )
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    actual_df = graph.connected_components(
        create_dataframe(spark, edges, "a int, b int")
    )
    assert sorted(rows(actual_df)) == sorted(
        (node, min(nodes)) for node, nodes in components.items()
    )


def test_distance_and_risk_along_chain_of_shared_devices(spark, tables):
    # Card numbers and device IDs overlap but must be treated as distinct nodes.
    edges = [
        (str(card), str(device)) for device in range(6) for card in (device, device + 1)
    ]
    tables.add(
        "card_payments",
        *(
            payment(card_number=c, device_id=d, payment_channel="ONLINE")
            for c, d in edges
        ),
    )
    tables.add("watchlist_entries", entry("0"), entry("6"), entry("unlinked"))
    assert rows(networks.watchlist_distance(spark, tables.folder)) == [
        (str(card), min(card, 6 - card), "0" if card <= 3 else "6") for card in range(7)
    ]
    risks = rows(networks.risk_propagation(spark, tables.folder), "risk")
    assert len(risks) == 13
    assert sum(risk for (risk,) in risks) == pytest.approx(2)


def test_long_chain_traversal_writes_once_per_hop(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph, "scratch_folder", lambda _: str(tmp_path))
    chain = [
        (f"{card:02}", f"D{n}", card == 0) for n in range(40) for card in (n, n + 1)
    ]
    edges_df = create_dataframe(
        spark, chain, "card_number string, device_id string, is_listed boolean"
    )
    assert rows(graph.distances_to_listed_cards(edges_df.coalesce(1))) == [
        (f"{n:02}", n, "00") for n in range(41)
    ]
    assert len(list(tmp_path.iterdir())) == 42
    assert spark.read.parquet(f"{tmp_path}/hops=40").count() == 1
