"""Skew handling detects hot keys and distributes them across tasks without changing results."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from tests.builders import (
    at,
    cardholder,
    entry,
    create_dataframe,
    payment,
    session_settings,
    update,
)
from tests.comparison import assert_same_rows, rows
from txwatch.operators import ordered
from txwatch.operators.alerts import MatchConfig
from txwatch.operators.skew import find_hot_keys, join_dimension, join_many_to_many
from txwatch.plans import alerting, upkeep
from txwatch.streaming.watchlist_match import get_state_tables
from txwatch.tables import FRAUD_ALERTS

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def uncoalesced(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return (key, time, id, value) rows with two hot keys, one null, and many tied times."""
    rng = Random(1)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{n}" for n in range(20)]
    return [
        (rng.choice(keys), rng.choice([7, rng.randrange(99)]), n, rng.choice([n, None]))
        for n in range(1200)
    ]


@pytest.fixture
def frame(spark, events) -> DataFrame:
    return create_dataframe(spark, events, "key string, time int, id int, value int")


def max_partition_fraction(df: DataFrame, partition_col) -> float:
    sizes = Counter(row[-1] for row in rows(df.select("*", partition_col)))
    return max(sizes.values()) / sizes.total()


def test_find_hot_keys_returns_only_keys_above_per_task_share(frame):
    assert len(find_hot_keys(frame, ["key"])) == 2
    assert find_hot_keys(frame, ["id"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, frame, how):
    labels = [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)]
    dimension_df = create_dataframe(spark, labels, "key string, label int")
    salted_df = join_dimension(frame, dimension_df, "key", how, spread_by=["id"])
    assert rows(salted_df) == rows(frame.join(dimension_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_skew_on_both_sides_matches_unsalted_join(spark, frame, how):
    labels = [(key, n % 7) for key in ("hot", "k1", None) for n in range(30)] + [
        ("k2", 0)
    ]
    right_df = create_dataframe(spark, labels, "key string, label int")
    salted_df = join_many_to_many(frame, right_df, ["key"], how, spread_by=["id"])
    assert rows(salted_df) == rows(frame.join(right_df, "key", how))


def test_duplicate_customer_rows_are_distributed_across_tasks(
    spark, tables, uncoalesced
):
    for _ in range(40):
        tables.add("cardholders", *[cardholder()] * 50)
    tables.add("cardholder_updates", update(at(0), customer_id="C2"))
    tables.add("card_payments", payment(amount=500.0))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "40"}):
        alerts_df = alerting.high_value_alerts(spark, tables.folder)
        customers_df = upkeep.upsert_cardholders(spark, tables.folder)
        assert (alerts_df.count(), customers_df.count()) == (2000, 2001)
        assert max_partition_fraction(alerts_df, input_file_name()) < 0.4
        assert max_partition_fraction(customers_df, spark_partition_id()) < 0.4


def test_salted_join_rejects_full_outer_join(frame):
    with pytest.raises(ValueError, match="full join"):
        join_dimension(frame, frame, "key", "full")


def test_stream_distributes_hot_customer_across_tasks(spark, tables, uncoalesced):
    tables.add("cardholders", cardholder())
    tables.add(
        "card_payments", *(payment(amount=500.0, kafka_offset=n) for n in range(2000))
    )
    alerts_df = alerting.high_value_alerts(spark, tables.folder)
    assert alerts_df.count() == 2000
    assert max_partition_fraction(alerts_df, input_file_name()) < 0.3


def test_watchlist_match_distributes_hot_card_without_replicating_entries(
    spark, tables, warehouse, uncoalesced
):
    tables.add("cardholders", cardholder())
    tables.add("watchlist_entries", entry(), *(entry(f"other{n}") for n in range(500)))
    tables.add("card_payments", *(payment(kafka_offset=n) for n in range(2000)))
    alerts_df = alerting.fraud_alerts(spark, tables.folder, warehouse.root)
    assert alerts_df.count() == 2000
    assert max_partition_fraction(alerts_df, input_file_name()) < 0.3
    assert [
        warehouse.read(table).count() for table in get_state_tables(FRAUD_ALERTS)
    ] == [2000, 501]


def test_running_aggregates_distribute_hot_key_across_tasks(frame, uncoalesced):
    result_df = ordered.with_running_aggregates(
        frame, ["key"], ["time", "id"], total=ordered.total(col("value"))
    )
    assert max_partition_fraction(result_df, spark_partition_id()) < 0.3


def test_running_aggregates_match_reference_implementation(frame, events):
    value_col = col("value")
    result_df = ordered.with_running_aggregates(
        frame,
        ["key"],
        ["time", "id"],
        total=ordered.total(value_col),
        highest=ordered.running_max(value_col, includes_own_row=False),
        previous=ordered.forward_fill(value_col, includes_own_row=False),
        next=ordered.backward_fill(value_col),
    )
    expected = []
    sorted_events = sorted(events, key=lambda event: (str(event[0]), *event[1:3]))
    for _, members in groupby(sorted_events, key=lambda event: event[0]):
        group = list(members)
        for index, event in enumerate(group):
            preceding, through_current, from_current = (
                [other[3] for other in window if other[3] is not None]
                for window in (group[:index], group[: index + 1], group[index:])
            )
            total = sum(through_current) if through_current else None
            fill_values = next(reversed(preceding), None), next(
                iter(from_current), None
            )
            expected.append((*event, total, max(preceding, default=None), *fill_values))
    assert_same_rows(rows(result_df), expected)


def test_trailing_sums_exclude_ties_and_include_window_start(frame, events):
    timestamped_df = frame.withColumn("time", timestamp_seconds("time"))
    lookback = timedelta(seconds=10)
    sums_df = ordered.with_trailing_sums(
        timestamped_df, ["key"], "time", lookback, ["id"], earlier=lit(1)
    )
    assert dict(rows(sums_df, "id", "earlier")) == {
        event_id: sum(
            other[0] == key and time - 10 <= other[1] < time for other in events
        )
        for key, time, event_id, _ in events
    }


def test_as_of_join_matches_latest_change_at_or_before_event(spark, frame, events):
    changes = [(key, time) for key in ("hot", "k1", None) for time in range(7, 99, 9)]
    changes_df = create_dataframe(spark, changes, "key string, since int")
    joined_df = ordered.as_of_join(frame, changes_df, "key", "time", "since", ["id"])
    assert dict(rows(joined_df, "id", "since")) == {
        event_id: max(
            (t for k, t in changes if key and k == key and t <= time), default=None
        )
        for key, time, event_id, _ in events
    }


def test_tied_scores_get_same_rank(frame, events):
    assert dict(rows(ordered.with_rank(frame, "time", "rank"), "id", "rank")) == {
        event_id: 1 + sum(other[1] > time for other in events)
        for _, time, event_id, _ in events
    }


@pytest.mark.parametrize("tasks, salts", [(9, 3), (400, 20), (10_000, 100)])
def test_stream_join_salt_count_scales_with_shuffle_partitions(spark, tasks, salts):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        assert MatchConfig().sized_for(spark).salts == salts
