"""Tests for Kafka source connection settings. The host and credentials are dummy values."""

import json
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import lit

from tests.builders import message
from txwatch.plans import intake
from txwatch.sources.kafka import KafkaConnection, live_topic

SETTINGS = {
    "bootstrap_servers": "broker.test:9092",
    "topic": "payments",
    "api_key": "made-up-key",
    "api_secret": 'made"up\\secret',
}


def test_reader_uses_sasl_ssl_and_starts_at_earliest_offset():
    mock_spark = MagicMock()
    live_topic(mock_spark, KafkaConnection.from_json(json.dumps(SETTINGS)))
    mock_spark.readStream.format.assert_called_once_with("kafka")
    options = mock_spark.readStream.format().options.call_args.kwargs
    assert options["kafka.bootstrap.servers"] == "broker.test:9092"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "payments",
        "earliest",
    )
    assert options["kafka.sasl.jaas.config"].endswith(r'password="made\"up\\secret";')


def test_repr_omits_credentials():
    assert "made" not in repr(KafkaConnection(**SETTINGS))


def test_error_lists_missing_settings():
    with pytest.raises(ValueError, match="lacks topic, api_secret"):
        KafkaConnection.from_json(
            json.dumps(SETTINGS | {"topic": None, "api_secret": ""})
        )


def test_job_reads_live_topic_when_connection_is_provided(tables, expect, monkeypatch):
    def fake_live_topic(spark, kafka_connection: KafkaConnection):
        return tables.topic().withColumn(
            "topic", lit(kafka_connection.bootstrap_servers)
        )

    monkeypatch.setattr(intake, "live_topic", fake_live_topic)
    tables.add(
        "card_messages", message(None, kafka_offset=4), message(None, kafka_offset=9)
    )
    connection = KafkaConnection(**SETTINGS)
    expect("kafka_source", ("broker.test:9092", 0, 2, 4, 10), connection=connection)
