"""Live and recorded sources for the payment topic. Both use Spark's Kafka source schema."""

import json
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class KafkaConnection:
    """Kafka broker, topic and authentication settings. There are no default credentials."""

    bootstrap_servers: str
    topic: str
    api_key: str = field(repr=False)
    api_secret: str = field(repr=False)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse the four required settings from a JSON object, such as a secret store value."""
        settings = json.loads(text)
        missing = [name for name in cls.__dataclass_fields__ if not settings.get(name)]
        if missing:
            raise ValueError(f"The Kafka connection lacks {', '.join(missing)}")
        return cls(**{name: settings[name] for name in cls.__dataclass_fields__})

    def options(self) -> dict[str, str]:
        """Return reader options for SASL/PLAIN over TLS, starting at the earliest offset."""
        credentials = f"username={_quote_jaas_value(self.api_key)} password={_quote_jaas_value(self.api_secret)}"
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULE} required {credentials};",
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }


def live_topic(
    spark: SparkSession,
    connection: KafkaConnection,
    records_per_task: int = 1_000_000,
    records_per_batch: int = 4_000_000_000,
) -> DataFrame:
    """Subscribe to the topic. A restarted job resumes from its checkpointed offsets.

    Messages are keyed by customer, so partitions can be skewed; `records_per_task` splits a large
    partition across tasks. A backlog larger than `records_per_batch` is committed over several
    micro-batches. Requires Spark's Kafka connector package.
    """
    options = {
        **connection.options(),
        "maxRecordsPerPartition": str(records_per_task),
        "maxOffsetsPerTrigger": str(records_per_batch),
    }
    return spark.readStream.format("kafka").options(**options).load()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert archived `card_messages` rows to the Kafka source schema."""
    return messages.selectExpr(
        "message_key AS key",
        "message_value AS value",
        "kafka_topic AS topic",
        "kafka_partition AS partition",
        "kafka_offset AS offset",
        "kafka_timestamp AS timestamp",
        "timestamp_type AS timestampType",
    )


def _quote_jaas_value(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
