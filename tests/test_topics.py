"""Tests for publishing to and reading from topics. Kafka tests use no broker and check only the connector setup."""

from unittest.mock import Mock

from footfall.operators.messages import EVENT_COLUMNS, parse_messages
from footfall.sources.datasets import read_table
from footfall.sources.topics import FolderTopic, KafkaTopic
from tests.building import at, make_df
from tests.comparing import assert_same_rows

# Dummy broker settings.
TOPIC = KafkaTopic(
    "broker.example:9092",
    "clicks",
    max_batch=5000,
    options={"kafka.security.protocol": "SSL"},
)


def test_publishing_twice_appends_duplicate_events(spark, awkward_dir, tmp_path):
    events = read_table(spark, awkward_dir, "click_events")
    topic = FolderTopic(str(tmp_path))
    topic.publish(events)
    topic.publish(events)
    assert_same_rows(
        parse_messages(topic.read(spark)).select(*EVENT_COLUMNS), events.union(events)
    )


def test_forwarded_payloads_parse_identically_even_if_malformed_or_multiline(
    spark, awkward_dir, tmp_path
):
    messages = read_table(spark, awkward_dir, "click_messages")
    topic = FolderTopic(str(tmp_path))
    topic.forward(messages)
    assert_same_rows(
        *(
            parse_messages(log).select(*EVENT_COLUMNS)
            for log in (topic.read(spark), messages)
        )
    )


def test_kafka_stream_reads_from_earliest_offset_on_all_cores_with_message_schema(
    spark,
):
    rows = [(0, partition, 7, at("10:00:00"), b"{}") for partition in (0, 1)]
    messages = make_df(spark, "partitioned_messages", rows).drop("record_id")
    session = Mock()
    session.sparkContext.defaultParallelism = 64
    reader = session.readStream.format.return_value
    reader.options.return_value.load.return_value = messages.toDF(
        "partition", "offset", "timestamp", "value"
    )

    assert_same_rows(TOPIC.stream(session), messages)
    session.readStream.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "5000",
    }


def test_kafka_write_options_enable_batching_and_require_all_acks():
    assert TOPIC.write_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "topic": "clicks",
        "kafka.linger.ms": "10",
        "kafka.batch.size": "16384",
        "kafka.acks": "all",
    }
