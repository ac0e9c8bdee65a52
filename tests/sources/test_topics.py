import pytest
from pyspark.errors import SparkRuntimeException

from shoptrail.schemas import MESSAGE_SCHEMA, PURCHASE
from shoptrail.sources.topics import FolderTopics, KafkaTopics, from_kafka_records
from tests.shop import START_TIME, table
from tests.support import assert_rows_equal

TOPIC_MESSAGE_SCHEMA = "topic string, value binary"


def test_publish_appends_messages_to_topic_folders(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path))
    records = [("shop-view", b"a"), ("shop-purchase", b"")]
    for _ in range(2):
        topics.publish(table(spark, TOPIC_MESSAGE_SCHEMA, records))
    assert_rows_equal(topics.read(), records * 2)
    assert {path.name for path in tmp_path.glob("topic=*")} == {
        f"topic={t}" for t, _ in records
    }


def test_null_topic_fails_entire_publish(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="cannot be delivered"):
        topics.publish(
            table(spark, TOPIC_MESSAGE_SCHEMA, [("shop-view", b"a"), (None, b"b")])
        )
    assert topics.read().isEmpty()


def test_kafka_options_use_earliest_offsets_and_acks_all(spark):
    # The broker address is a placeholder; no connection is made.
    custom_options = {"maxOffsetsPerTrigger": "5"}
    topics = KafkaTopics(spark, "broker.invalid:9092", "store", options=custom_options)
    expected = {
        "subscribe": "store-purchase",
        "startingOffsets": "earliest",
        **custom_options,
    }
    assert expected.items() <= topics.source_options(PURCHASE).items()
    assert "maxOffsetsPerTrigger" not in topics.source_options(
        PURCHASE, whole_backlog=True
    )
    assert topics.sink_options()["kafka.acks"] == "all"


def test_converts_kafka_records_to_message_schema(spark):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    messages_df = from_kafka_records(
        table(spark, schema, [(b"{}", "shop-view", 1, 7, START_TIME)])
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert_rows_equal(messages_df, [(7, 1, "shop-view", START_TIME, b"{}")])
