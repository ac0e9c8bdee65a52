"""Consumer jobs: decode raw messages into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.messages import decode
from shoptrail.schemas import MESSAGE_KEYS, PURCHASE, VIEW
from shoptrail.sources.tables import read_messages


def decode_view_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each view message into its partition, offset and the 14 view fields."""
    return decode(read_messages(spark, data_dir, VIEW), VIEW, keep=MESSAGE_KEYS)


def decode_purchase_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each purchase message into its partition, offset and the 19 purchase fields."""
    return decode(read_messages(spark, data_dir, PURCHASE), PURCHASE, keep=MESSAGE_KEYS)
