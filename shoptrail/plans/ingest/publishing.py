"""Producer jobs: enrich shop logs into events and publish them to their topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators.messages import decode, encode
from shoptrail.operators.shop_logs import (
    CATALOG_TO_EVENT_FIELD,
    ProductLookup,
    enrich_checkouts,
    publish_logs,
)
from shoptrail.plans.inputs import product_catalog
from shoptrail.schemas import DEVICE_FIELDS, KINDS, PURCHASE
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.sources.tables import read_events, read_table, save_table
from shoptrail.sources.topics import FolderTopics, Topics


def attach_product_attributes(
    spark: SparkSession, data_dir: str, catalog_file: str | None = None
) -> DataFrame:
    """Enrich each page hit with its product's name, price, category, currency and section.

    Duplicate SKUs use their first catalog line. Hits with no catalog match get null attributes.
    """
    products = ProductLookup(product_catalog(spark, data_dir, catalog_file))
    hits = read_table(spark, data_dir, "page_hits")
    return products.attach(hits).select("hit_id", *CATALOG_TO_EVENT_FIELD.values())


def attach_view_context(
    spark: SparkSession, data_dir: str, catalog_file: str | None = None
) -> DataFrame:
    """Enrich each checkout with its total amount and its view's visitor, product and device."""
    enriched = enrich_checkouts(
        read_table(spark, data_dir, "checkouts"),
        read_table(spark, data_dir, "page_hits"),
        ProductLookup(product_catalog(spark, data_dir, catalog_file)),
    )
    checkout_cols = ["checkout_id", "timestamp", "quantity", "response_code"]
    context_cols = [
        "view_found",
        "ip",
        "user_id",
        *CATALOG_TO_EVENT_FIELD.values(),
        *DEVICE_FIELDS,
    ]
    return enriched.select(*checkout_cols, *context_cols, "total_amount")


def _parse_published_messages(messages: DataFrame) -> DataFrame:
    """Decode view or purchase messages into topic and fields, keeping the raw timestamp string."""
    return decode(messages, PURCHASE, keep=["topic"], time_as_text=True)


def publish_shop_events(
    spark: SparkSession,
    data_dir: str,
    topics: Topics | None = None,
    catalog_file: str | None = None,
) -> DataFrame:
    """Publish page hits and checkouts as enriched view and purchase messages, and read them back.

    ``topics`` sets the sink (Kafka or a directory) and the topic prefix. Failed requests and
    duplicates are also published. The job fails if any message cannot be delivered.
    """
    topics = topics or FolderTopics(spark, resolve_job_folder(spark, None, "topics"))
    publish_logs(
        read_table(spark, data_dir, "page_hits"),
        read_table(spark, data_dir, "checkouts"),
        product_catalog(spark, data_dir, catalog_file),
        topics,
    )
    return _parse_published_messages(topics.read())


def replay_archive_to_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Replay each archived event to the topic named by its ``event`` field.

    Events with no known topic are written to ``<output>/unroutable`` and returned with a null
    topic.
    """
    output_dir = resolve_job_folder(spark, output, "replay")
    topics = topics or FolderTopics(spark, f"{output_dir}/topics")
    views, purchases = (
        encode(read_events(spark, data_dir, kind), kind, topics.prefix)
        for kind in KINDS
    )
    messages = views.unionByName(purchases)
    has_topic = col("topic").isNotNull()
    if isinstance(topics, FolderTopics):
        unroutable = topics.publish_or_set_aside(messages, f"{output_dir}/unroutable")
    else:
        # A single write cannot target both a broker and a directory.
        unroutable = save_table(messages.filter(~has_topic), f"{output_dir}/unroutable")
        topics.publish(messages.filter(has_topic))
    return _parse_published_messages(topics.read().unionByName(unroutable))
