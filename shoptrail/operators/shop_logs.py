"""Enrich the shop's raw page hit and checkout logs into view and purchase events."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shoptrail.functions.money import line_amount
from shoptrail.operators.catalog import ATTRIBUTE_COLUMNS, deduplicate_by_sku
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.messages import encode
from shoptrail.operators.time_joins import asof_join
from shoptrail.schemas import DEVICE_FIELDS, PURCHASE, VIEW
from shoptrail.sources.topics import Topics

# Maps catalog columns to event fields.
CATALOG_TO_EVENT_FIELD = {
    "sku": "product_id",
    "name": "product_name",
    "price": "product_price",
    "terms": "product_category",
    "currency": "currency",
    "section": "product_section",
}
_VIEW_CONTEXT_FIELDS = ("ip", "user_id", "product_id", *DEVICE_FIELDS)


class ProductLookup:
    """A reusable lookup table of catalog products, deduplicated by SKU."""

    def __init__(self, catalog: DataFrame):
        products = deduplicate_by_sku(catalog).withColumnsRenamed(
            CATALOG_TO_EVENT_FIELD
        )
        self._products = Lookup(products, "products")

    def attach(self, df: DataFrame) -> DataFrame:
        """Add name, price, category, currency and section; all null for an unknown product."""
        return self._products.onto(df, "product_id", "left")


def join_products_as_of(hits: DataFrame, offers: DataFrame) -> DataFrame:
    """Add product attributes from the highest-precedence offer delivered as of each hit's time."""
    best_offer = F.max(struct("delivery", *ATTRIBUTE_COLUMNS))
    versions = offers.groupBy(
        "sku", col("delivery.delivered_at").alias("timestamp")
    ).agg(
        best_offer["delivery"]["file_id"].alias("event_id"),
        *(best_offer[n].alias(n) for n in ATTRIBUTE_COLUMNS),
    )
    fields = [CATALOG_TO_EVENT_FIELD[name] for name in ATTRIBUTE_COLUMNS]
    versions = versions.withColumnsRenamed(CATALOG_TO_EVENT_FIELD)
    enriched = asof_join(hits, versions, ["product_id"], carry=fields)
    return enriched.select(*hits.columns, *(f"nearest.{name}" for name in fields))


def _join_hit_fields(
    checkouts: DataFrame, hits: DataFrame, fields: Iterable[str]
) -> DataFrame:
    checkout_hit_ids = checkouts.select("hit_id").distinct()
    contexts = (
        hits.select("hit_id", *dict.fromkeys(fields))
        .dropDuplicates(["hit_id"])
        .join(checkout_hit_ids, "hit_id")
        .withColumn("view_found", lit(True))
    )
    enriched = Lookup(contexts, "view-contexts").onto(checkouts, "hit_id", "left")
    return enriched.fillna({"view_found": False})


def enrich_checkouts(
    checkouts: DataFrame, hits: DataFrame, products: ProductLookup | None = None
) -> DataFrame:
    """Enrich each checkout with its hit's user, product and device fields, and ``total_amount``.

    If ``products`` is omitted, ``hits`` must already contain the product attributes. ``view_found``
    indicates whether a matching hit exists. Hits are deduplicated by ``hit_id``.
    """
    if products:
        enriched = products.attach(
            _join_hit_fields(checkouts, hits, _VIEW_CONTEXT_FIELDS)
        )
    else:
        fields = [*_VIEW_CONTEXT_FIELDS, *CATALOG_TO_EVENT_FIELD.values()]
        enriched = _join_hit_fields(checkouts, hits, fields)
    return enriched.withColumn("total_amount", line_amount())


def publish_events(views: DataFrame, purchases: DataFrame, topics: Topics) -> None:
    """Publish one message per enriched event to the topic for its event type."""
    views, purchases = (
        encode(df.withColumn("event", lit(event_type.name)), event_type, topics.prefix)
        for event_type, df in ((VIEW, views), (PURCHASE, purchases))
    )
    topics.publish(views.unionByName(purchases))


def publish_logs(
    hits: DataFrame, checkouts: DataFrame, catalog: DataFrame, topics: Topics
) -> None:
    """Publish one view message per hit and one purchase message per checkout."""
    products = ProductLookup(catalog)
    publish_events(
        products.attach(hits), enrich_checkouts(checkouts, hits, products), topics
    )
