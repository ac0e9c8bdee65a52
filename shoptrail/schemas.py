"""View and purchase event definitions, and the shop's table schemas."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE, _TIME = DoubleType(), TimestampType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Wire format: all fields of a purchase message, in order. View messages omit ORDER_FIELDS.
_EVENT_TYPES = {
    "timestamp": _TIME,
    "event": _TEXT,
    "ip": _TEXT,
    "user_id": _TEXT,
    "product_id": _TEXT,
    "product_name": _TEXT,
    "product_price": _DOUBLE,
    "product_category": _TEXT,
    "currency": _TEXT,
    "product_section": _TEXT,
    "quantity": _INT,
    "response_code": _INT,
    "device_type": _TEXT,
    "os": _TEXT,
    "browser": _TEXT,
    "payment_method": _TEXT,
    "total_amount": _DOUBLE,
    "shipping_method": _TEXT,
    "shipping_cost": _INT,
}
ORDER_FIELDS = (
    "quantity",
    "payment_method",
    "total_amount",
    "shipping_method",
    "shipping_cost",
)
DEVICE_FIELDS = ("device_type", "os", "browser")
PLACE_FIELDS = ("city", "region", "country", "loc")
COUNT_KEYS = ("country", "product_category")
MESSAGE_KEYS = ("partition_id", "msg_offset")
VISITOR_PRODUCT_KEYS = ("user_id", "product_id")


def _event_types(*names: str) -> dict[str, DataType]:
    return {name: _EVENT_TYPES[name] for name in names}


@dataclass(frozen=True)
class EventKind:
    """Schema and processing configuration for one event type (view or purchase)."""

    name: str
    fields: tuple[str, ...]
    money_fields: tuple[str, ...]
    request_fields: tuple[str, ...]
    count_column: str
    has_revenue: bool = False

    @property
    def schema(self) -> StructType:
        return _schema(**_event_types(*self.fields))

    @property
    def measures(self) -> StructType:
        """Schema of the measure columns aggregated per key for this event type."""
        revenue = {"revenue": DecimalType(38, 2)} if self.has_revenue else {}
        return _schema(**{self.count_column: _LONG}, **revenue)

    @property
    def count_schema(self) -> StructType:
        keys = _schema(batch_id=_LONG, **dict.fromkeys(COUNT_KEYS, _TEXT))
        return StructType([*keys, *self.measures])

    def schema_of(self, fields: Iterable[str]) -> StructType:
        """Project the schema onto ``fields``, raising ``KeyError`` for an unknown field."""
        full_schema = self.schema
        return StructType([full_schema[name] for name in dict.fromkeys(fields)])


VIEW = EventKind(
    name="view",
    fields=tuple(name for name in _EVENT_TYPES if name not in ORDER_FIELDS),
    money_fields=("product_price",),
    request_fields=("event", "ip", "response_code"),
    count_column="total_views",
)
PURCHASE = EventKind(
    name="purchase",
    fields=tuple(_EVENT_TYPES),
    money_fields=("product_price", "total_amount", "shipping_cost"),
    request_fields=("event", "ip", "currency", "response_code"),
    count_column="total_purchases",
)
KINDS = (VIEW, PURCHASE)

# Variant of PURCHASE whose counts also include product revenue in euros.
PURCHASE_WITH_REVENUE = replace(PURCHASE, has_revenue=True)

MESSAGE_SCHEMA = _schema(
    msg_offset=_LONG,
    partition_id=_LONG,
    topic=_TEXT,
    received_at=_TIME,
    value=BinaryType(),
)
PRODUCT_SCHEMA = _schema(
    sku=_TEXT, name=_TEXT, price=_DOUBLE, terms=_TEXT, currency=_TEXT, section=_TEXT
)

_PLACE_TYPES = dict.fromkeys(PLACE_FIELDS, _TEXT)

TABLE_SCHEMAS = {
    "view_events": _schema(event_id=_LONG, **_event_types(*VIEW.fields)),
    "purchase_events": _schema(event_id=_LONG, **_event_types(*PURCHASE.fields)),
    "view_messages": MESSAGE_SCHEMA,
    "purchase_messages": MESSAGE_SCHEMA,
    "page_hits": _schema(
        hit_id=_LONG,
        **_event_types(
            "timestamp", "ip", "user_id", "product_id", "response_code", *DEVICE_FIELDS
        ),
    ),
    "checkouts": _schema(
        checkout_id=_LONG,
        hit_id=_LONG,
        **_event_types("timestamp", "quantity", "response_code"),
        **_event_types("payment_method", "shipping_method", "shipping_cost"),
    ),
    "product_catalog": StructType([StructField("line_no", _LONG), *PRODUCT_SCHEMA]),
    "catalog_lines": _schema(
        file_id=_LONG, line_no=_LONG, delivered_at=_TIME, line=_TEXT
    ),
    "ip_ranges": _schema(range_id=_LONG, ip_start=_LONG, ip_end=_LONG, **_PLACE_TYPES),
    "ip6_ranges": _schema(
        range_id=_LONG, first_ip=_TEXT, last_ip=_TEXT, **_PLACE_TYPES
    ),
    "stored_view_counts": VIEW.count_schema,
    "stored_purchase_counts": PURCHASE.count_schema,
}
