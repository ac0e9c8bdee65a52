"""Test message encoding and decoding. All malformed messages are synthetic."""

import json
import math

import pytest

from shoptrail.operators.messages import decode, encode
from shoptrail.schemas import KINDS, PURCHASE, VIEW
from tests.shop import as_json, event, table
from tests.support import assert_rows_equal


def decoded(spark, payloads, fields=None):
    return decode(table(spark, "value binary", zip(payloads)), PURCHASE, fields)


@pytest.mark.parametrize(
    "fields", [PURCHASE.fields, ["response_code"], ["ip", "browser"]]
)
def test_malformed_payloads_decode_to_all_nulls(spark, fields):
    valid_json = as_json(event(PURCHASE))
    truncated = [valid_json[:length] for length in range(len(valid_json))]
    payloads = [
        *truncated,
        None,
        b"text",
        b"null",
        b"[%s]" % valid_json,
        b"{'ip': 'x'}",
        b"\xff\xfe",
    ]
    payloads += [
        valid_json + suffix
        for suffix in (
            b" trailing text",
            valid_json,
            b"," + valid_json,
            b"]",
            b"}",
            b",",
        )
    ]
    assert_rows_equal(
        decoded(spark, payloads, fields), [(None,) * len(fields)] * len(payloads)
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = [
        ("response_code", "200", None),
        ("response_code", 200.0, None),
        ("response_code", {"code": 200}, None),
        ("quantity", 2**31, None),
        ("shipping_cost", 4.5, None),
        ("product_price", "1.5", None),
        ("product_price", 20, 20.0),
        ("product_price", math.nan, math.nan),
        ("product_id", 123, "123"),
        ("timestamp", "soon", None),
        ("timestamp", "2025-02-30 00:00:00", None),
        ("timestamp", "", None),
        ("timestamp", "4711", None),
        ("timestamp", "12:30", None),
        ("timestamp", 1_741_000_000_000, None),
        ("product_price", "NaN", None),
        ("total_amount", "Infinity", None),
        ("total_amount", -math.inf, -math.inf),
        ("product_name", "NaN", "NaN"),
    ]
    payloads = [
        as_json(event(PURCHASE, **{field: raw_value})) for field, raw_value, _ in cases
    ]
    expected = [
        event(PURCHASE, **{field: parsed_value}) for field, _, parsed_value in cases
    ]
    assert_rows_equal(decoded(spark, payloads), expected)


def test_keys_are_case_sensitive_and_top_level(spark):
    payload = b'{"IP": "a", "inner": {"ip": "b"},\n "os": " \\u00e9 "}'
    assert_rows_equal(decoded(spark, [payload], ["ip", "os"]), [(None, " é ")])


@pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.name)
def test_encode_decode_round_trip(spark, kind):
    names = ['"product_price":"NaN"', "line\nend \\ \U0001f457", "é", "", None]
    prices = [29.9 * 3, 1e-9, math.nan, -math.inf, None]
    events = [
        event(kind, product_name=n, product_price=p) for n in names for p in prices
    ]
    encoded_df = encode(table(spark, f"{kind.name}_events", events), kind, "shop")
    assert_rows_equal(decode(encoded_df, kind), events, tolerance=0)


def test_encode_writes_all_fields_in_order_including_nulls(spark):
    view = event(VIEW, os=None)
    (message,) = encode(table(spark, "view_events", [view]), VIEW, "shop").collect()
    assert list(json.loads(message.value).items()) == list(
        json.loads(as_json(view)).items()
    )


def test_event_field_determines_topic(spark):
    events = [event(VIEW, event=name) for name in ("view", "purchase", "View", None)]
    topics_df = encode(table(spark, "view_events", events), VIEW, "store").select(
        "topic"
    )
    assert_rows_equal(topics_df, zip(["store-view", "store-purchase", None, None]))
