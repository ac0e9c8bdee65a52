"""Test data quality audits of topic messages. All edge-case and malformed messages are synthetic."""

from shoptrail.plans.quality.messages import (
    OFFSET_BUCKET_BITS,
    compute_delay_profile,
    profile_json_fields,
)
from shoptrail.schemas import VIEW
from tests.shop import at, table
from tests.support import assert_rows_equal


def test_field_profile_ignores_json_like_text(spark):
    edge_case_json = rb"""{"ip": "\": 5, \"", "a:" : "200", "list": ["a", ":", "c", {"inner": 1}],
        "k1": -120, "real": 200.0, "nan": NaN, "power": 12e3, "twice": "x", "twice": null}"""
    malformed = [
        rb'{"ip": "\x"}',
        b'{"ip": "a\nb"}',
        b'{"n": 012}',
        b'{"n": 12.}',
        b'{"ip": "a"',
    ]
    profile_df = profile_json_fields(
        table(spark, "value binary", zip([edge_case_json, edge_case_json, *malformed])),
        VIEW,
    )
    expected_types = {
        "ip": "string",
        "a:": "string",
        "list": "array",
        "k1": "integer",
        "twice": "null",
    }
    expected_types |= dict.fromkeys(["real", "nan", "power"], "number")
    assert_rows_equal(
        profile_df,
        [(field, expected_types[field], 2, field == "ip") for field in expected_types],
    )


def test_out_of_order_detection_spans_offset_buckets_but_not_partitions(spark):
    bucket_size = 2**OFFSET_BUCKET_BITS
    positions = [
        (0, 0, at(hours=5)),
        (0, bucket_size, None),
        (0, 3 * bucket_size, at(hours=4)),
        (1, bucket_size, at()),
    ]
    messages_df = table(
        spark,
        "kind string, received_at timestamp, "
        "partition_id bigint, msg_offset bigint, timestamp timestamp",
        [("view", at(hours=6), *position) for position in positions],
    )
    assert_rows_equal(
        compute_delay_profile(messages_df).select(
            "messages", "untimed", "out_of_order"
        ),
        [(4, 1, 1)],
    )
