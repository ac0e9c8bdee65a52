"""Test data builders: individual rows and a small shop dataset full of edge cases.

All visitors, addresses, orders and malformed messages here are synthetic.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from ipaddress import IPv4Address
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.operators.events import union_views_and_purchases
from shoptrail.schemas import KINDS, PRODUCT_SCHEMA, PURCHASE, TABLE_SCHEMAS, VIEW

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

NORTH_IP = "240.0.0.7"
SOUTH_IP = "240.0.1.7"
UNMAPPED_IP = "10.0.0.1"
NORTH_LOCATION = ("Northby", "North", "XN", "60.5,10.5")
SOUTH_LOCATION = ("Southby", "South", "XS", "-30.5,-0.5")
UNKNOWN_LOCATION = ("Unknown", "Unknown", "Unknown", "0,0")


def at(**elapsed):
    """Return ``START_TIME`` offset by the given ``timedelta`` arguments."""
    return START_TIME + timedelta(**elapsed)


def ip_range(range_id, start_ip, end_ip, location=NORTH_LOCATION):
    bounds = (
        int(IPv4Address(b)) if isinstance(b, str) else b for b in (start_ip, end_ip)
    )
    return (range_id, *bounds, *location)


SAMPLE_IP_RANGES = [
    ip_range(1, "240.0.0.0", "240.0.0.255"),
    ip_range(2, "240.0.1.0", "240.0.1.9", SOUTH_LOCATION),
]


def event(kind, **overrides):
    """Build a default successful event; ``overrides`` replaces or adds fields."""
    defaults = {
        "timestamp": START_TIME,
        "event": kind.name,
        "ip": NORTH_IP,
        "user_id": "ann",
        "product_id": "p1",
        "product_name": "Wool coat",
        "product_price": 29.9,
        "product_category": "coats",
        "currency": "USD",
        "product_section": "WOMAN",
        "quantity": 3,
        "response_code": 200,
        "device_type": "mobile",
        "os": "Android",
        "browser": "Firefox",
        "payment_method": "card",
        "total_amount": 89.7,
        "shipping_method": "post",
        "shipping_cost": 7,
    }
    return {name: defaults[name] for name in kind.fields} | overrides


def to_archive_rows(events):
    """Convert events to archive rows with sequential ids starting at 1."""
    return [
        {"event_id": event_id, **fields} for event_id, fields in enumerate(events, 1)
    ]


def as_json(fields):
    """Serialize an event to JSON bytes in the producer's format."""
    return json.dumps(
        fields, default=lambda timestamp: f"{timestamp:%Y-%m-%d %H:%M:%S}"
    ).encode()


def messages(kind, values, first_offset=0):
    """Build topic rows from events or raw payloads, assigned round-robin to two partitions."""
    return [
        {
            "msg_offset": offset // 2,
            "partition_id": offset % 2,
            "topic": f"shop-{kind.name}",
            "received_at": at(minutes=30 * offset),
            "value": as_json(value) if isinstance(value, dict) else value,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def _to_arrow_table(schema, rows):
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. ``schema`` is a shop table name or a DDL string."""
    schema = (
        TABLE_SCHEMAS[schema] if schema in TABLE_SCHEMAS else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def archive(spark, kind, events):
    return table(spark, f"{kind.name}_events", to_archive_rows(events))


def create_events_df(spark, views, purchases=()):
    """Union the view and purchase archives into one DataFrame."""
    return union_views_and_purchases(
        archive(spark, VIEW, views), archive(spark, PURCHASE, purchases)
    )


def add_parquet_file(data_dir, table_name, rows):
    """Append one Parquet file to a table in the data directory."""
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    file = path / f"part-{len(list(path.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table_name], rows), file)
    return file


def write_tables(data_dir, **tables):
    """Write every shop table to the data directory; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


# Candidate values for each field of an edge-case event. A third of samples use the first value.
_EDGE_CASE_VALUES = {
    "ip": [
        *(
            NORTH_IP,
            SOUTH_IP,
            UNMAPPED_IP,
            "240.0.0.200",
            "240.0.2.1",
            "240.0.3.1",
            "240.70.0.0",
        ),
        *(
            "0.0.0.0",
            "255.255.255.255",
            "240.0.0.07",
            " 240.0.0.7",
            "240.0.0.7:80",
            "",
            None,
        ),
        *("2001:db8::1", "2001:DB8:0:0:0:0:1:0%eth0", "::ffff:240.0.0.7", "1::2::3"),
    ],
    "user_id": ["crawler", "", None, "Ann", "ann", "～", "\U0001f457", *"bcdefghijk"],
    "product_id": [
        "p1",
        "P1",
        " p1",
        "",
        None,
        "～",
        "\U0001f457",
        *map(str, range(2, 14)),
    ],
    "product_name": [
        "Coat",
        'A "wide", \\ coat\n',
        '"product_price":"NaN"',
        "",
        None,
        "é" * 3000,
    ],
    "product_price": [29.9, 19.99, 0.125, 5.0, 0.0, -4.5, math.nan, math.inf, None],
    "product_category": ["coats", "Coats", "coats ", "prêt", "prêt", "bags", "", None],
    "currency": ["USD", "EUR", None],
    "product_section": ["WOMAN", "MAN", None],
    "quantity": [1, 2, 3, 0, -1, 2_000_000, None],
    "response_code": [200, 200, 200, 200, 200, 200, 204, 404, 500, None],
    "device_type": ["mobile", "desktop", None],
    "os": ["Android", "Linux", "Mac", ""],
    "browser": ["Firefox", "Opera", "Edge", None],
    "payment_method": ["card", "Card", None],
    "total_amount": [
        29.9,
        29.9 * 3,
        19.99 * 2,
        0.375,
        -0.125,
        0.0,
        math.nan,
        -math.inf,
        None,
    ],
    "shipping_method": ["post", "", None],
    "shipping_cost": [0, 7, 15, None],
}
# Seconds between events, mostly boundary values at or near a threshold used by a job.
_EDGE_CASE_GAP_SECONDS = [
    0,
    0,
    0,
    0.25,
    1,
    1,
    59,
    60,
    600,
    899,
    900,
    900,
    1799,
    1800,
    1801,
    7200,
    86_400,
]

_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"plain text",
    b"{}",
    b"null",
    b"200",
    b'[{"response_code": 200}]',
]
_MISTYPED_FIELDS = [
    {"response_code": "200"},
    {"response_code": 200.0},
    {"response_code": 2**40},
    {"product_id": 7},
    {"product_price": "29.9"},
    {"total_amount": 20},
    {"shipping_cost": 4.5},
    {"timestamp": "yesterday"},
    {"": True, "extra": {"response_code": 500}, "tags": [1], "Response_Code": 1e3},
]

_EDGE_CASE_IPV4_RANGES = [
    *SAMPLE_IP_RANGES,
    ip_range(0, "240.0.0.100", "240.0.1.0", ("", None, "XW", "n/a")),
    ip_range(3, "240.0.1.0", "240.0.1.9", SOUTH_LOCATION),
    ip_range(4, "240.0.2.0", "240.0.2.255", (None, "South", "XS", "91,0")),
    ip_range(5, "240.0.3.9", "240.0.3.0"),
    ip_range(6, "240.1.0.0", "240.200.0.0", ("Eastby", "East", "XE", "0,179.99")),
    ip_range(7, "240.200.0.1", "240.200.0.1", ("Eastby", "East", "XE", None)),
    ip_range(8, -5, 3),
    ip_range(9, 2**32 - 1, 2**40, ("Unknown", "Unknown", "Unknown", "1,1")),
]
_EDGE_CASE_IPV6_RANGES = [
    (1, "2001:db8::1:0", "2001:db8::1:0", *SOUTH_LOCATION),
    (2, "2001:DB8::", "2001:db8:0:ffff::", None, *NORTH_LOCATION[1:]),
    (3, "ffff::", "::", *NORTH_LOCATION),
    (4, "::", "no address", *NORTH_LOCATION),
]


def _sample_field_value(rng, field):
    values = _EDGE_CASE_VALUES[field]
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_events(rng, count, start_time):
    """Yield (kind, event) pairs. Most share keys with the previous event; some are duplicated."""
    fields, current_time = {}, start_time
    for _ in range(count):
        sampled_values = {
            name: _sample_field_value(rng, name) for name in _EDGE_CASE_VALUES
        }
        reused_fields = rng.choice(
            [(), ("user_id",), ("user_id", "product_id", "product_category")]
        )
        fields = sampled_values | {
            name: fields[name] for name in reused_fields if fields
        }
        current_time += timedelta(seconds=rng.choice(_EDGE_CASE_GAP_SECONDS))
        event_time = rng.choice(
            [current_time] * 12 + [current_time - timedelta(days=2), None]
        )
        kind = rng.choice([VIEW, VIEW, PURCHASE])
        label = rng.choice([kind.name] * 9 + ["view", "View", None])
        record = fields | {"timestamp": event_time, "event": label}
        for _ in range(rng.choice([1] * 60 + [2] * 5 + [31])):
            yield kind, {name: record[name] for name in kind.fields}


def _generate_payload(rng, fields):
    payload = as_json(fields)
    return rng.choice(
        [
            *[payload] * 12,
            payload[: rng.randrange(1, len(payload))],
            rng.choice(_MALFORMED_PAYLOADS),
            as_json(fields | rng.choice(_MISTYPED_FIELDS)),
            as_json(dict(rng.sample(sorted(fields.items()), 12))),
        ]
    )


def _generate_product(rng):
    fields = (
        "product_id",
        "product_name",
        "product_price",
        "product_category",
        "currency",
    )
    values = (_sample_field_value(rng, field) for field in (*fields, "product_section"))
    return dict(zip(PRODUCT_SCHEMA.names, values, strict=True))


def _to_csv_line(values):
    csv.writer(buffer := io.StringIO(), lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", " ")


def _generate_catalog_lines(rng):
    """Yield the lines of five catalog files. The third lacks a column; the last has no header."""
    for file_id in range(5):
        header = rng.sample([*PRODUCT_SCHEMA.names, "colour"], 7)
        if file_id == 2:
            header.remove("terms")
        lines = [_to_csv_line(header), "", " ", "p1"]
        for _ in range(12):
            overrides = rng.choice(
                [{}, {}, {"price": "12,95"}, {"price": "$9.9"}, {"sku": "new"}]
            )
            product = _generate_product(rng) | overrides
            lines.append(
                _to_csv_line(
                    [*map(product.get, header), *rng.choice([[], ["surplus"]])]
                )
            )
        for line_no, line in enumerate(lines, 2 if file_id == 4 else 1):
            yield file_id, line_no, at(days=file_id % 2), line


def _generate_counts(rng):
    countries = ["XN", "xn", "Unknown", None]
    return [
        (
            rng.randrange(9),
            rng.choice(countries),
            _sample_field_value(rng, "product_category"),
            total,
        )
        for total in rng.choices([0, 0, 1, 5, 3_000_000_000], k=60)
    ]


def generate_edge_case_tables(seed=0):
    """Generate all shop tables with nulls, duplicates, ties, hot keys and boundary values."""
    rng = random.Random(seed)
    archived_events = list(_generate_events(rng, 900, at(days=-45)))
    streamed_events = list(_generate_events(rng, 600, at(days=-8)))
    purchases = [
        fields
        for kind, fields in _generate_events(rng, 200, START_TIME)
        if kind == PURCHASE
    ]
    hits = [fields | {"hit_id": hit_id} for hit_id, fields in enumerate(purchases)]
    checkouts = [
        fields | {"checkout_id": n, "hit_id": rng.choice([0, 0, n // 2, n, -1, None])}
        for n, fields in enumerate(reversed(purchases))
    ]
    tables = {
        "page_hits": hits + hits[:9],
        "checkouts": checkouts + checkouts[:5],
        "product_catalog": [
            _generate_product(rng) | {"line_no": -i} for i in range(25)
        ],
        "catalog_lines": list(_generate_catalog_lines(rng)),
        "ip_ranges": _EDGE_CASE_IPV4_RANGES,
        "ip6_ranges": _EDGE_CASE_IPV6_RANGES,
    }
    for kind in KINDS:
        payloads = [
            _generate_payload(rng, fields)
            for event_kind, fields in streamed_events
            if event_kind == kind
        ]
        tables[f"{kind.name}_events"] = to_archive_rows(
            fields for event_kind, fields in archived_events if event_kind == kind
        )
        tables[f"{kind.name}_messages"] = messages(kind, payloads)
        tables[f"stored_{kind.name}_counts"] = _generate_counts(rng)
    return tables
