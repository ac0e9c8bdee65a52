"""Test IP address parsing against the standard library's ``ipaddress`` module."""

import random
from ipaddress import IPv4Address, IPv6Address, ip_address

from pyspark.sql.functions import col

from shoptrail.functions.addresses import ip_version, ipv4_to_long, ipv6_to_hex
from tests.shop import table
from tests.support import assert_rows_equal

# Synthetic test data: valid addresses and slightly malformed variants.
IP_STRINGS = [
    *(
        "1.2.3.4",
        "0.0.0.0",
        "255.255.255.255",
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3",
        "1.2.3.4.5",
    ),
    *(
        "1.2.3.4/24",
        "1.2.3.4:80",
        "16909060",
        " 1.2.3.4",
        "1.2.3.4\n",
        "１.2.3.4",
        "",
        None,
    ),
    *(
        "::",
        "::1",
        "1::",
        "1:2:3:4:5:6:7::",
        "::2:3:4:5:6:7:8",
        "1:2:3:4:5:6:7:8",
        "1::2::3",
    ),
    *(
        "1:2:3:4::5:6:7:8",
        "::ffff:1.2.3.4",
        "::1.2.3.04",
        "1:2:3:4:5:6:1.2.3.4",
        "12345::",
        ":::",
    ),
    *(
        "fe80::1%eth0",
        "fe80::1%a.b:c",
        "fe80::1%",
        "fe80::1%a%b",
        "fe80::1%a/b",
        "[::1]",
    ),
]


def generate_mutated_ips(rng, count):
    for _ in range(count):
        groups = [rng.choice([0, 0, 1, rng.getrandbits(16)]) for _ in range(8)]
        ipv6 = IPv6Address(":".join(f"{group:x}" for group in groups))
        ipv4 = str(IPv4Address(rng.getrandbits(32)))
        text = rng.choice(
            [ipv4, str(ipv6), ipv6.exploded.upper(), ipv6.exploded[:30] + ipv4]
        )
        index = rng.randrange(len(text))
        yield text
        yield text[:index] + rng.choice(["", ":", ".", "0", "f", "%"]) + text[
            index + 1 :
        ]


def expected_for(text):
    try:
        address = ip_address(text)
    except ValueError:
        return text, None, None, None
    if address.version == 4:
        return text, 4, int(address), None
    return text, 6, None, f"{int(address):032x}"


def test_ip_parsing_matches_standard_library(spark):
    ip_strings = [*IP_STRINGS, *generate_mutated_ips(random.Random(1), 2_000)]
    ip = col("ip")
    parsed_df = table(spark, "ip string", zip(ip_strings)).select(
        ip, ip_version(ip), ipv4_to_long(ip), ipv6_to_hex(ip)
    )
    assert_rows_equal(parsed_df, map(expected_for, ip_strings))
