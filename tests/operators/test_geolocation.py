"""Test IP range lookups, merging and validation against brute-force reference results."""

import random
from ipaddress import IPv4Address, IPv6Address
from itertools import groupby

import pytest

from shoptrail.operators.geolocation import DualStackLocator, Ipv4Locator, Ipv6Locator
from shoptrail.operators.ip_ranges import BLOCK_BITS, ZONE_BITS, merge_country_ranges
from shoptrail.operators.range_faults import find_invalid_ranges
from tests.shop import (
    NORTH_LOCATION,
    NORTH_IP,
    SOUTH_LOCATION,
    SAMPLE_IP_RANGES,
    UNKNOWN_LOCATION,
    table,
)
from tests.support import assert_rows_equal

# These addresses span one zone boundary and several block boundaries.
ADDRESSES = range(2**ZONE_BITS - 2**BLOCK_BITS - 50, 2**ZONE_BITS + 2**BLOCK_BITS + 50)


def make_overlapping_ranges(seed, bounds, count=120):
    """Generate nested, overlapping, adjacent, duplicate and inverted ranges."""
    rng = random.Random(seed)
    for range_id in rng.sample(range(count), count):
        start_idx = rng.randrange(1, len(bounds))
        end_idx = min(
            start_idx + rng.choice([-1, 0, 0, 1, 1, 2, 3, 20]), len(bounds) - 1
        )
        location = rng.choice(
            [NORTH_LOCATION, SOUTH_LOCATION, (None, None, "XE", None)]
        )
        yield range_id, bounds[start_idx], bounds[end_idx] - rng.randrange(2), *location


def make_ipv4_ranges(seed):
    return sorted(
        make_overlapping_ranges(
            seed, sorted(random.Random(seed).sample(ADDRESSES, 200))
        )
    )


def expected_location(ip_number, ranges):
    return next(
        (row[3:] for row in ranges if row[1] <= ip_number <= row[2]), UNKNOWN_LOCATION
    )


@pytest.mark.parametrize("seed", range(2))
def test_ipv4_lookup_uses_lowest_matching_range_id(spark, at_any_size, seed):
    ranges = make_ipv4_ranges(seed)
    events_df = table(
        spark, "ip string", [(str(IPv4Address(ip_number)),) for ip_number in ADDRESSES]
    )
    located_df = Ipv4Locator(table(spark, "ip_ranges", ranges)).locate(events_df)
    assert_rows_equal(
        located_df,
        [(str(IPv4Address(n)), *expected_location(n, ranges)) for n in ADDRESSES],
    )


def test_ipv6_lookup_uses_lowest_matching_range_id(spark, at_any_size):
    rng = random.Random(4)
    random_bounds = (rng.getrandbits(rng.randint(4, 128)) for _ in range(100))
    aligned_bounds = (rng.getrandbits(12) << rng.randrange(117) for _ in range(100))
    bounds = sorted({*random_bounds, *aligned_bounds, 2**128 - 1} - {0})
    ranges = sorted(make_overlapping_ranges(4, bounds))
    ip_numbers = {
        (bound + offset) % 2**128 for bound in bounds for offset in (-2, -1, 0, 1)
    }
    range_rows = [
        (r[0], str(IPv6Address(r[1])), IPv6Address(r[2]).exploded, *r[3:])
        for r in ranges
    ]
    events_df = table(
        spark, "ip string", [(str(IPv6Address(ip_number)),) for ip_number in ip_numbers]
    )
    located_df = Ipv6Locator(table(spark, "ip6_ranges", range_rows)).locate(events_df)
    assert_rows_equal(
        located_df,
        [(str(IPv6Address(n)), *expected_location(n, ranges)) for n in ip_numbers],
    )


@pytest.mark.parametrize("has_ipv6_ranges", [True, False])
def test_dual_stack_lookup_preserves_all_rows(spark, at_any_size, has_ipv6_ranges):
    catch_all_ranges = [
        (1, "::", str(IPv6Address(2**128 - 1)), *SOUTH_LOCATION)
    ] * has_ipv6_ranges
    locator = DualStackLocator(
        Ipv4Locator(table(spark, "ip_ranges", SAMPLE_IP_RANGES)),
        Ipv6Locator(table(spark, "ip6_ranges", catch_all_ranges)),
    )
    ipv6_location = SOUTH_LOCATION if has_ipv6_ranges else UNKNOWN_LOCATION
    expected = [
        *[(NORTH_IP, *NORTH_LOCATION)] * 2,
        *(
            (ip, *ipv6_location)
            for ip in ("::", "::", f"::ffff:{NORTH_IP}", "FE80::1%eth0")
        ),
        *((ip, *UNKNOWN_LOCATION) for ip in (f"{NORTH_IP}:80", "", None)),
    ]
    events_df = table(spark, "ip string", [row[:1] for row in expected])
    assert_rows_equal(locator.locate(events_df), expected)


@pytest.mark.parametrize("seed", range(2))
def test_merge_returns_maximal_contiguous_country_ranges(spark, seed):
    ranges, expected = make_ipv4_ranges(seed), []
    for country, group in groupby(
        ADDRESSES, lambda ip_number: expected_location(ip_number, ranges)[2]
    ):
        if country != "Unknown":
            ip_numbers = list(group)
            expected.append((ip_numbers[0], ip_numbers[-1], country))
    assert_rows_equal(merge_country_ranges(table(spark, "ip_ranges", ranges)), expected)


def find_range_errors(spark, ranges):
    columns = [
        "range_id",
        "problem",
        "overlapping_ranges",
        "first_other_id",
        "country_conflict",
    ]
    return find_invalid_ranges(table(spark, "ip_ranges", ranges)).select(*columns)


def test_range_validation_matches_pairwise_comparison(spark, at_any_size):
    ranges = make_ipv4_ranges(5)
    valid_ranges = [row for row in ranges if row[1] <= row[2]]
    expected = [
        (row[0], "inverted", 0, None, False)
        for row in ranges
        if row not in valid_ranges
    ]
    for current in valid_ranges:
        if overlaps := [
            r
            for r in valid_ranges
            if r is not current and r[1] <= current[2] and current[1] <= r[2]
        ]:
            has_conflict = any(other[5] != current[5] for other in overlaps)
            expected.append(
                (current[0], "overlap", len(overlaps), overlaps[0][0], has_conflict)
            )
    assert_rows_equal(find_range_errors(spark, ranges), expected)


def test_heavily_overlapping_ranges_avoid_pairwise_join(spark):
    count, midpoint = 30_000, 2**31
    nested_ranges = [
        (n, midpoint - n, midpoint + n, *(SOUTH_LOCATION if n else NORTH_LOCATION))
        for n in range(count)
    ]
    assert_rows_equal(
        merge_country_ranges(table(spark, "ip_ranges", nested_ranges)),
        [
            (midpoint - count + 1, midpoint - 1, "XS"),
            (midpoint, midpoint, "XN"),
            (midpoint + 1, midpoint + count - 1, "XS"),
        ],
    )
    expected = [(n, "overlap", count - 1, 0 if n else 1, True) for n in range(count)]
    assert_rows_equal(find_range_errors(spark, nested_ranges), expected)
