"""Syntax validation and sortable keys for IP address strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    overlay,
    regexp_extract_all,
    split_part,
    substring_index,
    transform,
    when,
)

MAX_IPV4 = 2**32 - 1
IPV6_HEX_DIGITS = 32

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = r"\.".join([_OCTET] * 4)
_HEXTET = "[0-9A-Fa-f]{1,4}"


def _trailing_hextets_pattern(count: int) -> str:
    """Build a regex for the last ``count`` IPv6 hextets; the final two may be written as IPv4."""
    if count < 2:
        return _HEXTET * count
    return f"(?:{_HEXTET}:){{{count - 2}}}(?:{_HEXTET}:{_HEXTET}|{_IPV4_PATTERN})"


def _leading_hextets_pattern(count: int) -> str:
    return f"(?:{_HEXTET}(?::{_HEXTET}){{0,{count - 1}}})?" if count else ""


# The IPv6 grammar of RFC 3986: eight hextets, or at most seven around one "::".
_IPV6_PATTERN = "|".join(
    [
        _trailing_hextets_pattern(8),
        *(
            f"{_leading_hextets_pattern(7 - n)}::{_trailing_hextets_pattern(n)}"
            for n in range(8)
        ),
    ]
)


def is_ipv4(ip: Column) -> Column:
    """Check for a dotted-decimal IPv4 address, without leading zeros or whitespace."""
    return ip.rlike(rf"\A{_IPV4_PATTERN}\z")


def is_ipv6(ip: Column) -> Column:
    """Check for an IPv6 address in any notation, with an optional ``%zone`` suffix."""
    return ip.contains(":") & ip.rlike(rf"\A(?:{_IPV6_PATTERN})(?:%[^%/]+)?\z")


def ip_version(ip: Column) -> Column:
    """Return the IP version (4 or 6), or null if the address is invalid."""
    return when(is_ipv4(ip), 4).when(is_ipv6(ip), 6)


def ipv4_to_long(ip: Column) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit value, or null if it is invalid."""
    halves = substring_index(ip, ".", 2), substring_index(ip, ".", -2)
    octets = (substring_index(half, ".", end) for half in halves for end in (1, -1))
    a, b, c, d = (octet.try_cast("bigint") for octet in octets)
    return when(is_ipv4(ip), ((a * 256 + b) * 256 + c) * 256 + d)


def _hextet_to_hex(group: Column) -> Column:
    """Format an IPv6 hextet as four hex digits, or an embedded IPv4 address as eight."""
    return coalesce(lpad(F.hex(ipv4_to_long(group)), 8, "0"), lpad(group, 4, "0"))


def ipv6_to_hex(ip: Column) -> Column:
    """Expand an IPv6 address to 32 lowercase hex digits that sort numerically; null if invalid."""
    without_zone = substring_index(ip, "%", 1)
    parts = (split_part(without_zone, lit("::"), lit(index)) for index in (1, 2))
    hextet_arrays = (regexp_extract_all(part, lit("([^:]+)")) for part in parts)
    head, tail = (
        array_join(transform(array, _hextet_to_hex), "") for array in hextet_arrays
    )
    return when(is_ipv6(ip), lower(overlay(lpad(tail, IPV6_HEX_DIGITS, "0"), head, 1)))
