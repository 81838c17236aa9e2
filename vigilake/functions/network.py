"""Column functions for numeric IPv4 address and CIDR arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    lit,
    regexp_extract,
    shiftleft,
    shiftright,
    substring_index,
    when,
)

# Decimal notation without leading zeros or whitespace.
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_CIDR_PATTERN = rf"^({_IPV4_PATTERN})/(3[0-2]|[12]?\d)\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def ipv4_to_long(address: Column) -> Column:
    """Convert an IPv4 string to a long in [0, 2^32), or null if the address is invalid."""
    octets = [
        substring_index(substring_index(address, ".", count), ".", -1)
        for count in (1, 2, 3, 4)
    ]
    ip_long = sum(
        shiftleft(octet.try_cast("long"), bits)
        for octet, bits in zip(octets, _OCTET_SHIFTS)
    )
    return when(address.rlike(rf"^{_IPV4_PATTERN}\z"), ip_long)


def long_to_ipv4(ip_long: Column) -> Column:
    return concat_ws(
        ".",
        *[(shiftright(ip_long, bits) % 256).cast("string") for bits in _OCTET_SHIFTS],
    )


def network_size(prefix_length: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), 32 - prefix_length)


def network_base(ip_long: Column, prefix_length: Column) -> Column:
    """Return the network address for a numeric IP address and prefix length."""
    return ip_long - ip_long % network_size(prefix_length)


def cidr_prefix_length(cidr: Column) -> Column:
    """Return the prefix length of `a.b.c.d/length`, or null if the string is not valid CIDR notation."""
    return regexp_extract(cidr, _CIDR_PATTERN, 2).try_cast("int")


def cidr_base(cidr: Column) -> Column:
    """Return the network address of a CIDR block, ignoring host bits, or null if the block is invalid."""
    return network_base(
        ipv4_to_long(regexp_extract(cidr, _CIDR_PATTERN, 1)), cidr_prefix_length(cidr)
    )


def is_internal_ip(column_name: str) -> Column:
    """Check whether the IP address in a column belongs to the protected internal network."""
    return col(column_name).startswith("10.")
