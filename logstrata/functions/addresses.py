"""Column expressions for client IP addresses."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.functions.text import matches_whole

IPV4_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
MAX_IPV4 = 2**32 - 1


def ipv4_number(address: Column) -> Column:
    """Convert an IPv4 address to an integer, or return null if it is invalid."""
    octets = [
        F.substring_index(F.substring_index(address, ".", position), ".", -1).try_cast(
            "long"
        )
        for position in (1, 2, 3, 4)
    ]
    number = reduce(lambda acc, octet: acc * 256 + octet, octets)
    return F.when(
        matches_whole(address, IPV4_PATTERN) & (F.greatest(*octets) <= 255), number
    )


def mask_address(address: Column) -> Column:
    """Zero the last octet of a dotted-quad address; return null for any other input."""
    network = F.substring_index(address, ".", 3)
    return F.when(matches_whole(address, IPV4_PATTERN), F.concat(network, F.lit(".0")))
