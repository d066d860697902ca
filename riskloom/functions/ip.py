"""Convert IP addresses to keys that sort in address order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

LARGEST_IPV4 = 2**32 - 1

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_QUAD = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9a-fA-F]{1,4}"


def _ipv6_patterns() -> list[str]:
    """Build regexes for eight groups, or at most seven around a ``::``. A dotted quad counts as two groups."""
    patterns = [f"(?:{_GROUP}:){{6}}(?:{_GROUP}:{_GROUP}|{_QUAD})"]
    for num_leading in range(8):
        max_trailing = 7 - num_leading
        tails = [
            (tail, max_trailing - width)
            for tail, width in ((_GROUP, 1), (_QUAD, 2))
            if width <= max_trailing
        ]
        suffixes = [
            f"(?:{_GROUP}:){{0,{max_groups}}}{tail}" for tail, max_groups in tails
        ]
        patterns.append(
            ":".join([_GROUP] * num_leading) + f"::(?:{'|'.join(suffixes)})?"
        )
    return patterns


_IPV4 = rf"\A{_QUAD}\z"
_IPV6 = rf"(?U)\A(?:{'|'.join(_ipv6_patterns())})(?:%[^%/\s]+)?\z"
_PLAIN_NUMBER = r"\A[0-9]+(?:\.[0-9]+)?\z"


def is_ipv4(text: Column) -> Column:
    """Check whether a string is exactly a dotted quad, with no leading zeros or whitespace."""
    return text.rlike(_IPV4)


def ipv4_to_int(text: Column) -> Column:
    """Convert a dotted quad to its unsigned 32-bit value, or null if it is invalid."""
    value = None
    for position in range(1, 5):
        octet = F.substring_index(
            F.substring_index(text, ".", position), ".", -1
        ).try_cast("bigint")
        value = octet if value is None else value * 256 + octet
    return F.when(is_ipv4(text), value)


def ip_to_int(
    address: Column, data_type: DataType, accept_numeric: bool = False
) -> Column:
    """Convert an IPv4 column of type ``data_type`` to an integer, or null if it cannot be parsed.

    Integers pass through and strings must be dotted quads. Some exporters write addresses as whole
    or decimal numbers; ``accept_numeric`` parses those too, truncating the fractional part.
    """
    if isinstance(data_type, IntegralType):
        return address.cast("bigint")
    quad_value = ipv4_to_int(address.cast("string"))
    if not accept_numeric:
        return quad_value
    if isinstance(data_type, FractionalType):
        numeric_value = F.when(address >= 0, address.try_cast("bigint"))
    else:
        numeric_value = F.when(
            address.rlike(_PLAIN_NUMBER),
            F.substring_index(address, ".", 1).try_cast("bigint"),
        )
    return F.coalesce(quad_value, F.when(numeric_value <= LARGEST_IPV4, numeric_value))


def ip_to_key(text: Column) -> Column:
    """Encode an IPv4 or IPv6 string as a 128-bit key of 32 hex digits, or null if it is invalid."""
    ipv6 = F.when(text.rlike(_IPV6), _ipv6_digits(F.substring_index(text, "%", 1)))
    ipv4 = F.lpad(F.hex(ipv4_to_int(text)), 32, "0")
    return F.lower(F.when(text.contains(":"), ipv6).otherwise(ipv4))


def _ipv6_digits(address: Column) -> Column:
    """Expand an IPv6 address to 32 hex digits. The address must be valid and have no zone ID."""
    groups = F.regexp_replace(
        F.replace(address, F.lit("::"), F.lit("~")), rf"{_QUAD}\z", ""
    )
    padded = F.regexp_replace(
        F.regexp_replace(groups, r"\w+", "000$0"), r"0*(\w{4})\b:?", "$1"
    )
    quad_value = ipv4_to_int(F.substring_index(address, ":", -1))
    digits = F.concat_ws("", padded, F.lpad(F.hex(quad_value), 8, "0"))
    return F.replace(digits, F.lit("~"), F.repeat(F.lit("0"), 33 - F.length(digits)))
