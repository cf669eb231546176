"""IPv4 address and CIDR parsing, and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_PREFIX_LENGTH_PATTERN = r"(?:3[0-2]|[0-2]?[0-9])"


def ipv4_to_long(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to a long, or null if it is invalid."""
    return F.when(
        as_column(address).rlike(rf"\A{_IPV4_PATTERN}\z"), _pack_octets(address)
    )


def long_to_ipv4(ip_long: ColumnOrName) -> Column:
    """Format a numeric IPv4 address in dotted-decimal notation, without leading zeros."""
    return F.concat_ws(
        ".",
        *(
            (F.shiftright(ip_long, bits) % 256).cast("string")
            for bits in (24, 16, 8, 0)
        ),
    )


def ipv4_range(entry: ColumnOrName) -> Column:
    """Parse an IPv4 address or CIDR block into a `(prefix_length, prefix)` struct, or null if it is invalid."""
    entry = as_column(entry)
    prefix_length = F.when(
        entry.contains("/"), F.substring_index(entry, "/", -1).try_cast("int")
    ).otherwise(32)
    prefix = ipv4_prefix(_pack_octets(F.substring_index(entry, "/", 1)), prefix_length)
    return F.when(
        entry.rlike(rf"\A{_IPV4_PATTERN}(?:/{_PREFIX_LENGTH_PATTERN})?\z"),
        F.struct(prefix_length.alias("prefix_length"), prefix.alias("prefix")),
    )


def ipv4_prefix(ip_long: ColumnOrName, prefix_length: ColumnOrName) -> Column:
    """Return the leading `prefix_length` bits of a numeric IPv4 address."""
    return F.call_function(
        "shiftright", as_column(ip_long), 32 - as_column(prefix_length)
    )


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two structs with `latitude` and `longitude` in degrees."""
    lat_term = F.pow(
        F.sin(F.radians(destination["latitude"] - origin["latitude"]) / 2), 2
    )
    lon_term = F.pow(
        F.sin(F.radians(destination["longitude"] - origin["longitude"]) / 2), 2
    )
    haversine = (
        lat_term
        + F.cos(F.radians(origin["latitude"]))
        * F.cos(F.radians(destination["latitude"]))
        * lon_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def _pack_octets(address: ColumnOrName) -> Column:
    octets = (
        F.split_part(address, F.lit("."), F.lit(position)).try_cast("bigint")
        for position in (4, 3, 2, 1)
    )
    return sum(F.shiftleft(octet, 8 * i) for i, octet in enumerate(octets))
