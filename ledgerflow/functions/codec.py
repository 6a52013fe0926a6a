"""Byte encodings used on message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(c) -> Column:
    """UTF-8 bytes of a value's text form (numbers written in decimal)."""
    return F.encode(_col(c).cast("string"), "UTF-8")


def long_big_endian(c) -> Column:
    """A bigint as 8 bytes, big-endian two's complement (258 -> 00 00 00 00 00 00 01 02)."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("bigint")), 16, "0"))


def big_endian_long(c) -> Column:
    """Inverse of ``long_big_endian``."""
    return F.conv(F.hex(_col(c)), 16, -10).cast("bigint")


def hex_prefixed(c) -> Column:
    """Binary as 0x-prefixed lower-case hex, the way block hashes are written."""
    return F.concat(F.lit("0x"), F.lower(F.hex(_col(c))))
