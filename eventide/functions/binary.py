"""Byte encodings used by wide-column row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_be(value: Column) -> Column:
    """8-byte big-endian two's-complement encoding of a long."""
    return F.lpad(F.hex(value.cast("long")), 16, "0")


def int_be(value: Column) -> Column:
    """4-byte big-endian two's-complement encoding of an int (as hex)."""
    return F.substring(F.lpad(F.hex(value.cast("int")), 16, "0"), -8, 8)


def bytes_to_long_be(key: Column) -> Column:
    """Decode an 8-byte big-endian signed long; null for other lengths.

    ``conv`` with a negative target base reads the 64 bits as two's complement.
    """
    return F.when(F.octet_length(key) == 8, F.conv(F.hex(key), 16, -10).cast("long"))
