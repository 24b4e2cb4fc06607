"""Wire form of the count topic: UTF-8 key bytes and an 8-byte big-endian count."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def long_to_be8_hex(col: Column | str) -> Column:
    """A long as 16 upper-case hex digits of its two's-complement form."""
    return F.lpad(F.hex(_c(col)), 16, "0")


def long_to_be8(col: Column | str) -> Column:
    """A long as 8 big-endian bytes (null stays null)."""
    return F.unhex(long_to_be8_hex(col))


def be8_to_long(col: Column | str) -> Column:
    """8 big-endian bytes read back as a signed long; null stays null.

    A value of any other length fails the job rather than being misread.
    """
    b = _c(col)
    checked = F.when(
        b.isNotNull() & (F.octet_length(b) != 8),
        F.raise_error(F.concat(F.lit("count value is not 8 bytes: "), F.hex(b))),
    ).otherwise(b)
    return F.conv(F.hex(checked), 16, -10).cast("long")
